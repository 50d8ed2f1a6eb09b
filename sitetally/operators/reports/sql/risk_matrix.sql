-- Each project's variance against its cash need.
-- uses: portfolio_risk
SELECT
    project_id,
    project_name,
    variance_pct,
    projected_cash_need_cr,
    combined_risk,
    stressed_forecast_cr
FROM portfolio_risk
