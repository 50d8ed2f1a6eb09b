-- Each project's forecast and risk under three cost rises.
-- uses: portfolio_risk
WITH scenarios AS (
    SELECT *, forecast_cost_cr * stress_factor AS forecast, forecast - revised_budget_cr AS overrun
    FROM (SELECT *, unnest([1.05, 1.10, 1.20]) AS stress_factor FROM portfolio_risk)
)
SELECT
    project_id,
    stress_factor,
    round(forecast, 2)::DECIMAL(38, 2) AS stressed_forecast_cr,
    round(overrun, 2)::DECIMAL(38, 2) AS stressed_variance_cr,
    round(
        (overrun * 10000000)::HUGEINT
        // nullif((revised_budget_cr * 100)::HUGEINT, 0) * 0.001, 2
    )::DECIMAL(38, 2) AS stressed_variance_pct,
    combined_risk,
    CASE
        WHEN cash_risk = 'High' THEN if(stressed_variance_pct > 10, 'Critical', 'High')
        WHEN stressed_variance_pct > 10 THEN 'High'
        WHEN stressed_variance_pct > 5 THEN 'Medium'
        ELSE cash_risk
    END AS stressed_risk
FROM scenarios
