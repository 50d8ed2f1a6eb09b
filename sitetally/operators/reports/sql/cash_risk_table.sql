-- Each project's cash need and its tier.
-- uses: cashflow_projection
SELECT project_id, project_name, projected_cash_need_cr, cash_risk
FROM cashflow_projection
