-- The combined risk, stress test and rank of each budgeted project.
-- uses: forecast_summary, cashflow_projection
SELECT
    costs.* EXCLUDE (total_contract_cr, total_po_cr, total_invoiced_cr, total_accrued_cr),
    cash_risk,
    projected_cash_need_cr,
    overdue_unpaid_cr,
    CASE
        WHEN cash_risk = 'High' THEN if(variance_pct > 10, 'Critical', 'High')
        WHEN variance_pct > 10 THEN 'High'
        WHEN variance_pct > 5 THEN 'Medium'
        ELSE cash_risk
    END AS combined_risk,
    round(1.10 * forecast_cost_cr, 2)::DECIMAL(38, 2) AS stressed_forecast_cr,
    round(1.10 * forecast_cost_cr - revised_budget_cr, 2)::DECIMAL(38, 2) AS stressed_variance_cr,
    rank() OVER (ORDER BY variance_pct DESC NULLS LAST) AS risk_rank
FROM forecast_summary AS costs
JOIN cashflow_projection USING (project_id)
