-- Each project's forecast against its budget.
-- uses: project_costs
SELECT
    project_id,
    project_name,
    location,
    project_type,
    status,
    round(revised_budget * 0.0000001, 2)::DECIMAL(38, 2) AS revised_budget_cr,
    round(total_contract * 0.0000001, 2)::DECIMAL(38, 2) AS total_contract_cr,
    round(total_po * 0.0000001, 2)::DECIMAL(38, 2) AS total_po_cr,
    round(total_invoiced * 0.0000001, 2)::DECIMAL(38, 2) AS total_invoiced_cr,
    round(total_accrued * 0.0000001, 2)::DECIMAL(38, 2) AS total_accrued_cr,
    round(forecast_cost * 0.0000001, 2)::DECIMAL(38, 2) AS forecast_cost_cr,
    round(overrun * 0.0000001, 2)::DECIMAL(38, 2) AS variance_cr,
    round(
        (overrun * 10000000)::HUGEINT
        // nullif((revised_budget * 100)::HUGEINT, 0) * 0.001, 2
    )::DECIMAL(38, 2) AS variance_pct,
    CASE
        WHEN ifnull(revised_budget, 0) = 0 THEN 'High'
        WHEN overrun * sign(revised_budget) > 0.10 * abs(revised_budget) THEN 'High'
        WHEN overrun * sign(revised_budget) > 0.05 * abs(revised_budget) THEN 'Medium'
        ELSE 'Low'
    END AS cost_risk
FROM project_costs
