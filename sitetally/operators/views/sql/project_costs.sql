-- The cost model of each known, budgeted project in rupees.
-- uses: unified_cost
SELECT
    project_id,
    project_name,
    location,
    project_type,
    status,
    sum(revised_budget) AS revised_budget,
    sum(total_contract) AS total_contract,
    sum(total_po) AS total_po,
    sum(total_invoiced) AS total_invoiced,
    sum(total_accrued) AS total_accrued,
    sum(forecast_cost) AS forecast_cost,
    sum(forecast_cost) - sum(revised_budget) AS overrun
FROM stg_project_master
JOIN unified_cost USING (project_id)
GROUP BY ALL
