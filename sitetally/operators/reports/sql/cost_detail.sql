-- The main figures of each budget line.
-- uses: unified_cost
SELECT
    project_id,
    cost_code,
    cost_description,
    revised_budget,
    total_contract,
    total_invoiced,
    forecast_cost,
    total_paid,
    total_unpaid
FROM unified_cost
