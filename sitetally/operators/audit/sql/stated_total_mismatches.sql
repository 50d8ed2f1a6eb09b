-- Stated totals that are not the sum of their parts.
SELECT *, stated - computed AS difference
FROM (
    SELECT
        'project_budget', project_id, NULL, total_original_budget,
        ifnull(sum(original_budget), 0)
    FROM stg_project_master
    LEFT JOIN stg_budget_cost_codes USING (project_id)
    GROUP BY project_id, total_original_budget
    UNION ALL
    SELECT
        'revised_budget', project_id, cost_code, revised_budget,
        ifnull(original_budget::DECIMAL(38, 2), 0) + ifnull(approved_variations, 0)
    FROM stg_budget_cost_codes
    UNION ALL
    SELECT
        'revised_contract', contract_id, cost_code, revised_contract_value,
        ifnull(original_contract_value::DECIMAL(38, 2), 0) + ifnull(approved_amendments, 0)
    FROM stg_vendor_contracts
) AS checks (check_name, record_id, cost_code, stated, computed)
WHERE stated IS DISTINCT FROM computed
