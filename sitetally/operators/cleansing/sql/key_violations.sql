-- Missing and repeated primary keys of the exports.
-- uses: cleansed_projects, cleansed_budget, cleansed_contracts, cleansed_orders
-- uses: cleansed_accruals
SELECT
    dataset,
    record_id,
    cost_code,
    count(*) AS row_count,
    if(
        record_id IS NULL OR (dataset = 'budget_cost_codes' AND cost_code IS NULL),
        'null_key',
        'repeated_key'
    ) AS problem
FROM (
    SELECT 'project_master', project_id, NULL FROM cleansed_projects
    UNION ALL
    SELECT 'budget_cost_codes', project_id, cost_code FROM cleansed_budget
    UNION ALL
    SELECT 'vendor_contracts', contract_id, NULL FROM cleansed_contracts
    UNION ALL
    SELECT 'purchase_orders', po_number, NULL FROM cleansed_orders
    UNION ALL
    SELECT 'accruals', accrual_id, NULL FROM cleansed_accruals
) AS record_keys (dataset, record_id, cost_code)
GROUP BY dataset, record_id, cost_code
HAVING row_count > 1 OR problem = 'null_key'
