-- Each staged value that the export overwrites.
-- uses: loaded_projects, loaded_budget, loaded_contracts, loaded_orders, cleansed_invoices
-- uses: loaded_accruals
WITH records AS (
    SELECT 'old' AS side, * FROM (
        SELECT 'project_master' AS dataset, * FROM stg_project_master
        UNION ALL BY NAME SELECT 'budget_cost_codes' AS dataset, * FROM stg_budget_cost_codes
        UNION ALL BY NAME SELECT 'vendor_contracts' AS dataset, * FROM stg_vendor_contracts
        UNION ALL BY NAME SELECT 'purchase_orders' AS dataset, * FROM stg_purchase_orders
        UNION ALL BY NAME SELECT 'vendor_invoices' AS dataset, * FROM stg_vendor_invoices
        UNION ALL BY NAME SELECT 'accruals' AS dataset, * FROM stg_accruals
    )
    UNION
    SELECT 'new', * FROM (
        SELECT 'project_master' AS dataset, * FROM loaded_projects
        UNION ALL BY NAME SELECT 'budget_cost_codes' AS dataset, * FROM loaded_budget
        UNION ALL BY NAME SELECT 'vendor_contracts' AS dataset, * FROM loaded_contracts
        UNION ALL BY NAME SELECT 'purchase_orders' AS dataset, * FROM loaded_orders
        UNION ALL BY NAME SELECT 'vendor_invoices' AS dataset, * FROM cleansed_invoices
        UNION ALL BY NAME SELECT 'accruals' AS dataset, * FROM loaded_accruals
    )
),
keyed AS (
    SELECT
        *,
        CASE dataset
            WHEN 'vendor_contracts' THEN contract_id
            WHEN 'purchase_orders' THEN po_number
            WHEN 'vendor_invoices' THEN if(vendor_id IS NULL, NULL, invoice_number)
            WHEN 'accruals' THEN accrual_id
            ELSE project_id
        END AS record_id,
        if(dataset = 'budget_cost_codes', cost_code, NULL) AS key_code,
        if(dataset = 'vendor_invoices', vendor_id, NULL) AS key_vendor,
        list_value(*COLUMNS(* EXCLUDE (side))) AS cells
    FROM (SELECT COLUMNS(*)::VARCHAR FROM records)
),
compared AS (
    SELECT
        *,
        list_sort(list(cells) FILTER (side = 'old') OVER record) AS old_rows,
        list_sort(list(cells) FILTER (side = 'new') OVER record) AS new_rows,
        len(old_rows) + len(new_rows) > 2 AS several
    FROM keyed
    WHERE record_id IS NOT NULL
    WINDOW record AS (PARTITION BY dataset, record_id, key_code, key_vendor)
    QUALIFY old_rows IS DISTINCT FROM new_rows AND several IS NOT NULL
)
SELECT
    dataset,
    record_id,
    key_code AS cost_code,
    key_vendor::BIGINT AS vendor_id,
    if(several, '*', name) AS column_name,
    max(value) FILTER (side = 'old' AND NOT several) AS old_value,
    max(value) FILTER (side = 'new' AND NOT several) AS new_value
FROM (SELECT * EXCLUDE (cells, old_rows, new_rows) FROM compared)
UNPIVOT (
    value FOR name IN (COLUMNS(* EXCLUDE (side, dataset, record_id, key_code, key_vendor, several)))
)
GROUP BY 1, 2, 3, 4, 5, several
HAVING several OR old_value IS DISTINCT FROM new_value
