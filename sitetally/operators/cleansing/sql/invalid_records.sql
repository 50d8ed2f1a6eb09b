-- Missing and unreadable cells per export column.
-- uses: export_cells, cleansed_projects, cleansed_budget, cleansed_contracts, cleansed_orders
-- uses: cleansed_invoices, cleansed_accruals
WITH counted AS (
    SELECT 'project_master' AS dataset, count(*) AS total_rows, count(COLUMNS(*))
    FROM cleansed_projects
    UNION ALL BY NAME
    SELECT 'budget_cost_codes' AS dataset, count(*) AS total_rows, count(COLUMNS(*))
    FROM cleansed_budget
    UNION ALL BY NAME
    SELECT 'vendor_contracts' AS dataset, count(*) AS total_rows, count(COLUMNS(*))
    FROM cleansed_contracts
    UNION ALL BY NAME
    SELECT 'purchase_orders' AS dataset, count(*) AS total_rows, count(COLUMNS(*))
    FROM cleansed_orders
    UNION ALL BY NAME
    SELECT 'vendor_invoices' AS dataset, count(*) AS total_rows, count(COLUMNS(*))
    FROM cleansed_invoices
    UNION ALL BY NAME
    SELECT 'accruals' AS dataset, count(*) AS total_rows, count(COLUMNS(*))
    FROM cleansed_accruals
),
filled AS (
    SELECT dataset, column_name, count(present) AS filled_cells FROM export_cells GROUP BY ALL
)
SELECT
    dataset,
    column_name,
    total_rows,
    total_rows - ifnull(filled_cells, 0) AS missing_cells,
    ifnull(filled_cells, 0) - readable_cells AS invalid_cells
FROM counted
UNPIVOT (readable_cells FOR column_name IN (COLUMNS(* EXCLUDE (dataset, total_rows))))
LEFT JOIN filled USING (dataset, column_name)
