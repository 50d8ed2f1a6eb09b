-- Every cell of the six exports, as written and as each cleansing step reads it.
WITH records AS (
    SELECT *, row_number() OVER () AS record
    FROM (
        SELECT 'project_master' AS dataset, * FROM raw_project_master
        UNION ALL BY NAME SELECT 'budget_cost_codes' AS dataset, * FROM raw_budget_cost_codes
        UNION ALL BY NAME SELECT 'vendor_contracts' AS dataset, * FROM raw_vendor_contracts
        UNION ALL BY NAME SELECT 'purchase_orders' AS dataset, * FROM raw_purchase_orders
        UNION ALL BY NAME SELECT 'vendor_invoices' AS dataset, * FROM raw_vendor_invoices
        UNION ALL BY NAME SELECT 'accruals' AS dataset, * FROM raw_accruals
    )
),
cells AS (
    SELECT
        *,
        CASE
            WHEN written NOT IN (
                '', '\N', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan',
                '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan',
                'null'
            ) THEN written
        END AS present,
        regexp_replace(written, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS stripped
    -- The empty marker cell keeps a record whose other cells are all null.
    FROM (SELECT *, '' AS marker FROM records)
    UNPIVOT (written FOR column_name IN (COLUMNS(* EXCLUDE (dataset, record))))
)
SELECT
    *,
    if(present IS NOT NULL AND column_name ~ '.*_(id|number|code)', stripped, present) AS as_text,
    CASE
        WHEN stripped LIKE '0000-%' OR stripped ~ '\d+/\d+/0000' THEN NULL
        WHEN stripped ~ '(?s)\d{4}-\d\d-\d\d([ T].*)?' THEN try_strptime(stripped[:10], '%Y-%m-%d')
        WHEN stripped ~ '\d{4}-\d\d' THEN try_strptime(stripped, '%Y-%m')
        WHEN stripped ~ '\d\d?/\d\d?/\d{4}' THEN try_strptime(stripped, '%m/%d/%Y')
    END::DATE AS as_date,
    if(stripped ~ '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?', stripped, NULL) AS number,
    TRY_CAST(number AS DECIMAL(18, 2)) AS as_money,
    if(TRY_CAST(number AS DECIMAL(38, 18)) % 1 = 0, TRY_CAST(number AS BIGINT), NULL) AS as_integer
FROM cells
