-- Every row of the vendor_contracts export, typed.
-- uses: export_cells
SELECT
    any_value(as_text) FILTER (column_name = 'contract_id') AS contract_id,
    any_value(as_text) FILTER (column_name = 'project_id') AS project_id,
    any_value(as_text) FILTER (column_name = 'cost_code') AS cost_code,
    any_value(as_integer) FILTER (column_name = 'vendor_id') AS vendor_id,
    any_value(as_text) FILTER (column_name = 'vendor_name') AS vendor_name,
    any_value(as_money) FILTER (column_name = 'original_contract_value')
        AS original_contract_value,
    any_value(as_money) FILTER (column_name = 'approved_amendments') AS approved_amendments,
    any_value(as_money) FILTER (column_name = 'revised_contract_value') AS revised_contract_value,
    any_value(as_date) FILTER (column_name = 'contract_start_date') AS contract_start_date,
    any_value(as_date) FILTER (column_name = 'contract_end_date') AS contract_end_date,
    TRY_CAST(any_value(as_integer) FILTER (column_name = 'payment_terms_days') AS INTEGER)
        AS payment_terms_days,
    any_value(as_text) FILTER (column_name = 'contract_status') AS contract_status
FROM export_cells
WHERE dataset = 'vendor_contracts'
GROUP BY record
