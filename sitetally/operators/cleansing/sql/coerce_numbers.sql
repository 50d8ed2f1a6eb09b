-- The numbers of the contract export, as read.
-- uses: export_cells
SELECT
    any_value(written) FILTER (column_name = 'contract_id') AS contract_id,
    any_value(as_integer) FILTER (column_name = 'vendor_id') AS vendor_id,
    any_value(as_money) FILTER (column_name = 'original_contract_value')
        AS original_contract_value,
    any_value(as_money) FILTER (column_name = 'approved_amendments') AS approved_amendments,
    any_value(as_money) FILTER (column_name = 'revised_contract_value') AS revised_contract_value,
    TRY_CAST(any_value(as_integer) FILTER (column_name = 'payment_terms_days') AS INTEGER)
        AS payment_terms_days
FROM export_cells
WHERE dataset = 'vendor_contracts'
GROUP BY record
