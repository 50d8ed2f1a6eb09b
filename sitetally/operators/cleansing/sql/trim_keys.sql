-- The order export without white space around identifiers.
-- uses: export_cells
SELECT
    any_value(stripped) FILTER (column_name = 'po_number') AS po_number,
    any_value(stripped) FILTER (column_name = 'contract_id') AS contract_id,
    any_value(stripped) FILTER (column_name = 'project_id') AS project_id,
    any_value(stripped) FILTER (column_name = 'cost_code') AS cost_code,
    any_value(stripped) FILTER (column_name = 'vendor_id') AS vendor_id,
    any_value(written) FILTER (column_name = 'po_amount') AS po_amount,
    any_value(written) FILTER (column_name = 'po_date') AS po_date,
    any_value(written) FILTER (column_name = 'po_status') AS po_status,
    any_value(written) FILTER (column_name = 'expected_delivery_date') AS expected_delivery_date
FROM export_cells
WHERE dataset = 'purchase_orders'
GROUP BY record
