-- Every row of the vendor_invoices export, typed.
-- uses: export_cells
SELECT
    any_value(as_text) FILTER (column_name = 'invoice_number') AS invoice_number,
    any_value(as_text) FILTER (column_name = 'po_number') AS po_number,
    any_value(as_text) FILTER (column_name = 'project_id') AS project_id,
    any_value(as_text) FILTER (column_name = 'cost_code') AS cost_code,
    any_value(as_integer) FILTER (column_name = 'vendor_id') AS vendor_id,
    any_value(as_money) FILTER (column_name = 'invoice_amount') AS invoice_amount,
    any_value(as_date) FILTER (column_name = 'invoice_date') AS invoice_date,
    any_value(as_text) FILTER (column_name = 'payment_status') AS payment_status,
    any_value(as_date) FILTER (column_name = 'payment_date') AS payment_date,
    any_value(as_date) FILTER (column_name = 'due_date') AS due_date
FROM export_cells
WHERE dataset = 'vendor_invoices'
GROUP BY record
