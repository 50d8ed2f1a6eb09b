-- The dates of the invoice export, as written and as read.
-- uses: export_cells
SELECT
    any_value(written) FILTER (column_name = 'invoice_number') AS invoice_number,
    any_value(written) FILTER (column_name = 'invoice_date') AS invoice_date_text,
    any_value(as_date) FILTER (column_name = 'invoice_date') AS invoice_date,
    any_value(written) FILTER (column_name = 'payment_date') AS payment_date_text,
    any_value(as_date) FILTER (column_name = 'payment_date') AS payment_date,
    any_value(written) FILTER (column_name = 'due_date') AS due_date_text,
    any_value(as_date) FILTER (column_name = 'due_date') AS due_date
FROM export_cells
WHERE dataset = 'vendor_invoices'
GROUP BY record
