-- Invoices with their number reduced to upper-case letters and digits; null without any.
SELECT *, nullif(upper(regexp_replace(invoice_number, '[^A-Za-z0-9]', '', 'g')), '') AS number_key
FROM stg_vendor_invoices
