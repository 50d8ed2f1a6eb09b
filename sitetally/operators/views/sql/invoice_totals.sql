-- Invoiced, paid and unpaid amounts per line.
SELECT
    project_id,
    cost_code,
    count(invoice_number) AS invoice_count,
    sum(invoice_amount) AS total_invoiced,
    sum(if(payment_status = 'Paid', invoice_amount, 0)) AS total_paid,
    sum(if(payment_status = 'Unpaid', invoice_amount, 0)) AS total_unpaid
FROM stg_vendor_invoices
GROUP BY ALL
