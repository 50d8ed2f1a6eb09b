-- Numbers that a vendor has on the ledger more than once.
-- uses: keyed_invoices
SELECT
    vendor_id,
    number_key,
    count(*) AS copies,
    count(*) FILTER (payment_status = 'Paid') AS paid_copies,
    sum(invoice_amount) AS total_amount,
    sum(invoice_amount) - max(invoice_amount) AS excess_amount,
    min(invoice_date) AS first_date,
    max(invoice_date) AS last_date
FROM keyed_invoices
WHERE vendor_id IS NOT NULL AND number_key IS NOT NULL
GROUP BY ALL
HAVING copies > 1
