-- The day on which each over-billed order first passed its amount.
WITH progress AS (
    SELECT
        po_number,
        invoice_date,
        sum(invoice_amount) OVER (PARTITION BY po_number ORDER BY invoice_date) AS running,
        sum(invoice_amount) OVER (PARTITION BY po_number) AS billed_total
    FROM stg_vendor_invoices
    WHERE invoice_date IS NOT NULL AND invoice_amount IS NOT NULL
)
SELECT DISTINCT ON (po_number)
    po_number,
    project_id,
    po_amount,
    invoice_date AS overrun_date,
    running AS billed_at_overrun,
    billed_total,
    billed_total > po_amount AS still_over
FROM stg_purchase_orders
JOIN progress USING (po_number)
WHERE running > po_amount
ORDER BY po_number, invoice_date
