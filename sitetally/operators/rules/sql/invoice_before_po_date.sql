-- Invoices that predate their order.
SELECT
    invoice_number,
    project_id,
    cost_code,
    vendor_id,
    round(invoice_amount * 0.0000001, 4)::DECIMAL(38, 4) AS invoice_amount_cr,
    invoice_date,
    po_date,
    (po_date - invoice_date)::INTEGER AS days_before_po
FROM stg_vendor_invoices
JOIN (SELECT po_number, po_date FROM stg_purchase_orders) USING (po_number)
WHERE days_before_po > 0
