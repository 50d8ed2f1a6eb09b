-- Open orders that no invoice names.
SELECT
    po_number,
    contract_id,
    project_id,
    cost_code,
    po_status,
    po_date,
    expected_delivery_date,
    round(po_amount * 0.0000001, 2)::DECIMAL(38, 2) AS po_amount_cr
FROM stg_purchase_orders
ANTI JOIN stg_vendor_invoices USING (po_number)
WHERE po_status = 'Open'
