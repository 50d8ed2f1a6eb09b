-- Every order with the sum of its invoices, which is null without any.
SELECT
    orders.*,
    (
        SELECT sum(invoice_amount) FROM stg_vendor_invoices WHERE po_number = orders.po_number
    ) AS billed
FROM stg_purchase_orders AS orders
