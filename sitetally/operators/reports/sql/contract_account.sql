-- What has been ordered, invoiced and paid under each contract.
WITH ordering AS (
    SELECT contract_id, count(*) AS orders, sum(po_amount) AS on_order
    FROM stg_purchase_orders
    GROUP BY contract_id
),
billing AS (
    SELECT
        contract_id,
        count(*) AS invoices,
        sum(invoice_amount) AS billed,
        sum(invoice_amount) FILTER (payment_status = 'Paid') AS settled,
        sum(invoice_amount) FILTER (payment_status = 'Unpaid') AS owed,
        max(invoice_date) AS last_invoice_date
    FROM stg_vendor_invoices
    JOIN stg_purchase_orders USING (po_number)
    GROUP BY contract_id
)
SELECT
    contract_id,
    project_id,
    cost_code,
    vendor_id,
    contract_status,
    revised_contract_value,
    ifnull(orders, 0) AS order_count,
    ifnull(invoices, 0) AS invoice_count,
    ifnull(on_order, 0) AS ordered,
    ifnull(billed, 0) AS invoiced,
    ifnull(settled, 0) AS paid,
    ifnull(owed, 0) AS unpaid,
    revised_contract_value - ordered AS left_to_order,
    revised_contract_value - invoiced AS left_to_invoice,
    last_invoice_date
FROM stg_vendor_contracts
LEFT JOIN ordering USING (contract_id)
LEFT JOIN billing USING (contract_id)
