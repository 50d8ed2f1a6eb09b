-- Each known project's cash need by the month in which it falls due.
-- uses: settings, billed_orders
WITH items AS (
    SELECT project_id, due_date AS day, 'invoice' AS kind, invoice_amount AS amount
    FROM stg_vendor_invoices
    WHERE payment_status = 'Unpaid'
    UNION ALL
    SELECT project_id, expected_delivery_date, 'order', ifnull(po_amount, 0) - ifnull(billed, 0)
    FROM billed_orders
    QUALIFY count(po_amount) OVER (PARTITION BY project_id, cost_code) > 0
    UNION ALL
    SELECT project_id, reversal_month, 'accrual', accrued_amount
    FROM stg_accruals
    WHERE reversal_month > (SELECT as_of FROM settings)
)
SELECT
    project_id,
    date_trunc('month', greatest(day, (SELECT as_of + 1 FROM settings)))::DATE AS month,
    ifnull(sum(amount) FILTER (kind = 'invoice'), 0) AS unpaid_invoices,
    ifnull(sum(amount) FILTER (kind = 'order'), 0) AS open_po_balance,
    ifnull(sum(amount) FILTER (kind = 'accrual'), 0) AS open_accruals,
    ifnull(sum(amount), 0) AS cash_need
FROM items
SEMI JOIN stg_project_master USING (project_id)
GROUP BY project_id, month
