-- Each known project's monthly flows and their running totals.
WITH events AS (
    SELECT project_id, po_date AS day, 'order' AS kind, po_amount AS amount FROM stg_purchase_orders
    UNION ALL
    SELECT project_id, invoice_date, 'invoice', invoice_amount FROM stg_vendor_invoices
    UNION ALL
    SELECT project_id, payment_date, 'payment', invoice_amount
    FROM stg_vendor_invoices
    WHERE payment_status = 'Paid'
),
monthly AS (
    SELECT
        project_id,
        date_trunc('month', day)::DATE AS month,
        ifnull(sum(amount) FILTER (kind = 'order'), 0) AS ordered,
        ifnull(sum(amount) FILTER (kind = 'invoice'), 0) AS invoiced,
        ifnull(sum(amount) FILTER (kind = 'payment'), 0) AS paid
    FROM events
    SEMI JOIN stg_project_master USING (project_id)
    WHERE day IS NOT NULL
    GROUP BY ALL
),
budgets AS (
    SELECT project_id, sum(revised_budget) AS budget FROM stg_budget_cost_codes GROUP BY ALL
)
SELECT
    monthly.*,
    sum(ordered) OVER so_far AS cumulative_ordered,
    sum(invoiced) OVER so_far AS cumulative_invoiced,
    sum(paid) OVER so_far AS cumulative_paid,
    round(
        (cumulative_invoiced * 10000000)::HUGEINT
        // nullif((budget * 100)::HUGEINT, 0) * 0.001, 2
    )::DECIMAL(38, 2) AS invoiced_pct
FROM monthly
LEFT JOIN budgets USING (project_id)
WINDOW so_far AS (PARTITION BY project_id ORDER BY month)
