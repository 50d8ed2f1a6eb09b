-- The cash position of every known project in rupees.
-- uses: settings, po_totals
WITH items AS (
    SELECT
        project_id,
        payment_status AS kind,
        invoice_amount AS amount,
        due_date < (SELECT as_of FROM settings) AS late
    FROM stg_vendor_invoices
    WHERE payment_status IN ('Paid', 'Unpaid')
    UNION ALL
    SELECT project_id, 'On order', remaining_po_balance, false FROM po_totals
    UNION ALL
    SELECT project_id, 'Accrued', accrued_amount, false
    FROM stg_accruals
    WHERE reversal_month > (SELECT as_of FROM settings)
)
SELECT
    project_id,
    project_name,
    location,
    status,
    ifnull(sum(amount) FILTER (kind = 'Paid'), 0) AS cash_spent,
    ifnull(sum(amount) FILTER (kind = 'Unpaid'), 0) AS unpaid_invoices,
    ifnull(sum(amount) FILTER (kind = 'Unpaid' AND late), 0) AS overdue_unpaid,
    ifnull(sum(amount) FILTER (kind = 'On order'), 0) AS open_po_balance,
    ifnull(sum(amount) FILTER (kind = 'Accrued'), 0) AS open_accruals,
    ifnull(sum(amount) FILTER (kind <> 'Paid'), 0) AS projected_cash_need
FROM stg_project_master
LEFT JOIN items USING (project_id)
GROUP BY ALL
