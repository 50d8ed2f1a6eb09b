-- Each project's cash position in crore, with its cash risk.
-- uses: project_cash
SELECT
    project_id,
    project_name,
    location,
    status,
    round(cash_spent * 0.0000001, 2)::DECIMAL(38, 2) AS cash_spent_cr,
    round(unpaid_invoices * 0.0000001, 2)::DECIMAL(38, 2) AS unpaid_invoices_cr,
    round(overdue_unpaid * 0.0000001, 2)::DECIMAL(38, 2) AS overdue_unpaid_cr,
    round(open_po_balance * 0.0000001, 2)::DECIMAL(38, 2) AS open_po_balance_cr,
    round(open_accruals * 0.0000001, 2)::DECIMAL(38, 2) AS open_accruals_cr,
    round(projected_cash_need * 0.0000001, 2)::DECIMAL(38, 2) AS projected_cash_need_cr,
    CASE
        WHEN projected_cash_need <= 200000000 THEN 'Low'
        WHEN projected_cash_need <= 500000000 THEN 'Medium'
        ELSE 'High'
    END AS cash_risk
FROM project_cash
