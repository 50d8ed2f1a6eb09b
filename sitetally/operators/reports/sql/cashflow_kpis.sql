-- The portfolio's cash figures.
-- uses: project_cash
SELECT
    round(ifnull(sum(cash_spent), 0) * 0.0000001, 2)::DECIMAL(38, 2)
        AS cash_spent_cr,
    round(ifnull(sum(unpaid_invoices), 0) * 0.0000001, 2)::DECIMAL(38, 2)
        AS unpaid_invoices_cr,
    round(ifnull(sum(overdue_unpaid), 0) * 0.0000001, 2)::DECIMAL(38, 2)
        AS overdue_unpaid_cr,
    round(ifnull(sum(projected_cash_need), 0) * 0.0000001, 2)::DECIMAL(38, 2)
        AS projected_cash_need_cr
FROM project_cash
