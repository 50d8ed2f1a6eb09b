-- Projects whose cash need is in the high tier.
-- uses: cashflow_projection
SELECT
    project_id,
    project_name,
    unpaid_invoices_cr,
    open_po_balance_cr,
    open_accruals_cr,
    projected_cash_need_cr
FROM cashflow_projection
WHERE cash_risk = 'High'
