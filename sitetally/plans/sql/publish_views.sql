-- The control totals of the nine views.
-- uses: contract_totals, po_totals, invoice_totals, accrual_totals, unified_cost
-- uses: forecast_summary, cashflow_projection, invoice_aging, portfolio_risk
SELECT view_name, row_count, ifnull(amount, 0) AS control_total
FROM (
    SELECT 'vw_contract_totals', count(*), sum(total_revised_contract) FROM contract_totals
    UNION ALL
    SELECT 'vw_po_totals', count(*), sum(remaining_po_balance) FROM po_totals
    UNION ALL
    SELECT 'vw_invoice_totals', count(*), sum(total_invoiced) FROM invoice_totals
    UNION ALL
    SELECT 'vw_accrual_totals', count(*), sum(total_accrued) FROM accrual_totals
    UNION ALL
    SELECT 'vw_unified_cost', count(*), sum(forecast_cost) FROM unified_cost
    UNION ALL
    SELECT 'vw_forecast_summary', count(*), sum(forecast_cost_cr) FROM forecast_summary
    UNION ALL
    SELECT 'vw_cashflow_projection', count(*), sum(projected_cash_need_cr) FROM cashflow_projection
    UNION ALL
    SELECT 'vw_invoice_aging', count(*), sum(invoice_amount) FROM invoice_aging
    UNION ALL
    SELECT 'vw_portfolio_risk', count(*), sum(stressed_forecast_cr) FROM portfolio_risk
) AS totals (view_name, row_count, amount)
