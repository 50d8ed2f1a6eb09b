-- The nine commercial rules, followed by the five optional ones.
FROM (
    VALUES
        (1, 'budget_contract_exceeds_budget', 'BUDGET'),
        (2, 'budget_near_exhaustion', 'BUDGET'),
        (3, 'budget_high_variation_pct', 'BUDGET'),
        (4, 'contract_amendment_spike', 'CONTRACT'),
        (5, 'po_open_no_invoice', 'PO'),
        (6, 'po_over_invoiced', 'PO'),
        (7, 'invoice_overdue_unpaid', 'INVOICE'),
        (8, 'invoice_before_po_date', 'INVOICE'),
        (9, 'accrual_unreversed_open', 'ACCRUAL'),
        (10, 'po_exceeds_contract', 'PO'),
        (11, 'forecast_exceeds_budget', 'BUDGET'),
        (12, 'over_contracting', 'CONTRACT'),
        (13, 'high_cash_exposure', 'CASH'),
        (14, 'accrual_missing_reversal', 'ACCRUAL')
) AS rules (id, rule, category)
