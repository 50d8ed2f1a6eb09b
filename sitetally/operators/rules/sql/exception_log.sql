-- Every violation of the commercial rules.
-- uses: settings, rule_list, budget_contract_exceeds_budget, budget_near_exhaustion
-- uses: budget_high_variation_pct, contract_amendment_spike, po_open_no_invoice
-- uses: po_over_invoiced, invoice_overdue_unpaid, invoice_before_po_date
-- uses: accrual_unreversed_open
SELECT
    rule,
    category,
    project_id,
    cost_code,
    record_id,
    exposure_cr,
    (SELECT as_of FROM settings) AS run_date
FROM (
    SELECT 1, project_id, cost_code, NULL, over_by_cr::DECIMAL(38, 4)
    FROM budget_contract_exceeds_budget
    UNION ALL
    SELECT 2, project_id, cost_code, NULL, total_contract_cr::DECIMAL(38, 4)
    FROM budget_near_exhaustion
    UNION ALL
    SELECT 3, project_id, cost_code, NULL, approved_variations_cr::DECIMAL(38, 4)
    FROM budget_high_variation_pct
    UNION ALL
    SELECT 4, project_id, cost_code, contract_id, approved_amendments_cr::DECIMAL(38, 4)
    FROM contract_amendment_spike
    UNION ALL
    SELECT 5, project_id, cost_code, po_number, po_amount_cr::DECIMAL(38, 4)
    FROM po_open_no_invoice
    UNION ALL
    SELECT 6, project_id, cost_code, po_number, over_invoiced_by_cr::DECIMAL(38, 4)
    FROM po_over_invoiced
    UNION ALL
    SELECT 7, project_id, cost_code, invoice_number, invoice_amount_cr::DECIMAL(38, 4)
    FROM invoice_overdue_unpaid
    UNION ALL
    SELECT 8, project_id, cost_code, invoice_number, invoice_amount_cr::DECIMAL(38, 4)
    FROM invoice_before_po_date
    UNION ALL
    SELECT 9, project_id, cost_code, accrual_id, accrued_amount_cr::DECIMAL(38, 4)
    FROM accrual_unreversed_open
) AS violations (id, project_id, cost_code, record_id, exposure_cr)
JOIN rule_list USING (id)
