-- The figures of every line that any ledger books to, with 0 for those that it lacks.
-- uses: contract_totals, po_totals, invoice_totals, accrual_totals
SELECT *, total_invoiced + total_accrued + remaining_po_balance AS forecast_cost
FROM (
    SELECT
        project_id,
        cost_code,
        ifnull(sum(total_revised_contract), 0) AS total_contract,
        ifnull(sum(total_po), 0) AS total_po,
        ifnull(sum(remaining_po_balance), 0) AS remaining_po_balance,
        ifnull(sum(total_invoiced), 0) AS total_invoiced,
        ifnull(sum(total_paid), 0) AS total_paid,
        ifnull(sum(total_unpaid), 0) AS total_unpaid,
        ifnull(sum(total_accrued), 0) AS total_accrued
    FROM (
        FROM contract_totals
        UNION ALL BY NAME FROM po_totals
        UNION ALL BY NAME FROM invoice_totals
        UNION ALL BY NAME FROM accrual_totals
        UNION ALL BY NAME SELECT project_id, cost_code FROM stg_budget_cost_codes
    )
    GROUP BY project_id, cost_code
)
