-- Each project's violations and exposure, beside its combined risk.
-- uses: exception_log, portfolio_risk
SELECT
    project_id,
    project_name,
    combined_risk,
    count(rule) AS violation_count,
    count(DISTINCT rule) AS rules_failed,
    ifnull(sum(exposure_cr) FILTER (category = 'BUDGET'), 0) AS budget_exposure_cr,
    ifnull(sum(exposure_cr) FILTER (category = 'CONTRACT'), 0) AS contract_exposure_cr,
    ifnull(sum(exposure_cr) FILTER (category = 'PO'), 0) AS po_exposure_cr,
    ifnull(sum(exposure_cr) FILTER (category = 'INVOICE'), 0) AS invoice_exposure_cr,
    ifnull(sum(exposure_cr) FILTER (category = 'ACCRUAL'), 0) AS accrual_exposure_cr,
    ifnull(sum(exposure_cr), 0) AS total_exposure_cr
FROM stg_project_master
LEFT JOIN (SELECT project_id, combined_risk FROM portfolio_risk) USING (project_id)
FULL JOIN exception_log USING (project_id)
GROUP BY ALL
