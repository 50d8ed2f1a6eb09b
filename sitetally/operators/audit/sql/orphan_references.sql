-- Foreign key values that are null or unknown.
SELECT dataset, column_name, missing_value, count(*) AS row_count, ifnull(sum(value), 0) AS amount
FROM (
    SELECT 'budget_cost_codes', 'project_id', project_id, revised_budget
    FROM stg_budget_cost_codes ANTI JOIN stg_project_master USING (project_id)
    UNION ALL
    SELECT 'vendor_contracts', 'project_id', project_id, revised_contract_value
    FROM stg_vendor_contracts ANTI JOIN stg_project_master USING (project_id)
    UNION ALL
    SELECT 'purchase_orders', 'project_id', project_id, po_amount
    FROM stg_purchase_orders ANTI JOIN stg_project_master USING (project_id)
    UNION ALL
    SELECT 'vendor_invoices', 'project_id', project_id, invoice_amount
    FROM stg_vendor_invoices ANTI JOIN stg_project_master USING (project_id)
    UNION ALL
    SELECT 'accruals', 'project_id', project_id, accrued_amount
    FROM stg_accruals ANTI JOIN stg_project_master USING (project_id)
    UNION ALL
    SELECT 'purchase_orders', 'contract_id', contract_id, po_amount
    FROM stg_purchase_orders ANTI JOIN stg_vendor_contracts USING (contract_id)
    UNION ALL
    SELECT 'vendor_invoices', 'po_number', po_number, invoice_amount
    FROM stg_vendor_invoices ANTI JOIN stg_purchase_orders USING (po_number)
) AS orphans (dataset, column_name, missing_value, value)
GROUP BY ALL
