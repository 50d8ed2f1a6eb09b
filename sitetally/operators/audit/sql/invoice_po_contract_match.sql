-- Every invoice with its first disagreement with order or contract.
SELECT
    invoice.invoice_number,
    invoice.po_number,
    invoice.project_id,
    invoice.cost_code,
    invoice.vendor_id,
    invoice.invoice_amount,
    po.contract_id,
    CASE
        WHEN po.po_number IS NULL THEN 'no_po'
        WHEN (invoice.vendor_id = po.vendor_id) IS NOT TRUE THEN 'vendor_differs'
        WHEN (invoice.project_id = po.project_id AND invoice.cost_code = po.cost_code) IS NOT TRUE
            THEN 'line_differs'
        WHEN contract.contract_id IS NULL THEN 'no_contract'
        WHEN contract.vendor_id = po.vendor_id
            AND contract.project_id = po.project_id
            AND contract.cost_code = po.cost_code THEN 'matched'
        ELSE 'contract_differs'
    END AS match_status
FROM stg_vendor_invoices AS invoice
LEFT JOIN stg_purchase_orders AS po ON po.po_number = invoice.po_number
LEFT JOIN stg_vendor_contracts AS contract ON contract.contract_id = po.contract_id
