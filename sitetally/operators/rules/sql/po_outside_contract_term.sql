-- Orders placed while their contract was not in force.
SELECT
    po_number,
    contract_id,
    po.project_id,
    po.cost_code,
    po_date,
    contract_start_date,
    contract_end_date,
    greatest(contract_start_date - po_date, po_date - contract_end_date)::INTEGER
        AS days_outside_term,
    round(po_amount * 0.0000001, 2)::DECIMAL(38, 2) AS po_amount_cr
FROM stg_purchase_orders AS po
JOIN stg_vendor_contracts USING (contract_id)
WHERE po_date < contract_start_date OR po_date > contract_end_date
