-- Contracts with more on order than they are worth.
SELECT
    contract_id,
    project_id,
    cost_code,
    vendor_id,
    round(revised_contract_value * 0.0000001, 2)::DECIMAL(38, 2) AS revised_contract_cr,
    round(ordered * 0.0000001, 2)::DECIMAL(38, 2) AS total_po_cr,
    round((ordered - revised_contract_value) * 0.0000001, 2)::DECIMAL(38, 2) AS excess_cr
FROM stg_vendor_contracts
JOIN (SELECT contract_id, sum(po_amount) AS ordered FROM stg_purchase_orders GROUP BY ALL)
    USING (contract_id)
WHERE ordered > revised_contract_value
