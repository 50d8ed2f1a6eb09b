-- Orders billed beyond their amount.
-- uses: billed_orders
SELECT
    po_number,
    project_id,
    cost_code,
    round(po_amount * 0.0000001, 2)::DECIMAL(38, 2) AS po_amount_cr,
    round(billed * 0.0000001, 2)::DECIMAL(38, 2) AS total_invoiced_cr,
    round((billed - po_amount) * 0.0000001, 2)::DECIMAL(38, 2) AS over_invoiced_by_cr
FROM billed_orders
WHERE billed > po_amount
