-- Ordered, invoiced and uninvoiced amounts per line.
-- uses: billed_orders
SELECT
    project_id,
    cost_code,
    count(*) AS po_count,
    sum(po_amount) AS total_po,
    ifnull(sum(billed), 0) AS total_invoiced_against_po,
    total_po - total_invoiced_against_po AS remaining_po_balance
FROM billed_orders
GROUP BY project_id, cost_code
