-- The staged purchase_orders with the export upserted.
-- uses: loaded_orders
SELECT * FROM loaded_orders
UNION ALL
SELECT * FROM stg_purchase_orders ANTI JOIN loaded_orders USING (po_number)
