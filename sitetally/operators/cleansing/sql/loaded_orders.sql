-- The typed purchase_orders rows whose key is filled and unique.
-- uses: cleansed_orders
SELECT *
FROM cleansed_orders
WHERE po_number IS NOT NULL
QUALIFY count(*) OVER (PARTITION BY po_number) = 1
