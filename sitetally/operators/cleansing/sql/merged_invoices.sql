-- The invoice export, and the staged invoices that it does not restate.
-- uses: cleansed_invoices
SELECT * FROM cleansed_invoices
UNION ALL
SELECT *
FROM stg_vendor_invoices AS staged
ANTI JOIN cleansed_invoices AS same_invoice USING (vendor_id, invoice_number)
ANTI JOIN cleansed_invoices AS same_row ON staged IS NOT DISTINCT FROM same_row
