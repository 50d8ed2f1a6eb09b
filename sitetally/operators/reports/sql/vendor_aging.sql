-- What each vendor is owed, by aging bucket.
-- uses: invoice_aging
WITH vendor_names AS (
    SELECT DISTINCT ON (vendor_id) vendor_id, vendor_name
    FROM stg_vendor_contracts
    WHERE vendor_name IS NOT NULL
    ORDER BY vendor_id, contract_start_date DESC NULLS LAST, contract_id DESC
)
SELECT
    vendor_id,
    vendor_name,
    count(*) AS invoice_count,
    count(DISTINCT project_id) AS project_count,
    ifnull(sum(invoice_amount) FILTER (aging_bucket = 'Not Yet Due'), 0) AS not_yet_due,
    ifnull(sum(invoice_amount) FILTER (aging_bucket = '0-30 Days'), 0) AS days_0_30,
    ifnull(sum(invoice_amount) FILTER (aging_bucket = '31-60 Days'), 0) AS days_31_60,
    ifnull(sum(invoice_amount) FILTER (aging_bucket = '61-90 Days'), 0) AS days_61_90,
    ifnull(sum(invoice_amount) FILTER (aging_bucket = '90+ Days'), 0) AS days_over_90,
    ifnull(sum(invoice_amount), 0) AS total_unpaid
FROM invoice_aging
LEFT JOIN vendor_names USING (vendor_id)
GROUP BY ALL
