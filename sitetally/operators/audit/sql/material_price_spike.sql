-- Material purchases more than a tenth above the mean of the vendor's earlier bills on the line.
-- uses: settings, keyed_invoices
WITH distinct_bills AS (
    SELECT
        po_number,
        (invoice_amount::DECIMAL(38, 2) * 100)::HUGEINT AS paise,
        min(invoice_date) AS day
    FROM keyed_invoices, settings
    WHERE invoice_amount > 0 AND invoice_date <= as_of
    GROUP BY po_number, ifnull(number_key, invoice_date::VARCHAR), invoice_amount
),
purchases AS (
    SELECT po_number, project_id, cost_code, vendor_id, day, count(*) AS bills, sum(paise) AS paise
    FROM distinct_bills
    JOIN stg_purchase_orders USING (po_number)
    WHERE regexp_matches(cost_code, '^(CIV-1[345]0|STR-2[123]0|MEP-|FAC-|FIN-)')
    GROUP BY ALL
),
compared AS (
    SELECT own.*, sum(earlier.bills) AS earlier_bills, sum(earlier.paise) AS earlier_paise
    FROM purchases AS own
    JOIN purchases AS earlier USING (project_id, cost_code, vendor_id)
    WHERE earlier.day < own.day
    GROUP BY ALL
)
SELECT
    po_number,
    project_id,
    cost_code,
    vendor_id,
    day AS invoice_date,
    bills,
    round((10 * paise // bills) * 0.001, 2)::DECIMAL(38, 2) AS price,
    earlier_bills::BIGINT AS earlier_bills,
    round((10 * earlier_paise // earlier_bills) * 0.001, 2)::DECIMAL(38, 2) AS earlier_price,
    round((100000 * paise * earlier_bills // (earlier_paise * bills)) * 0.001 - 100, 2)
        ::DECIMAL(38, 2) AS price_rise_pct
FROM compared
WHERE 10 * paise * earlier_bills > 11 * earlier_paise * bills
