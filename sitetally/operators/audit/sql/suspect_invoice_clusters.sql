-- Clusters of resubmitted invoices, by brute force over every pair and every path.
-- uses: keyed_invoices
WITH RECURSIVE links (vendor_id, source, target) AS (
    SELECT vendor_id, one.invoice_number, other.invoice_number
    FROM keyed_invoices AS one
    JOIN keyed_invoices AS other USING (vendor_id, number_key)
    WHERE one.invoice_number <> other.invoice_number
    UNION ALL
    SELECT vendor_id, one.invoice_number, other.invoice_number
    FROM keyed_invoices AS one
    JOIN keyed_invoices AS other USING (vendor_id, invoice_amount)
    WHERE one.invoice_number <> other.invoice_number
        AND invoice_amount > 0
        AND abs(one.invoice_date - other.invoice_date) <= 7
),
paths AS (
    SELECT * FROM links
    UNION
    SELECT paths.vendor_id, paths.source, links.target
    FROM paths
    JOIN links ON links.vendor_id = paths.vendor_id AND links.source = paths.target
)
SELECT
    vendor_id,
    source AS invoice_number,
    min(target) AS cluster_number,
    count(DISTINCT target) AS cluster_size
FROM paths
GROUP BY ALL
