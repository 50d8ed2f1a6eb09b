-- Unpaid amounts per bucket, with a running total.
-- uses: invoice_aging, aging_buckets
SELECT *, sum(amount) OVER (ORDER BY bucket_order) AS running_total
FROM (
    SELECT
        bucket_order,
        aging_bucket,
        count(*) AS invoice_count,
        ifnull(sum(invoice_amount), 0) AS amount
    FROM invoice_aging
    JOIN aging_buckets USING (aging_bucket)
    GROUP BY ALL
)
