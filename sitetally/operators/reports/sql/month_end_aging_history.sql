-- Each known project's outstanding invoices at twelve month ends.
-- uses: aging_buckets
WITH month_ends AS (
    SELECT last_day(month) AS month_end
    FROM generate_series(DATE '2023-07-01', DATE '2024-06-01', INTERVAL 1 MONTH) AS months (month)
)
SELECT
    month_end,
    project_id,
    aging_bucket,
    count(*) AS invoice_count,
    ifnull(sum(invoice_amount), 0) AS amount
FROM stg_vendor_invoices
SEMI JOIN stg_project_master USING (project_id)
JOIN month_ends ON invoice_date <= month_end
JOIN aging_buckets ON ifnull(month_end - due_date, 91) BETWEEN first_day AND last_day
WHERE payment_status = 'Unpaid' OR (payment_status = 'Paid' AND payment_date > month_end)
GROUP BY ALL
