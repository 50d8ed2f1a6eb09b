-- The days overdue that each aging bucket covers.
FROM (
    VALUES
        (1, 'Not Yet Due', -9999999, 0),
        (2, '0-30 Days', 1, 30),
        (3, '31-60 Days', 31, 60),
        (4, '61-90 Days', 61, 90),
        (5, '90+ Days', 91, 9999999)
) AS buckets (bucket_order, aging_bucket, first_day, last_day)
