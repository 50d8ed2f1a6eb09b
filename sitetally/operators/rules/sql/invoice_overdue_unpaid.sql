-- Unpaid invoices that were due before the cutoff.
-- uses: settings, aging_buckets
SELECT
    invoice_number,
    project_id,
    cost_code,
    vendor_id,
    round(invoice_amount * 0.0000001, 4)::DECIMAL(38, 4) AS invoice_amount_cr,
    invoice_date,
    due_date,
    (as_of - due_date)::INTEGER AS days_overdue,
    lower(aging_bucket) AS aging_bucket
FROM stg_vendor_invoices
JOIN settings ON due_date < overdue_cutoff
JOIN aging_buckets ON as_of - due_date BETWEEN first_day AND last_day
WHERE payment_status = 'Unpaid'
