-- Every unpaid invoice of a known project with its age.
-- uses: settings, aging_buckets
SELECT
    project_id,
    project_name,
    invoice_number,
    vendor_id,
    invoice_amount,
    round(invoice_amount * 0.0000001, 4)::DECIMAL(38, 4) AS invoice_amount_cr,
    invoice_date,
    due_date,
    days::INTEGER AS days_overdue,
    aging_bucket
FROM (SELECT *, (SELECT as_of FROM settings) - due_date AS days FROM stg_vendor_invoices)
JOIN stg_project_master USING (project_id)
JOIN aging_buckets ON ifnull(days, 91) BETWEEN first_day AND last_day
WHERE payment_status = 'Unpaid'
