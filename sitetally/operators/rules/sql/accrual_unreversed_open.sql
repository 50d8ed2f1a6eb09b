-- Accruals whose reversal date has passed.
-- uses: settings
SELECT
    accrual_id,
    project_id,
    cost_code,
    vendor_id,
    accrual_month,
    reversal_month,
    round(accrued_amount * 0.0000001, 4)::DECIMAL(38, 4) AS accrued_amount_cr,
    accrual_reason,
    (as_of - reversal_month)::INTEGER AS days_past_reversal
FROM stg_accruals
JOIN settings ON reversal_month < as_of
