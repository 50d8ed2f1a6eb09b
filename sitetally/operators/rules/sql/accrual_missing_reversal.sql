-- Accruals without a reversal date.
SELECT
    accrual_id,
    project_id,
    cost_code,
    vendor_id,
    accrual_month,
    round(accrued_amount * 0.0000001, 4)::DECIMAL(38, 4) AS accrued_amount_cr,
    accrual_reason
FROM stg_accruals
WHERE reversal_month IS NULL
