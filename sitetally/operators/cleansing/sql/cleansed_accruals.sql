-- Every row of the accruals export, typed.
-- uses: export_cells
SELECT
    any_value(as_text) FILTER (column_name = 'accrual_id') AS accrual_id,
    any_value(as_text) FILTER (column_name = 'project_id') AS project_id,
    any_value(as_text) FILTER (column_name = 'cost_code') AS cost_code,
    any_value(as_integer) FILTER (column_name = 'vendor_id') AS vendor_id,
    any_value(as_date) FILTER (column_name = 'accrual_month') AS accrual_month,
    any_value(as_money) FILTER (column_name = 'accrued_amount') AS accrued_amount,
    any_value(as_text) FILTER (column_name = 'accrual_reason') AS accrual_reason,
    any_value(as_date) FILTER (column_name = 'reversal_month') AS reversal_month
FROM export_cells
WHERE dataset = 'accruals'
GROUP BY record
