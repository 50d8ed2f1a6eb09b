-- The number and amount of accruals per line.
SELECT project_id, cost_code, count(*) AS accrual_count, sum(accrued_amount) AS total_accrued
FROM stg_accruals
GROUP BY ALL
