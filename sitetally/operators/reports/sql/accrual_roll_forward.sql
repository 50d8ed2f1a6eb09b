-- Each project's accrual balance through twelve months.
WITH accrual_months AS (
    SELECT
        project_id,
        accrued_amount AS amount,
        date_trunc('month', accrual_month) AS added_in,
        date_trunc('month', greatest(accrual_month, ifnull(reversal_month, DATE '9999-12-31')))
            AS reversed_in,
        unnest(generate_series(DATE '2023-07-01', DATE '2024-06-01', INTERVAL 1 MONTH))::DATE
            AS month
    FROM stg_accruals
    WHERE accrual_month IS NOT NULL AND accrued_amount IS NOT NULL
)
SELECT
    project_id,
    month,
    sum(if(added_in < month AND reversed_in >= month, amount, 0)) AS opening_balance,
    sum(if(added_in = month, amount, 0)) AS added,
    sum(if(reversed_in = month, amount, 0)) AS reversed,
    sum(if(added_in <= month AND reversed_in > month, amount, 0)) AS closing_balance
FROM accrual_months
GROUP BY ALL
