-- A least-squares line through each project's full monthly series, over the next quarter.
WITH spend AS (
    SELECT
        project_id,
        date_diff('month', DATE '2024-06-01', date_trunc('month', invoice_date)) AS step,
        sum(invoice_amount) AS amount
    FROM stg_vendor_invoices
    SEMI JOIN stg_project_master USING (project_id)
    WHERE invoice_amount IS NOT NULL AND invoice_date <= DATE '2024-06-30'
    GROUP BY ALL
),
series AS (
    SELECT project_id, unnest(generate_series(min(step), 0)) AS step FROM spend GROUP BY project_id
),
trends AS (
    SELECT
        project_id,
        count(*)::INTEGER AS months_observed,
        regr_slope(ifnull(amount, 0), step) AS monthly_slope,
        regr_intercept(ifnull(amount, 0), step) AS intercept,
        unnest([1, 2, 3]) AS ahead
    FROM series
    LEFT JOIN spend USING (project_id, step)
    GROUP BY project_id
    HAVING months_observed >= 3
)
SELECT
    project_id,
    (DATE '2024-06-01' + to_months(ahead))::DATE AS forecast_month,
    months_observed,
    monthly_slope,
    greatest(intercept + monthly_slope * ahead, 0) AS forecast_spend
FROM trends
