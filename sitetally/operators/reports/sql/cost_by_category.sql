-- Each category's part of the forecast.
-- uses: unified_cost
SELECT
    cost_category,
    count(*) AS line_count,
    round(sum(forecast_cost) * 0.0000001, 2)::DECIMAL(38, 2) AS forecast_cost_cr,
    round(
        (sum(forecast_cost) * 10000000)::HUGEINT
        // nullif(((sum(sum(forecast_cost)) OVER ()) * 100)::HUGEINT, 0) * 0.001, 2
    )::DECIMAL(38, 2) AS share_pct
FROM unified_cost
GROUP BY cost_category
