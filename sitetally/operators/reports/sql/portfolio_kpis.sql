-- The portfolio's budget, forecast and variance.
-- uses: project_costs
SELECT
    project_count,
    round(budget * 0.0000001, 2)::DECIMAL(38, 2) AS revised_budget_cr,
    round(forecast * 0.0000001, 2)::DECIMAL(38, 2) AS forecast_cost_cr,
    round((forecast - budget) * 0.0000001, 2)::DECIMAL(38, 2) AS variance_cr,
    round(
        ((forecast - budget) * 10000000)::HUGEINT
        // nullif((budget * 100)::HUGEINT, 0) * 0.001, 2
    )::DECIMAL(38, 2) AS variance_pct
FROM (
    SELECT
        count(*) AS project_count,
        ifnull(sum(revised_budget), 0) AS budget,
        ifnull(sum(forecast_cost), 0) AS forecast
    FROM project_costs
)
