-- Projects that are forecast to overrun.
-- uses: project_costs
SELECT
    project_id,
    project_name,
    round(revised_budget * 0.0000001, 2)::DECIMAL(38, 2) AS revised_budget_cr,
    round(forecast_cost * 0.0000001, 2)::DECIMAL(38, 2) AS forecast_cost_cr,
    round(overrun * 0.0000001, 2)::DECIMAL(38, 2) AS excess_cr
FROM project_costs
WHERE overrun > 0
