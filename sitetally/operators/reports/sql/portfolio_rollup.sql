-- The portfolio by location and project type, with subtotals.
-- uses: project_costs, project_cash, portfolio_risk
WITH subtotals AS (
    SELECT
        CASE grouping(location, project_type)
            WHEN 0 THEN 'location_type' WHEN 1 THEN 'location' WHEN 2 THEN 'type' ELSE 'total'
        END AS level,
        location,
        project_type,
        count(*) AS project_count,
        count(*) FILTER (combined_risk = 'Critical') AS critical_count,
        ifnull(sum(revised_budget), 0) AS budget,
        ifnull(sum(forecast_cost), 0) AS forecast,
        ifnull(sum(projected_cash_need), 0) AS need
    FROM project_costs
    JOIN (SELECT project_id, projected_cash_need FROM project_cash) USING (project_id)
    JOIN (SELECT project_id, combined_risk FROM portfolio_risk) USING (project_id)
    GROUP BY CUBE (location, project_type)
)
SELECT
    * EXCLUDE (budget, forecast, need),
    round(budget * 0.0000001, 2)::DECIMAL(38, 2) AS revised_budget_cr,
    round(forecast * 0.0000001, 2)::DECIMAL(38, 2) AS forecast_cost_cr,
    round(need * 0.0000001, 2)::DECIMAL(38, 2) AS projected_cash_need_cr,
    round(
        ((forecast - budget) * 10000000)::HUGEINT
        // nullif((budget * 100)::HUGEINT, 0) * 0.001, 2
    )::DECIMAL(38, 2) AS variance_pct
FROM subtotals
