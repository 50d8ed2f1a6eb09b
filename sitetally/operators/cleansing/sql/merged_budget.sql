-- The staged budget_cost_codes with the export upserted.
-- uses: loaded_budget
SELECT * FROM loaded_budget
UNION ALL
SELECT * FROM stg_budget_cost_codes ANTI JOIN loaded_budget USING (project_id, cost_code)
