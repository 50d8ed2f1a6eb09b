-- The figures of lines that have no budget.
-- uses: booked_lines
SELECT * EXCLUDE (total_paid, total_unpaid)
FROM booked_lines
ANTI JOIN stg_budget_cost_codes USING (project_id, cost_code)
