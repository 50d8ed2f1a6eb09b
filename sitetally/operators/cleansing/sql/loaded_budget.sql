-- The typed budget_cost_codes rows whose key is filled and unique.
-- uses: cleansed_budget
SELECT *
FROM cleansed_budget
WHERE project_id IS NOT NULL AND cost_code IS NOT NULL
QUALIFY count(*) OVER (PARTITION BY project_id, cost_code) = 1
