-- Lines with more under contract than their budget.
-- uses: contracted_lines
SELECT
    * EXCLUDE (budget, contracted),
    round((contracted - budget) * 0.0000001, 2)::DECIMAL(38, 2) AS over_by_cr
FROM contracted_lines
WHERE contracted > budget
