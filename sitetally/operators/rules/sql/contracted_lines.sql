-- Budget lines with the value under contract, in rupees and in crore.
-- uses: contract_totals
SELECT
    project_id,
    cost_code,
    cost_description,
    revised_budget::DECIMAL(38, 2) AS budget,
    total_revised_contract AS contracted,
    round(budget * 0.0000001, 2)::DECIMAL(38, 2) AS revised_budget_cr,
    round(contracted * 0.0000001, 2)::DECIMAL(38, 2) AS total_contract_cr
FROM stg_budget_cost_codes
JOIN contract_totals USING (project_id, cost_code)
