-- Contracted value against budget per cost code.
-- uses: unified_cost
SELECT
    cost_code,
    count(*) AS line_count,
    sum(revised_budget) AS revised_budget,
    sum(total_contract) AS total_contract,
    round(
        (sum(total_contract) * 10000000)::HUGEINT
        // nullif((sum(revised_budget) * 100)::HUGEINT, 0) * 0.001, 2
    )::DECIMAL(38, 2) AS utilisation_pct
FROM unified_cost
GROUP BY cost_code
