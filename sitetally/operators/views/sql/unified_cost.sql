-- Every budget line with its figures. Percentages divide whole paise, which DuckDB does exactly.
-- uses: booked_lines
SELECT
    project_id,
    cost_code,
    cost_description,
    cost_category,
    original_budget,
    approved_variations,
    revised_budget,
    total_contract,
    total_contract - revised_budget AS contract_vs_budget,
    round(
        (total_contract * 10000000)::HUGEINT
        // nullif((revised_budget * 100)::HUGEINT, 0) * 0.001, 2
    )::DECIMAL(38, 2) AS contract_utilisation_pct,
    booked_lines.* EXCLUDE (project_id, cost_code, total_contract)
FROM stg_budget_cost_codes
JOIN booked_lines USING (project_id, cost_code)
