-- Lines whose variations are large against the original budget.
-- uses: settings
SELECT
    project_id,
    cost_code,
    cost_description,
    round(original_budget * 0.0000001, 2)::DECIMAL(38, 2) AS original_budget_cr,
    round(approved_variations * 0.0000001, 2)::DECIMAL(38, 2) AS approved_variations_cr,
    round(revised_budget * 0.0000001, 2)::DECIMAL(38, 2) AS revised_budget_cr,
    round(
        (abs(approved_variations)::DECIMAL(38, 2) * 1000000)::HUGEINT
        // nullif((original_budget * 100)::HUGEINT, 0) * 0.01, 1
    )::DECIMAL(38, 1) AS variation_pct,
    revision_reason
FROM stg_budget_cost_codes
WHERE original_budget > 0
    AND abs(approved_variations) > (SELECT variation_spike FROM settings) * original_budget
