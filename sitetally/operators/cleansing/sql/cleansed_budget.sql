-- Every row of the budget_cost_codes export, typed.
-- uses: export_cells
SELECT
    any_value(as_text) FILTER (column_name = 'project_id') AS project_id,
    any_value(as_text) FILTER (column_name = 'cost_code') AS cost_code,
    any_value(as_text) FILTER (column_name = 'cost_description') AS cost_description,
    any_value(as_money) FILTER (column_name = 'original_budget') AS original_budget,
    any_value(as_money) FILTER (column_name = 'approved_variations') AS approved_variations,
    any_value(as_money) FILTER (column_name = 'revised_budget') AS revised_budget,
    any_value(as_date) FILTER (column_name = 'revision_date') AS revision_date,
    any_value(as_text) FILTER (column_name = 'revision_reason') AS revision_reason,
    any_value(as_text) FILTER (column_name = 'cost_category') AS cost_category
FROM export_cells
WHERE dataset = 'budget_cost_codes'
GROUP BY record
