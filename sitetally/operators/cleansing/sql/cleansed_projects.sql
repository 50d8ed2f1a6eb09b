-- Every row of the project_master export, typed.
-- uses: export_cells
SELECT
    any_value(as_text) FILTER (column_name = 'project_id') AS project_id,
    any_value(as_text) FILTER (column_name = 'project_name') AS project_name,
    any_value(as_text) FILTER (column_name = 'location') AS location,
    any_value(as_text) FILTER (column_name = 'project_type') AS project_type,
    any_value(as_date) FILTER (column_name = 'planned_start_date') AS planned_start_date,
    any_value(as_date) FILTER (column_name = 'planned_end_date') AS planned_end_date,
    any_value(as_date) FILTER (column_name = 'revised_end_date') AS revised_end_date,
    any_value(as_text) FILTER (column_name = 'currency') AS currency,
    any_value(as_text) FILTER (column_name = 'status') AS status,
    any_value(as_money) FILTER (column_name = 'total_original_budget') AS total_original_budget
FROM export_cells
WHERE dataset = 'project_master'
GROUP BY record
