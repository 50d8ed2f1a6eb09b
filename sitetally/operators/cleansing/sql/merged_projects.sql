-- The staged project_master with the export upserted.
-- uses: loaded_projects
SELECT * FROM loaded_projects
UNION ALL
SELECT * FROM stg_project_master ANTI JOIN loaded_projects USING (project_id)
