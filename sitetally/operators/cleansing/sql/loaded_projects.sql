-- The typed project_master rows whose key is filled and unique.
-- uses: cleansed_projects
SELECT *
FROM cleansed_projects
WHERE project_id IS NOT NULL
QUALIFY count(*) OVER (PARTITION BY project_id) = 1
