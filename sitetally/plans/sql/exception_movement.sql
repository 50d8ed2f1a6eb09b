-- Each finding before and after the export.
-- uses: log_after_export, exception_log
SELECT
    rule,
    category,
    project_id,
    cost_code,
    record_id,
    count(*) FILTER (NOT later) AS violations_before,
    ifnull(sum(exposure_cr) FILTER (NOT later), 0) AS exposure_before_cr,
    count(*) FILTER (later) AS violations_after,
    ifnull(sum(exposure_cr) FILTER (later), 0) AS exposure_after_cr,
    CASE
        WHEN bool_and(later) THEN 'new'
        WHEN NOT bool_or(later) THEN 'resolved'
        WHEN violations_before <> violations_after THEN 'changed'
        WHEN exposure_before_cr <> exposure_after_cr THEN 'changed'
        ELSE 'same'
    END AS movement
FROM (SELECT *, false AS later FROM exception_log UNION ALL SELECT *, true FROM log_after_export)
GROUP BY rule, category, project_id, cost_code, record_id
