-- The budgeted value of each project's work done, against its cost and its plan.
-- uses: settings, unified_cost
WITH reports AS (
    SELECT project_id, cost_code, percent_complete
    FROM line_progress, settings
    WHERE progress_month <= as_of AND percent_complete BETWEEN 0 AND 100
    QUALIFY row_number() OVER (
        PARTITION BY project_id, cost_code ORDER BY progress_month DESC, progress_id DESC
    ) = 1
),
lines AS (
    SELECT
        project_id,
        ifnull(revised_budget, 0)::DECIMAL(30, 2) AS allowed,
        total_invoiced + total_accrued AS spent,
        round(allowed * ifnull(percent_complete, 0) * 0.01, 2) AS earned,
        CASE
            WHEN (baseline_finish >= baseline_start) IS NOT TRUE THEN earned
            WHEN as_of < baseline_start THEN 0
            WHEN as_of > baseline_finish THEN allowed
            ELSE round(
                (allowed * 1000)::HUGEINT * (as_of - baseline_start + 1)
                // (baseline_finish - baseline_start + 1) * 0.001, 2
            )
        END AS planned
    FROM unified_cost
    SEMI JOIN stg_project_master USING (project_id)
    LEFT JOIN reports USING (project_id, cost_code)
    LEFT JOIN line_baselines USING (project_id, cost_code), settings
)
SELECT
    project_id,
    sum(allowed) AS budget,
    sum(planned) AS planned_value,
    sum(earned) AS earned_value,
    sum(spent) AS actual_cost,
    sum(earned) - sum(spent) AS cost_variance,
    sum(earned) - sum(planned) AS schedule_variance,
    sum(earned) / nullif(sum(spent), 0) AS cpi,
    sum(earned) / nullif(sum(planned), 0) AS spi,
    sum(allowed) / nullif(cpi, 0) AS estimate_at_completion
FROM lines
GROUP BY project_id
