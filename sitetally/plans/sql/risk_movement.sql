-- Each project's risk before and after the export.
-- uses: risk_after_export, portfolio_risk
SELECT
    project_id,
    earlier.combined_risk AS risk_before,
    later.combined_risk AS risk_after,
    earlier.variance_pct AS variance_pct_before,
    later.variance_pct AS variance_pct_after,
    earlier.projected_cash_need_cr AS need_before_cr,
    later.projected_cash_need_cr AS need_after_cr,
    earlier.risk_rank AS rank_before,
    later.risk_rank AS rank_after,
    CASE
        WHEN risk_before IS NULL THEN 'new'
        WHEN risk_before = risk_after THEN 'same'
        WHEN list_position(['Low', 'Medium', 'High', 'Critical'], risk_before)
            < list_position(['Low', 'Medium', 'High', 'Critical'], risk_after) THEN 'worse'
        ELSE 'better'
    END AS movement
FROM risk_after_export AS later
LEFT JOIN portfolio_risk AS earlier USING (project_id)
