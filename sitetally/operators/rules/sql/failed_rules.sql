-- The commercial rules that have violations.
-- uses: exception_summary
SELECT category, rule, violation_count, exposure_cr_inr
FROM exception_summary
WHERE violation_count > 0
