-- A validation run in one line.
-- uses: exception_summary
SELECT
    run_date,
    count(*) FILTER (status = 'PASS') AS rules_passed,
    count(*) FILTER (status = 'FAIL') AS rules_failed,
    sum(exposure_cr_inr) AS total_exposure_cr
FROM exception_summary
GROUP BY run_date
