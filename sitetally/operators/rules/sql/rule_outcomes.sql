-- The number and the exposure of the violations of all fourteen rules.
-- uses: settings, rule_list, exception_log, po_exceeds_contract, forecast_exceeds_budget
-- uses: over_contracting, high_cash_exposure, accrual_missing_reversal
WITH violations AS (
    SELECT rule, exposure_cr FROM exception_log
    UNION ALL
    SELECT 'po_exceeds_contract', excess_cr::DECIMAL(38, 4) FROM po_exceeds_contract
    UNION ALL
    SELECT 'forecast_exceeds_budget', excess_cr::DECIMAL(38, 4) FROM forecast_exceeds_budget
    UNION ALL
    SELECT 'over_contracting', over_by_cr::DECIMAL(38, 4) FROM over_contracting
    UNION ALL
    SELECT 'high_cash_exposure', projected_cash_need_cr::DECIMAL(38, 4) FROM high_cash_exposure
    UNION ALL
    SELECT 'accrual_missing_reversal', accrued_amount_cr::DECIMAL(38, 4)
    FROM accrual_missing_reversal
)
SELECT
    id,
    rule,
    category,
    violation_count,
    -- Half to even: a tie above an even hundredth is cut off instead of rounded away from zero.
    if(abs(exposure) % 0.02 = 0.005, trunc(exposure, 2), round(exposure, 2))::DECIMAL(12, 2)
        AS exposure_cr_inr,
    if(violation_count > 0, 'FAIL', 'PASS') AS status,
    (SELECT as_of FROM settings) AS run_date
FROM (
    SELECT
        rule_list.*,
        count(violations.rule) AS violation_count,
        ifnull(sum(exposure_cr), 0) AS exposure
    FROM rule_list
    LEFT JOIN violations USING (rule)
    GROUP BY ALL
)
