-- Lines that are almost or just fully contracted.
-- uses: settings, contracted_lines
SELECT
    * EXCLUDE (budget, contracted),
    round(
        (contracted * 1000000)::HUGEINT
        // nullif((budget * 100)::HUGEINT, 0) * 0.01, 1
    )::DECIMAL(38, 1) AS utilisation_pct
FROM contracted_lines
WHERE budget <> 0
    AND contracted * sign(budget) >= (SELECT utilisation_warning FROM settings) * abs(budget)
    AND contracted * sign(budget) <= abs(budget)
