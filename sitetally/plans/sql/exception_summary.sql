-- The outcome of the nine commercial rules.
-- uses: rule_outcomes
SELECT * FROM rule_outcomes WHERE id <= 9
