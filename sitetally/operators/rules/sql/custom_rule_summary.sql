-- All rules under a controller's thresholds.
-- uses: controller_settings as settings, rule_outcomes
SELECT * FROM rule_outcomes
