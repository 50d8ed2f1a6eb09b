-- A controller's own thresholds.
SELECT
    DATE '2024-06-30' AS as_of,
    DATE '2024-05-31' AS overdue_cutoff,
    0.90 AS utilisation_warning,
    0.10 AS variation_spike
