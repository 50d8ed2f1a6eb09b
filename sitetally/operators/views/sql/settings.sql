-- The reporting date and the thresholds that differ between runs.
SELECT
    DATE '2024-06-30' AS as_of,
    DATE '2024-06-30' AS overdue_cutoff,
    0.95 AS utilisation_warning,
    0.20 AS variation_spike
