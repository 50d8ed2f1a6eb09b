-- The settings of the period close that follows.
SELECT
    DATE '2024-07-31' AS as_of,
    DATE '2024-07-31' AS overdue_cutoff,
    0.95 AS utilisation_warning,
    0.20 AS variation_spike
