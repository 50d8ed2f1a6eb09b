"""Convert raw string exports into typed ledger rows with unique keys."""
