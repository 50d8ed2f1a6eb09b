"""Dashboard datasets and management reports, derived from the views."""
