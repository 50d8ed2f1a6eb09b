"""Audit checks for data that the cost model leaves unvalidated, omits or double-counts."""
