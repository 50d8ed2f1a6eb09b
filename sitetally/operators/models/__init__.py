"""Estimation, forecasting and scoring models built on the ledgers."""
