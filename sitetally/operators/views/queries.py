"""Analytical views over a directory of `stg_*` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sitetally.operators.views import aging, cash, cost, risk, totals
from sitetally.settings import JUNE_CLOSE, Settings
from sitetally.sources.tables import read_staged_ledgers


def contract_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contract count and value per project and cost code."""
    return totals.contract_totals(read_staged_ledgers(spark, data_dir).contracts)


def po_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ordered, invoiced and uninvoiced PO amounts per project and cost code."""
    ledgers = read_staged_ledgers(spark, data_dir)
    return totals.po_totals(ledgers.orders, ledgers.invoices)


def invoice_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invoiced, paid and unpaid amounts per project and cost code."""
    return totals.invoice_totals(read_staged_ledgers(spark, data_dir).invoices)


def accrual_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accrual count and amount per project and cost code."""
    return totals.accrual_totals(read_staged_ledgers(spark, data_dir).accruals)


def unified_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every budget line with its commitments, costs and forecast."""
    return cost.unified_cost(read_staged_ledgers(spark, data_dir))


def forecast_summary(
    spark: SparkSession, data_dir: str, settings: Settings = JUNE_CLOSE
) -> DataFrame:
    """Return each project's forecast versus budget."""
    return cost.forecast_summary(read_staged_ledgers(spark, data_dir), settings)


def cashflow_projection(
    spark: SparkSession, data_dir: str, settings: Settings = JUNE_CLOSE
) -> DataFrame:
    """Return each project's cash position and projected cash need."""
    return cash.cashflow_projection(read_staged_ledgers(spark, data_dir), settings)


def invoice_aging(
    spark: SparkSession, data_dir: str, settings: Settings = JUNE_CLOSE
) -> DataFrame:
    """Return unpaid invoices with their days overdue and aging bucket."""
    return aging.invoice_aging(read_staged_ledgers(spark, data_dir), settings)


def portfolio_risk(
    spark: SparkSession, data_dir: str, settings: Settings = JUNE_CLOSE
) -> DataFrame:
    """Return projects with their cost and cash risk tiers, stress test results and rank."""
    return risk.portfolio_risk(read_staged_ledgers(spark, data_dir), settings)
