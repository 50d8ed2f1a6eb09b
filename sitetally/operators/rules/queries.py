"""Violation reports and rule summaries over a directory of `stg_*` tables."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from sitetally.operators.rules import commercial, optional, summary
from sitetally.operators.rules.rule import Rule
from sitetally.settings import JUNE_CLOSE, Settings
from sitetally.sources.tables import read_staged_ledgers

# Controller review settings: lower budget thresholds and a one-month overdue invoice grace period.
CONTROLLER_REVIEW = replace(
    JUNE_CLOSE,
    utilisation_warning=Decimal("0.90"),
    variation_spike=Decimal("0.10"),
    overdue_cutoff=date(2024, 5, 31),
)


def _report_violations(
    rule: Callable[[Settings], Rule],
    spark: SparkSession,
    data_dir: str,
    settings: Settings,
) -> DataFrame:
    return rule(settings).violations(read_staged_ledgers(spark, data_dir), settings)


def _commercial_summary(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    rules = commercial.commercial_rules(settings)
    return summary.exception_summary(
        read_staged_ledgers(spark, data_dir), settings, rules
    )


def budget_contract_exceeds_budget(
    spark: SparkSession, data_dir: str, settings: Settings = JUNE_CLOSE
) -> DataFrame:
    """Return budget lines whose contracted value exceeds their budget, largest excess first."""
    return _report_violations(
        commercial.budget_contract_exceeds_budget, spark, data_dir, settings
    )


def budget_near_exhaustion(
    spark: SparkSession, data_dir: str, settings: Settings = JUNE_CLOSE
) -> DataFrame:
    """Return budget lines at or near full contract utilisation, highest utilisation first."""
    return _report_violations(
        commercial.budget_near_exhaustion, spark, data_dir, settings
    )


def budget_high_variation_pct(
    spark: SparkSession, data_dir: str, settings: Settings = JUNE_CLOSE
) -> DataFrame:
    """Return budget lines with a high variation from their original budget, highest first."""
    return _report_violations(
        commercial.budget_high_variation_pct, spark, data_dir, settings
    )


def contract_amendment_spike(
    spark: SparkSession, data_dir: str, settings: Settings = JUNE_CLOSE
) -> DataFrame:
    """Return contracts with large amendments relative to their original value, largest first."""
    return _report_violations(
        commercial.contract_amendment_spike, spark, data_dir, settings
    )


def po_open_no_invoice(
    spark: SparkSession, data_dir: str, settings: Settings = JUNE_CLOSE
) -> DataFrame:
    """Return open orders with no invoices, sorted by amount descending with nulls first."""
    return _report_violations(commercial.po_open_no_invoice, spark, data_dir, settings)


def po_over_invoiced(
    spark: SparkSession, data_dir: str, settings: Settings = JUNE_CLOSE
) -> DataFrame:
    """Return orders whose invoiced total exceeds the order amount, largest excess first."""
    return _report_violations(commercial.po_over_invoiced, spark, data_dir, settings)


def invoice_overdue_unpaid(
    spark: SparkSession, data_dir: str, settings: Settings = JUNE_CLOSE
) -> DataFrame:
    """Return unpaid invoices past their due date, oldest first."""
    return _report_violations(
        commercial.invoice_overdue_unpaid, spark, data_dir, settings
    )


def invoice_before_po_date(
    spark: SparkSession, data_dir: str, settings: Settings = JUNE_CLOSE
) -> DataFrame:
    """Return invoices dated before their purchase order, largest date gap first."""
    return _report_violations(
        commercial.invoice_before_po_date, spark, data_dir, settings
    )


def accrual_unreversed_open(
    spark: SparkSession, data_dir: str, settings: Settings = JUNE_CLOSE
) -> DataFrame:
    """Return accruals that are overdue for reversal, oldest first."""
    return _report_violations(
        commercial.accrual_unreversed_open, spark, data_dir, settings
    )


def po_exceeds_contract(
    spark: SparkSession, data_dir: str, settings: Settings = JUNE_CLOSE
) -> DataFrame:
    """Return contracts whose total order amount exceeds the contract value."""
    return _report_violations(optional.po_exceeds_contract, spark, data_dir, settings)


def forecast_exceeds_budget(
    spark: SparkSession, data_dir: str, settings: Settings = JUNE_CLOSE
) -> DataFrame:
    """Return projects whose forecast cost exceeds their budget."""
    return _report_violations(
        optional.forecast_exceeds_budget, spark, data_dir, settings
    )


def over_contracting(
    spark: SparkSession, data_dir: str, settings: Settings = JUNE_CLOSE
) -> DataFrame:
    """Return budget lines whose contracted value significantly exceeds their budget."""
    return _report_violations(optional.over_contracting, spark, data_dir, settings)


def high_cash_exposure(
    spark: SparkSession, data_dir: str, settings: Settings = JUNE_CLOSE
) -> DataFrame:
    """Return projects with a high projected cash need, broken down by component."""
    return _report_violations(optional.high_cash_exposure, spark, data_dir, settings)


def accrual_missing_reversal(
    spark: SparkSession, data_dir: str, settings: Settings = JUNE_CLOSE
) -> DataFrame:
    """Return accruals that have no reversal date."""
    return _report_violations(
        optional.accrual_missing_reversal, spark, data_dir, settings
    )


def po_outside_contract_term(
    spark: SparkSession, data_dir: str, settings: Settings = JUNE_CLOSE
) -> DataFrame:
    """Return orders dated outside their contract term."""
    return _report_violations(
        optional.po_outside_contract_term, spark, data_dir, settings
    )


def failed_rules(
    spark: SparkSession, data_dir: str, settings: Settings = JUNE_CLOSE
) -> DataFrame:
    """Return the failed commercial rules with their violation count and exposure."""
    return summary.failed_rules(_commercial_summary(spark, data_dir, settings))


def run_totals(
    spark: SparkSession, data_dir: str, settings: Settings = JUNE_CLOSE
) -> DataFrame:
    """Return the pass and fail counts and the total exposure for the commercial rules."""
    return summary.run_totals(_commercial_summary(spark, data_dir, settings))


def custom_rule_summary(
    spark: SparkSession, data_dir: str, settings: Settings = CONTROLLER_REVIEW
) -> DataFrame:
    """Summarise the commercial and optional rules, using controller thresholds by default."""
    rules = commercial.commercial_rules(settings) + optional.optional_rules(settings)
    return summary.exception_summary(
        read_staged_ledgers(spark, data_dir), settings, rules
    )
