"""Reconciliation and audit queries over a directory of `stg_*` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sitetally.operators.audit import (
    duplicates,
    prices,
    reconciliation,
    sampling,
    vendors,
)
from sitetally.settings import JUNE_CLOSE, Settings
from sitetally.sources.tables import read_staged_ledgers


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find references to projects, contracts and orders that do not exist."""
    return reconciliation.orphan_references(read_staged_ledgers(spark, data_dir))


def unbudgeted_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find commitments and costs with no matching budget line."""
    return reconciliation.unbudgeted_spend(read_staged_ledgers(spark, data_dir))


def invoice_po_contract_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each invoice to its purchase order and contract, and report the match status."""
    return reconciliation.invoice_po_contract_match(
        read_staged_ledgers(spark, data_dir)
    )


def stated_total_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stated totals that differ from the sum of their components."""
    return reconciliation.stated_total_mismatches(read_staged_ledgers(spark, data_dir))


def duplicate_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate invoice numbers for each vendor."""
    return duplicates.duplicate_invoices(read_staged_ledgers(spark, data_dir).invoices)


def suspect_invoice_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster likely resubmissions of the same invoice."""
    return duplicates.suspect_invoice_clusters(
        read_staged_ledgers(spark, data_dir).invoices
    )


def po_overrun_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date billing first exceeded the order amount for each overbilled order."""
    return prices.po_overrun_date(read_staged_ledgers(spark, data_dir))


def material_price_spike(
    spark: SparkSession, data_dir: str, settings: Settings = JUNE_CLOSE
) -> DataFrame:
    """Find material purchases priced well above the vendor's historical mean."""
    return prices.material_price_spike(read_staged_ledgers(spark, data_dir), settings)


def vendor_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each vendor ID to the group of IDs that belong to the same company."""
    return vendors.vendor_identity_groups(
        read_staged_ledgers(spark, data_dir).contracts
    )


def audit_sample_by_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of payments, weighted by amount."""
    return sampling.audit_sample_by_value(read_staged_ledgers(spark, data_dir).invoices)
