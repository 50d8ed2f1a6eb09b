"""Reporting jobs that read a directory of `stg_*` tables.

Jobs that write tables use a warehouse at `output_dir`, or a temporary one if it is not given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sitetally.plans import dashboards, preview, validate
from sitetally.plans.catalog import Catalog
from sitetally.settings import JULY_CLOSE, JUNE_CLOSE, Settings
from sitetally.sources.tables import (
    read_raw_ledgers,
    read_staged_ledgers,
    create_staged_warehouse,
)


def exception_summary(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = JUNE_CLOSE,
    output_dir: str | None = None,
) -> DataFrame:
    """Validate the ledgers against the nine commercial rules and return the stored summary."""
    return validate.validate(
        create_staged_warehouse(spark, data_dir, output_dir), settings
    )


def exception_log(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = JUNE_CLOSE,
    output_dir: str | None = None,
) -> DataFrame:
    """Write all commercial rule violations to the exception log and return this run's entries."""
    return validate.log_exceptions(
        create_staged_warehouse(spark, data_dir, output_dir), settings
    )


def refresh_dashboards(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = JUNE_CLOSE,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the nine dashboard datasets and return their control totals."""
    return dashboards.refresh_dashboards(
        create_staged_warehouse(spark, data_dir, output_dir), settings
    )


def publish_views(
    spark: SparkSession, data_dir: str, settings: Settings = JUNE_CLOSE
) -> DataFrame:
    """Register the tables and views in the session and return the views' control totals."""
    return Catalog(create_staged_warehouse(spark, data_dir), settings).control_totals()


def risk_movement(
    spark: SparkSession,
    data_dir: str,
    before: Settings = JUNE_CLOSE,
    after: Settings = JULY_CLOSE,
) -> DataFrame:
    """Preview how applying the `raw_*` export to the ledgers would change each project's risk."""
    staged = read_staged_ledgers(spark, data_dir)
    exports = read_raw_ledgers(spark, data_dir)
    return preview.preview_risk(staged, exports, before, after)


def exception_movement(
    spark: SparkSession,
    data_dir: str,
    before: Settings = JUNE_CLOSE,
    after: Settings = JULY_CLOSE,
) -> DataFrame:
    """Return the violations that the `raw_*` export would introduce, change or resolve."""
    staged = read_staged_ledgers(spark, data_dir)
    exports = read_raw_ledgers(spark, data_dir)
    return preview.preview_exceptions(staged, exports, before, after)


def ledger_audit_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the old and new value of each staged field that the `raw_*` export would overwrite."""
    return preview.preview_changes(
        read_staged_ledgers(spark, data_dir), read_raw_ledgers(spark, data_dir)
    )
