"""Month-end close: atomically publish ledgers, exceptions and report datasets for a close date."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitetally.functions.money import zero_if_null
from sitetally.ledgers import ALL_LEDGERS, Ledgers
from sitetally.operators.joins import union_by_name
from sitetally.operators.rules import summary
from sitetally.operators.rules.commercial import commercial_rules
from sitetally.operators.views.totals import with_materialized_billing
from sitetally.plans.dashboards import PAGES, build_dashboard_datasets
from sitetally.plans.update import prepare_updates, get_updated_tables
from sitetally.plans.validate import LOG_TABLE, SUMMARY_TABLE
from sitetally.session import run_concurrently, create_literal_df
from sitetally.settings import Settings
from sitetally.sources.files import COMPACT_CODEC
from sitetally.sources.scratch import IntermediateTables
from sitetally.sources.warehouse import MissingTable, Snapshot, Table, Warehouse

CLOSES_TABLE = "closes"
_CLOSES_SCHEMA = "close_date date, version int"

# Maps each table in a close to the column summed for its control total.
CLOSE_CONTROL_COLUMNS = {
    **{spec.table: spec.control_amount for spec in ALL_LEDGERS},
    SUMMARY_TABLE: "exposure_cr_inr",
    LOG_TABLE: "exposure_cr",
    **{
        name: amount_col
        for datasets in PAGES.values()
        for name, amount_col in datasets.items()
    },
}


class PeriodClosed(ValueError):
    """Raised when a later period is already closed, so the ledgers no longer reflect this one."""


def get_closed_periods(snapshot: Snapshot) -> dict[date, int]:
    """Return a mapping from each close date to the commit version that published it."""
    return (
        dict(snapshot.read(CLOSES_TABLE).collect())
        if CLOSES_TABLE in snapshot.tables
        else {}
    )


def read_close(warehouse: Warehouse, close_date: date) -> Snapshot:
    """Return a snapshot of the seventeen tables in a close, as of their published version."""
    version = get_closed_periods(warehouse.snapshot()).get(close_date)
    if version is None:
        raise MissingTable(f"No close of {close_date} in {warehouse.root}")
    snapshot = warehouse.snapshot(version)
    tables = {name: snapshot.tables[name] for name in CLOSE_CONTROL_COLUMNS}
    tables[LOG_TABLE] = tables[LOG_TABLE].only([close_date.isoformat()])
    return replace(snapshot, tables=tables)


def close_control_totals(warehouse: Warehouse, close_date: date) -> DataFrame:
    """Return the row count and control total of each published table in a close."""
    snapshot = read_close(warehouse, close_date)
    return union_by_name(
        snapshot.read(name).agg(
            F.lit(close_date).alias("close_date"),
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            zero_if_null(F.sum(amount_col))
            .cast("decimal(38,4)")
            .alias("control_total"),
        )
        for name, amount_col in CLOSE_CONTROL_COLUMNS.items()
    )


def _write_exception_tables(
    warehouse: Warehouse, ledgers: Ledgers, settings: Settings
) -> dict[str, Table]:
    """Write the exception log and aggregate the summary from it, so rules are evaluated once."""
    rules = commercial_rules(settings)
    label = settings.as_of.isoformat()
    log_table = warehouse.write(
        LOG_TABLE, summary.exception_log(ledgers, settings, rules), label
    )
    bound_rules = summary.bind_rules_to_log(rules, warehouse.open(log_table))
    summary_df = summary.exception_summary(ledgers, settings, bound_rules)
    return {
        LOG_TABLE: log_table,
        SUMMARY_TABLE: warehouse.write(SUMMARY_TABLE, summary_df, label),
    }


def _write_reports(
    warehouse: Warehouse, ledgers: Ledgers, settings: Settings
) -> dict[str, Table]:
    spark = warehouse.spark
    label = settings.as_of.isoformat()
    with IntermediateTables(COMPACT_CODEC) as intermediates:
        datasets = build_dashboard_datasets(ledgers, settings, intermediates)
        tables = run_concurrently(
            spark, lambda item: warehouse.write(*item, label), datasets.items()
        )
    return dict(zip(datasets, tables))


def close_month(
    spark: SparkSession, export_dir: str | None, output_dir: str, settings: Settings
) -> DataFrame:
    """Close the ledgers as of `settings.as_of` and return the control totals.

    Applies the export, if given, to all six ledgers, validates them, builds the reports and
    publishes everything in one commit. A failed load or interrupted run therefore changes nothing.
    Rule violations are recorded but do not fail the job. The latest close can be rerun; earlier
    closes are immutable.
    """
    warehouse = Warehouse(spark, output_dir)
    label = settings.as_of.isoformat()
    snapshot = warehouse.snapshot()
    if (
        latest_close := max(get_closed_periods(snapshot), default=settings.as_of)
    ) > settings.as_of:
        raise PeriodClosed(f"Cannot close {label} after {latest_close}")

    with IntermediateTables(COMPACT_CODEC) as intermediates:
        updates = (
            prepare_updates(snapshot, export_dir, ALL_LEDGERS, intermediates)
            if export_dir
            else []
        )
        tables = get_updated_tables(updates)
        ledgers = with_materialized_billing(
            replace(snapshot, tables=snapshot.tables | tables).ledgers(), intermediates
        )
        writers = (_write_exception_tables, _write_reports)
        for written_tables in run_concurrently(
            spark, lambda writer: writer(warehouse, ledgers, settings), writers
        ):
            tables |= written_tables
    close_entry_df = create_literal_df(
        spark, [(settings.as_of, snapshot.version + 1)], _CLOSES_SCHEMA
    )
    tables[CLOSES_TABLE] = warehouse.write(CLOSES_TABLE, close_entry_df, label)
    for history_table in (LOG_TABLE, CLOSES_TABLE):
        tables[history_table] = tables[history_table].added_to(
            snapshot.tables.get(history_table)
        )
    snapshot.commit(tables)
    return close_control_totals(warehouse, settings.as_of)
