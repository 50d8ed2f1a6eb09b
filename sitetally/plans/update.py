"""Incrementally upsert a newer export into the staging tables instead of reloading them.

The export is appended as a new part of its ledger table, and only parts containing replaced records
are rewritten. Applying an export is idempotent and each job commits only at the end, so any job
here can safely be rerun after an interruption.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitetally.ledgers import INVOICES, KEYED_LEDGERS, LedgerSpec
from sitetally.operators.cleansing.merging import (
    get_retained_rows,
    get_replaced_rows,
    with_merge_action,
)
from sitetally.operators.joins import union_by_name
from sitetally.operators.key_filter import KeyBloomFilter
from sitetally.plans.load import cleanse, write_cleansed
from sitetally.session import run_concurrently
from sitetally.sources.exports import Export, find_export
from sitetally.sources.scratch import IntermediateTables
from sitetally.sources.warehouse import Snapshot, Table, Warehouse

CHANGE_LOG_TABLE = "load_changes"


@dataclass(frozen=True)
class LedgerUpdate:
    """The result of upserting an export into one ledger, written but not yet committed.

    Attributes:
        export: The accepted rows of the export.
        replaced: The staged rows replaced by the export.
        kept: All other staged rows.
        tables: The tables to commit, keyed by name.
    """

    spec: LedgerSpec
    export: DataFrame
    replaced: DataFrame
    kept: DataFrame
    tables: dict[str, Table]


def _prepare_update(
    snapshot: Snapshot, export: Export, intermediates: IntermediateTables
) -> LedgerUpdate:
    warehouse, spec = snapshot.warehouse, export.spec
    load_result = write_cleansed(warehouse, cleanse(warehouse, export, intermediates))
    empty_table = Table.empty(spec.schema)
    incoming_table = load_result.tables[spec.table]
    accepted_df = warehouse.open(incoming_table)
    replaced_df = warehouse.open(empty_table)

    retained_table = snapshot.tables.get(spec.table, empty_table)
    if load_result.rows_loaded and retained_table.parts:
        staged_df = union_by_name(
            warehouse.open(retained_table.only([label])).withColumn(
                "part", F.lit(label)
            )
            for label in retained_table.parts
        )
        bloom_filter = KeyBloomFilter(accepted_df, spec.identity, intermediates)
        replaced_df, affected_parts = intermediates.store_and_measure(
            get_replaced_rows(bloom_filter.candidates(staged_df), accepted_df, spec),
            F.collect_set("part"),
        )
        if affected_parts:
            affected_df = warehouse.open(retained_table.only(affected_parts))
            retained_candidates_df = get_retained_rows(
                bloom_filter.candidates(affected_df), replaced_df, spec
            )
            retained_df = bloom_filter.others(affected_df).unionByName(
                retained_candidates_df
            )
            rewritten_table = warehouse.write(
                spec.table, retained_df.to(spec.schema), f"kept-{snapshot.version}"
            )
            retained_table = rewritten_table.added_to(
                retained_table.only(retained_table.parts.keys() - affected_parts)
            )
    incoming_table = (
        incoming_table.labelled(f"export-{snapshot.version}")
        if load_result.rows_loaded
        else empty_table
    )
    tables = load_result.tables | {spec.table: incoming_table.added_to(retained_table)}
    return LedgerUpdate(
        spec,
        accepted_df,
        replaced_df.to(spec.schema),
        warehouse.open(retained_table),
        tables,
    )


def prepare_updates(
    snapshot: Snapshot,
    export_dir: str,
    specs: Sequence[LedgerSpec],
    intermediates: IntermediateTables,
) -> list[LedgerUpdate]:
    """Validate the exports' headers, then cleanse and upsert the exports concurrently."""
    spark = snapshot.warehouse.spark
    exports = [find_export(spark, export_dir, spec) for spec in specs]
    return run_concurrently(
        spark, lambda export: _prepare_update(snapshot, export, intermediates), exports
    )


def get_updated_tables(updates: Sequence[LedgerUpdate]) -> dict[str, Table]:
    """Return all tables to commit for the given updates, keyed by name."""
    return {name: table for update in updates for name, table in update.tables.items()}


def _build_change_log_entries(df: DataFrame, spec: LedgerSpec) -> DataFrame:
    cost_code = (
        F.col("cost_code")
        if "cost_code" in spec.columns
        else F.lit(None).cast("string")
    )
    return df.select(
        F.lit(spec.name).alias("dataset"),
        F.col(spec.key[0]).alias("record_id"),
        cost_code.alias("cost_code"),
        F.col(spec.control_amount).alias("amount"),
        "action",
    )


def incremental_load(warehouse: Warehouse, export_dir: str) -> DataFrame:
    """Upsert the five keyed ledgers and return every resulting key with its merge action.

    Keys accepted from the export are `inserted`, `updated` or `unchanged`, and are also written to
    `load_changes`. Staged keys that the export omits, or whose new rows were rejected, are `kept`.
    """
    snapshot = warehouse.snapshot()
    with IntermediateTables() as intermediates:
        updates = prepare_updates(snapshot, export_dir, KEYED_LEDGERS, intermediates)
        changes_df = union_by_name(
            _build_change_log_entries(
                with_merge_action(update.export, update.replaced, update.spec),
                update.spec,
            )
            for update in updates
        )
        log_tables = {CHANGE_LOG_TABLE: warehouse.write(CHANGE_LOG_TABLE, changes_df)}
    new_snapshot = snapshot.commit(get_updated_tables(updates) | log_tables)
    retained_dfs = (
        _build_change_log_entries(
            update.kept.withColumn("action", F.lit("kept")), update.spec
        )
        for update in updates
    )
    return union_by_name([new_snapshot.read(CHANGE_LOG_TABLE), *retained_dfs])


def merge_invoices(warehouse: Warehouse, export_dir: str) -> DataFrame:
    """Upsert an invoice export, replacing each invoice's older records, and return the table."""
    snapshot = warehouse.snapshot()
    with IntermediateTables() as intermediates:
        updates = prepare_updates(snapshot, export_dir, [INVOICES], intermediates)
    return snapshot.commit(get_updated_tables(updates)).read(INVOICES.table)
