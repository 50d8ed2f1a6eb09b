"""Keep the materialized unified cost model in sync with the ledgers."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitetally.ledgers import (
    ALL_LEDGERS,
    COST_LEDGERS,
    INVOICES,
    BUDGET_LINE_KEY,
    Ledgers,
    LedgerSpec,
)
from sitetally.operators.joins import fits_broadcast, narrowed, union_by_name
from sitetally.operators.views import cost, totals
from sitetally.plans.update import LedgerUpdate, prepare_updates, get_updated_tables
from sitetally.sources.files import COMPACT_CODEC
from sitetally.sources.scratch import IntermediateTables
from sitetally.sources.warehouse import Snapshot, Warehouse

MODEL_TABLE = "unified_cost"


def write_unified_cost(warehouse: Warehouse) -> DataFrame:
    """Build the cost model from the staged ledgers, then commit and return it."""
    snapshot = warehouse.snapshot()
    table = warehouse.write(MODEL_TABLE, cost.unified_cost(snapshot.ledgers()))
    return snapshot.commit({MODEL_TABLE: table}).read(MODEL_TABLE)


def _model_is_current(snapshot: Snapshot) -> bool:
    model_version = snapshot.tables[MODEL_TABLE].version
    return all(
        snapshot.tables[spec.table].version <= model_version for spec in COST_LEDGERS
    )


def _find_affected_lines(
    updates: Sequence[LedgerUpdate],
    orders_df: DataFrame,
    intermediates: IntermediateTables,
) -> DataFrame:
    """Return the budget line keys of incoming and replaced rows, and of their invoiced orders."""
    affected_dfs = []
    for update in updates:
        changed_df = update.export.union(update.replaced)
        if update.spec is INVOICES:
            changed_df = intermediates.store(
                changed_df.select(*BUDGET_LINE_KEY, "po_number").distinct()
            )
            po_numbers_df = changed_df.select("po_number").distinct()
            affected_dfs.append(orders_df.join(po_numbers_df, "po_number", "left_semi"))
        affected_dfs.append(changed_df)
    return intermediates.store(
        union_by_name(df.select(BUDGET_LINE_KEY) for df in affected_dfs).distinct()
    )


def _rebuild_lines(
    model_df: DataFrame,
    ledgers: Ledgers,
    line_keys_df: DataFrame,
    intermediates: IntermediateTables,
) -> DataFrame:
    """Recompute a small set of budget lines in the model without shuffling other lines' rows."""

    def filter_affected(df: DataFrame) -> DataFrame:
        return df.join(line_keys_df, BUDGET_LINE_KEY, "left_semi")

    orders_df = intermediates.store(
        filter_affected(ledgers.orders).select(
            "po_number", *BUDGET_LINE_KEY, "po_amount"
        )
    )
    line_totals = [
        totals.contract_totals(filter_affected(ledgers.contracts)),
        totals.po_totals(
            orders_df, narrowed(ledgers.invoices, orders_df, ["po_number"])
        ),
        totals.invoice_totals(filter_affected(ledgers.invoices)),
        totals.accrual_totals(filter_affected(ledgers.accruals)),
    ]
    rebuilt_df = cost.cost_model(filter_affected(ledgers.budget), line_totals)
    return model_df.join(line_keys_df, BUDGET_LINE_KEY, "left_anti").unionByName(
        rebuilt_df
    )


def _patch_or_rebuild_model(
    snapshot: Snapshot,
    updates: Sequence[LedgerUpdate],
    intermediates: IntermediateTables,
) -> DataFrame:
    """Update the model incrementally if it is current and the export is small, else rebuild it."""
    ledgers = replace(
        snapshot, tables=snapshot.tables | get_updated_tables(updates)
    ).ledgers()
    cost_updates = [update for update in updates if update.spec in COST_LEDGERS]
    can_broadcast = all(fits_broadcast(update.export) for update in cost_updates)
    if cost_updates and can_broadcast and _model_is_current(snapshot):
        line_keys_df = _find_affected_lines(cost_updates, ledgers.orders, intermediates)
        if fits_broadcast(line_keys_df):
            return _rebuild_lines(
                snapshot.read(MODEL_TABLE), ledgers, line_keys_df, intermediates
            )
    return cost.unified_cost(ledgers)


def _with_change_columns(model_df: DataFrame, previous_df: DataFrame) -> DataFrame:
    row_struct = F.struct(*model_df.columns)
    change_type = (
        F.when(F.isnull("earlier"), "new")
        .when(F.col("earlier") == row_struct, "same")
        .otherwise("changed")
    )
    return model_df.join(
        previous_df.select(*BUDGET_LINE_KEY, row_struct.alias("earlier")),
        BUDGET_LINE_KEY,
        "left",
    ).select(
        *model_df.columns,
        change_type.alias("change"),
        (F.col("forecast_cost") - F.col("earlier.forecast_cost")).alias(
            "forecast_change"
        ),
    )


def refresh_unified_cost(
    warehouse: Warehouse, export_dir: str, specs: Sequence[LedgerSpec] = ALL_LEDGERS
) -> DataFrame:
    """Apply an export to the given ledgers and refresh the stored model in a single commit.

    Returns the model with each line's `change` (`new`, `changed` or `same`) and `forecast_change`.
    If the model table does not exist yet, it is first built from the staged ledgers and committed.
    """
    if MODEL_TABLE not in warehouse.snapshot().tables:
        write_unified_cost(warehouse)
    snapshot = warehouse.snapshot()
    with IntermediateTables(COMPACT_CODEC) as intermediates:
        updates = prepare_updates(snapshot, export_dir, specs, intermediates)
        model_table = warehouse.write(
            MODEL_TABLE, _patch_or_rebuild_model(snapshot, updates, intermediates)
        )
    new_snapshot = snapshot.commit(
        get_updated_tables(updates) | {MODEL_TABLE: model_table}
    )
    return _with_change_columns(
        new_snapshot.read(MODEL_TABLE), snapshot.read(MODEL_TABLE)
    )
