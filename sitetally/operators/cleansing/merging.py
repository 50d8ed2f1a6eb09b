"""Upsert an incremental export into a staged ledger.

The merged ledger is the union of the export and the unmatched staged rows. Avoiding a full outer
join lets Spark broadcast a small export and apply it without shuffling the ledger. For a large
export, only the staged rows that pass a Bloom filter of its keys are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitetally.ledgers import INVOICES, Ledgers, LedgerSpec
from sitetally.operators.cleansing.cells import conform_schema
from sitetally.operators.cleansing.keys import (
    filter_accepted,
    find_key_violations,
    with_rejection_reason,
)
from sitetally.operators.joins import fits_broadcast, skew_aware_join
from sitetally.operators.key_filter import KeyBloomFilter
from sitetally.session import run_concurrently
from sitetally.sources.scratch import IntermediateTables, materialize


def _join_invoices(staged_df: DataFrame, export_df: DataFrame, how: str) -> DataFrame:
    """Join invoices on number and vendor. If either is null, only an identical row matches."""
    has_null_key = F.isnull("invoice_number") | F.isnull("vendor_id")
    # Non-null join keys let the join reuse the partitioning from `distinct`.
    key_exprs = {
        "_number": F.coalesce("invoice_number", F.lit("")),
        "_vendor": F.coalesce("vendor_id", F.lit(0)),
        "_whole_row": F.when(
            has_null_key, F.to_json(F.struct(*INVOICES.columns))
        ).otherwise(""),
    }
    keyed_df = staged_df.withColumns(key_exprs)
    join_keys = list(key_exprs)
    export_keys_df = export_df.withColumns(key_exprs).select(join_keys).distinct()
    return skew_aware_join(
        keyed_df, export_keys_df, join_keys, how, ["invoice_amount"]
    ).select(staged_df.columns)


def _join_on_key(
    staged_df: DataFrame, export_df: DataFrame, spec: LedgerSpec, how: str
) -> DataFrame:
    if spec is INVOICES:
        return _join_invoices(staged_df, export_df, how)
    return staged_df.join(export_df, list(spec.key), how)


def get_retained_rows(
    staged_df: DataFrame, export_df: DataFrame, spec: LedgerSpec
) -> DataFrame:
    """Return the staged rows that have no match in the export."""
    return _join_on_key(staged_df, export_df, spec, "left_anti")


def get_replaced_rows(
    staged_df: DataFrame, export_df: DataFrame, spec: LedgerSpec
) -> DataFrame:
    """Return the staged rows that the export replaces."""
    return _join_on_key(staged_df, export_df, spec, "left_semi")


def merge(staged_df: DataFrame, export_df: DataFrame, spec: LedgerSpec) -> DataFrame:
    """Upsert the export into the ledger. Matched records are fully replaced; none are deleted."""
    if fits_broadcast(export_df):
        return get_retained_rows(staged_df, export_df, spec).unionByName(export_df)
    bloom_filter = KeyBloomFilter(export_df, spec.identity, IntermediateTables())
    # Materialize the shuffle join, as it is too expensive to recompute for each consumer.
    retained_df = materialize(
        get_retained_rows(bloom_filter.candidates(staged_df), export_df, spec)
    )
    return retained_df.unionByName(bloom_filter.others(staged_df)).unionByName(
        export_df
    )


def with_merge_action(
    export_df: DataFrame, replaced_df: DataFrame, spec: LedgerSpec
) -> DataFrame:
    """Label each export row with its merge `action`: `inserted`, `unchanged` or `updated`."""
    new_row = F.struct(*spec.columns)
    old_row = F.col("old")
    action = (
        F.when(old_row.isNull(), "inserted")
        .when(old_row == new_row, "unchanged")
        .otherwise("updated")
    )
    joined_df = export_df.join(
        replaced_df.select(*spec.key, new_row.alias("old")), list(spec.key), "left"
    )
    return joined_df.select(*spec.columns, action.alias("action"))


def get_accepted_rows(export_df: DataFrame, spec: LedgerSpec) -> DataFrame:
    """Cleanse a raw export and return the typed rows that a load would accept."""
    if not spec.key:
        return materialize(conform_schema(export_df, spec))
    with IntermediateTables() as intermediates:
        typed_df = intermediates.store(conform_schema(export_df, spec))
        violations = intermediates.store(find_key_violations(typed_df, spec))
        return materialize(
            filter_accepted(with_rejection_reason(typed_df, violations, spec))
        )


def preview_upsert(
    staged: Ledgers, exports: Ledgers, specs: Sequence[LedgerSpec]
) -> Ledgers:
    """Return the selected ledgers with the raw exports upserted, without modifying any table."""

    def upsert_ledger(spec: LedgerSpec) -> DataFrame:
        return merge(staged[spec], get_accepted_rows(exports[spec], spec), spec)

    spark = staged[specs[0]].sparkSession
    return Ledgers.of(dict(zip(specs, run_concurrently(spark, upsert_ledger, specs))))
