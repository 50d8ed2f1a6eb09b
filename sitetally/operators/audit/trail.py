"""Build an audit trail of the old and new values for fields that an export overwrites."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitetally.ledgers import INVOICES, LedgerSpec
from sitetally.operators.joins import fits_broadcast, narrowed, union_by_name
from sitetally.operators.key_filter import KeyBloomFilter
from sitetally.sources.scratch import IntermediateTables

_INVOICE_KEY = INVOICES.identity


def _find_changed_invoices(
    staged_df: DataFrame, export_df: DataFrame, row_struct: Column
) -> DataFrame:
    """Find invoices whose distinct rows changed. `several` flags multiple rows on either side."""
    sides = {"old": narrowed(staged_df, export_df, _INVOICE_KEY), "new": export_df}
    # Rows present on both sides are never reported, so only their counts enter the second shuffle.
    changed_row = F.when(F.col("in_old") != F.col("in_new"), F.col("row"))
    return (
        union_by_name(
            sides[side].select(*_INVOICE_KEY, row_struct, F.lit(side).alias("side"))
            for side in sides
        )
        .dropna(subset=_INVOICE_KEY)
        .groupBy(*_INVOICE_KEY, "row")
        .agg(*(F.bool_or(F.col("side") == side).alias(f"in_{side}") for side in sides))
        .groupBy(*_INVOICE_KEY)
        .agg(
            *(
                F.max(F.when(F.col(f"in_{side}"), changed_row)).alias(side)
                for side in sides
            ),
            (F.greatest(F.count_if("in_old"), F.count_if("in_new")) > 1).alias(
                "several"
            ),
            F.bool_or(F.col("in_old") != F.col("in_new")).alias("differs"),
            (F.bool_or("in_old") & F.bool_or("in_new")).alias("restated"),
        )
        .filter(F.col("differs") & F.col("restated"))
    )


def find_overwritten_values(
    staged_df: DataFrame, export_df: DataFrame, spec: LedgerSpec
) -> DataFrame:
    """Return one row per record and column changed by an export's accepted, typed rows.

    Values are compared after cleansing, so formatting differences are ignored. An invoice with
    multiple distinct rows cannot be matched row by row, so it is reported once with column `*`.
    """
    key_cols = spec.identity
    value_cols = [name for name in spec.columns if name not in key_cols]
    row_struct = F.struct(*value_cols).alias("row")
    # Only records present on both sides can have changed, so prefilter before any shuffle.
    staged_df = KeyBloomFilter(export_df, key_cols, IntermediateTables()).candidates(
        staged_df
    )
    if not fits_broadcast(export_df):
        export_df = KeyBloomFilter(
            staged_df, key_cols, IntermediateTables()
        ).candidates(export_df)
    if spec.key:
        old_df, new_df = (
            df.select(*key_cols, row_struct) for df in (staged_df, export_df)
        )
        versions = old_df.toDF(*key_cols, "old").join(
            new_df.toDF(*key_cols, "new"), list(key_cols)
        )
        versions = versions.withColumn("several", F.lit(False))
    else:
        versions = _find_changed_invoices(staged_df, export_df, row_struct)

    def build_change(name: str, old_value: Column, new_value: Column) -> Column:
        fields = {
            "column_name": F.lit(name),
            "old_value": old_value,
            "new_value": new_value,
        }
        return F.struct(
            *(value.cast("string").alias(field) for field, value in fields.items())
        )

    def get_key_col_or_null(name: str, data_type: str) -> Column:
        return (F.col(name) if name in key_cols else F.lit(None).cast(data_type)).alias(
            name
        )

    comparisons = F.array(
        *(
            build_change(name, F.col("old")[name], F.col("new")[name])
            for name in value_cols
        )
    )
    changes = F.when(
        F.col("several"), F.array(build_change("*", F.lit(None), F.lit(None)))
    ).otherwise(
        F.filter(
            comparisons, lambda pair: ~pair["old_value"].eqNullSafe(pair["new_value"])
        )
    )
    return versions.select(
        F.lit(spec.name).alias("dataset"),
        F.col(key_cols[0]).alias("record_id"),
        get_key_col_or_null("cost_code", "string"),
        get_key_col_or_null("vendor_id", "bigint"),
        F.inline(changes),
    )
