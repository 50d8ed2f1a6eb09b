"""Exact global ranking without a single-partition sort."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitetally.operators.joins import get_shuffle_partitions

# Bucket width is about 1/8 of the value. Decimals are below e ** 88, which caps the bucket count.
_BUCKETS_PER_LOG_UNIT = 8
_NULL_BUCKET = -88 * _BUCKETS_PER_LOG_UNIT


def _range_bucket(value: Column) -> Column:
    """Map a value to a non-decreasing log-scale bucket, with nulls in the lowest bucket."""
    as_double = value.cast("double")
    log_scaled = F.signum(as_double) * F.log1p(F.abs(as_double)) * _BUCKETS_PER_LOG_UNIT
    return F.coalesce(log_scaled.cast("int"), F.lit(_NULL_BUCKET))


def with_descending_rank(df: DataFrame, value_col: str, name: str) -> DataFrame:
    """Add `rank() over (order by value_col desc nulls last)` for a decimal or integer column.

    The rank is 1 + the row count of higher buckets + the count of higher-valued rows in the same
    bucket. Ties are salted so that a very common value does not skew the join back to the input.

    The salt hashes every input column. The counts and the result therefore read the same columns,
    which lets Spark reuse the upstream shuffles for both.
    """
    salted_df = df.withColumns(
        {
            "_band": _range_bucket(F.col(value_col)),
            "_value": F.coalesce(value_col, F.lit(0)),
            "_slice": F.pmod(F.hash(*df.columns), F.lit(get_shuffle_partitions(df))),
        }
    )
    join_keys = ["_band", "_value", "_slice"]
    value_counts = salted_df.groupBy(*join_keys).agg(F.count("*").alias("size"))
    row_count = F.sum("size")

    # Count the rows in or above each bucket. At most 1,409 buckets, so it is safe to broadcast.
    bucket_counts = (
        value_counts.groupBy("_band")
        .agg(row_count.alias("size"))
        .withColumn("_band", F.explode(F.sequence(F.lit(_NULL_BUCKET), "_band")))
        .groupBy("_band")
        .agg(row_count.alias("in_band_or_higher"))
    )
    running_count = row_count.over(Window.partitionBy("_band").orderBy("_value"))
    ranks = (
        value_counts.withColumn("not_higher", running_count)
        .join(F.broadcast(bucket_counts), "_band")
        .select(
            *join_keys,
            (F.col("in_band_or_higher") - F.col("not_higher") + 1).alias(name),
        )
    )
    return salted_df.join(ranks, join_keys).select(*df.columns, name)
