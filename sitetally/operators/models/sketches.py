"""Approximate invoice statistics using sketches, which stay small regardless of group size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitetally.functions.months import truncate_to_month
from sitetally.functions.payments import payment_delay
from sitetally.operators.joins import append_null_row

_DELAY_PERCENTILES = (50, 90, 99)
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000

_DISTINCT_COUNTS = {
    "vendor_count": "vendor_id",
    "po_count": "po_number",
    "project_count": "project_id",
}
# 2 ** 14 registers give a standard error of 0.8 percent.
_HLL_LG_CONFIG_K = 14
# Number of tasks that merge one month's sketches in parallel.
_MERGE_BUCKETS = 32


def payment_delay_quantiles(invoices: DataFrame) -> DataFrame:
    """Return each vendor's payment count and approximate p50, p90 and p99 payment delay in days."""
    probabilities = [percentile / 100 for percentile in _DELAY_PERCENTILES]
    quantiles = F.percentile_approx("delay", probabilities, _QUANTILE_ACCURACY)
    return (
        invoices.withColumn("delay", payment_delay())
        .filter(F.isnotnull("delay"))
        .groupBy("vendor_id")
        .agg(
            F.count("*").alias("paid_count"),
            *(
                quantiles[i].alias(f"delay_p{p}")
                for i, p in enumerate(_DELAY_PERCENTILES)
            ),
        )
    )


def _sketch(col_name: str) -> Column:
    # Hash the values first, because the HLL sketch ignores empty strings.
    return F.hll_sketch_agg(
        F.when(F.isnotnull(col_name), F.xxhash64(col_name)), _HLL_LG_CONFIG_K
    )


def _estimate_distinct_count(sketch_col: str) -> Column:
    # Union the sketch with itself, because the estimate of an unmerged sketch depends on row order.
    merged = F.hll_union_agg(sketch_col)
    return F.hll_sketch_estimate(F.hll_union(merged, merged))


def active_counts(invoices: DataFrame) -> DataFrame:
    """Count invoices and estimate distinct vendors, orders and projects by month, year and overall.

    Sketches are built once at the monthly level, then merged for the yearly and grand totals.
    """
    monthly_sketches = (
        invoices.filter(F.isnotnull("invoice_date"))
        .withColumn("way", F.spark_partition_id() % _MERGE_BUCKETS)
        .groupBy(truncate_to_month("invoice_date").alias("month"), "way")
        .agg(
            F.count("*").alias("invoices"),
            *(
                _sketch(source_col).alias(name)
                for name, source_col in _DISTINCT_COUNTS.items()
            ),
        )
        .withColumn("year", F.trunc("month", "year"))
    )
    level = F.when(F.grouping("year") == 1, "total").when(
        F.grouping("month") == 1, "year"
    )
    return (
        append_null_row(monthly_sketches)
        .rollup("year", "month")
        .agg(
            level.otherwise("month").alias("level"),
            F.coalesce(F.sum("invoices"), F.lit(0)).alias("invoice_count"),
            *(_estimate_distinct_count(name).alias(name) for name in _DISTINCT_COUNTS),
        )
        .filter((F.col("invoice_count") > 0) | (F.col("level") == "total"))
        .withColumn("period_start", F.coalesce("month", "year"))
        .select("level", "period_start", "invoice_count", *_DISTINCT_COUNTS)
    )
