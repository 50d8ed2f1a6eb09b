"""Detect duplicate invoices that could lead to duplicate payments."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitetally.functions.money import total
from sitetally.functions.payments import is_paid
from sitetally.functions.text import invoice_number_key
from sitetally.operators.components import find_connected_components
from sitetally.operators.joins import skew_aware_join
from sitetally.sources.scratch import IntermediateTables, materialize


def duplicate_invoices(invoices: DataFrame) -> DataFrame:
    """Find duplicates by vendor and normalized invoice number, with the potential overpayment."""
    total_amount = total("invoice_amount")
    return (
        invoices.withColumn("number_key", invoice_number_key("invoice_number"))
        .filter(F.isnotnull("vendor_id"))
        .groupBy("vendor_id", "number_key")
        .agg(
            F.count("*").alias("copies"),
            F.count_if(is_paid()).alias("paid_copies"),
            total_amount.alias("total_amount"),
            (total_amount - F.max("invoice_amount")).alias("excess_amount"),
            F.min("invoice_date").alias("first_date"),
            F.max("invoice_date").alias("last_date"),
        )
        .filter((F.col("copies") > 1) & (F.col("number_key") != ""))
    )


def _find_duplicate_keys(df: DataFrame, *key_cols: str) -> DataFrame:
    """Return the keys that occur in more than one row."""
    return df.groupBy(*key_cols).count().filter(F.col("count") > 1).select(*key_cols)


def _get_distinct_rows_for_keys(
    df: DataFrame, keys_df: DataFrame, spread_by: str, intermediates: IntermediateTables
) -> DataFrame:
    matched_df = skew_aware_join(
        df, intermediates.store(keys_df), keys_df.columns, "left_semi", [spread_by]
    )
    return intermediates.store(matched_df.distinct())


def _build_resubmission_edges(
    invoices: DataFrame, max_gap_days: int, intermediates: IntermediateTables
) -> DataFrame:
    """Build edges between invoices with the same vendor and amount within `max_gap_days`.

    Each invoice links to a representative for its date, which links to the previous date's
    representative if it is within the gap. This yields the same connected components as linking
    all pairs, with at most two edges per row.
    """
    match_keys = ["invoice_amount", "vendor_id"]
    daily_keys = [*match_keys, "invoice_date"]
    eligible_df = invoices.filter(
        (F.col("invoice_amount") > 0) & F.isnotnull("invoice_date")
    )
    # Most amounts occur once. Filter them out early to reduce the input to the windows and joins.
    duplicate_keys = _find_duplicate_keys(eligible_df, *match_keys)
    candidates = _get_distinct_rows_for_keys(
        eligible_df.select(*daily_keys, "bill"), duplicate_keys, "bill", intermediates
    )

    date_window = Window.partitionBy(match_keys).orderBy("invoice_date")
    is_within_gap = (
        F.datediff("invoice_date", F.lag("invoice_date").over(date_window))
        <= max_gap_days
    )
    representatives = candidates.groupBy(daily_keys).agg(F.min("bill").alias("first"))
    same_day_edges = skew_aware_join(
        candidates, representatives, daily_keys, spread_by=["bill"]
    ).select("bill", "first")
    return same_day_edges.union(
        representatives.select(
            "first", F.when(is_within_gap, F.lag("first").over(date_window))
        )
    )


def suspect_invoice_clusters(invoices: DataFrame, max_gap_days: int = 7) -> DataFrame:
    """Cluster each vendor's invoice numbers that are likely resubmissions of the same invoice.

    Two numbers are linked if they differ only in case and punctuation, or were billed with the
    same positive amount within `max_gap_days`. Links are transitive. Each linked number is
    returned with the smallest number in its cluster and the cluster size.
    """
    # Formatting variants share one node. Numbers with no letters or digits keep their raw value.
    number_key = F.coalesce(
        F.nullif(invoice_number_key("invoice_number"), F.lit("")), "invoice_number"
    )
    invoice_key = F.concat_ws(":", "vendor_id", number_key)
    keyed_invoices = invoices.dropna(subset=["vendor_id", "invoice_number"]).withColumn(
        "bill", invoice_key
    )

    with IntermediateTables() as intermediates:
        edges = _build_resubmission_edges(keyed_invoices, max_gap_days, intermediates)
        components = find_connected_components(edges, intermediates.store).toDF(
            "bill", "root"
        )
        linked_keys = components.select(F.explode(F.array("bill", "root")))
        suspect_keys = (
            _find_duplicate_keys(keyed_invoices, "bill").union(linked_keys).distinct()
        )
        invoice_numbers = keyed_invoices.select("vendor_id", "invoice_number", "bill")
        invoice_numbers = _get_distinct_rows_for_keys(
            invoice_numbers, suspect_keys, "invoice_number", intermediates
        )
        members = materialize(
            skew_aware_join(
                invoice_numbers, components, ["bill"], "left", ["invoice_number"]
            ).select(
                "vendor_id",
                "invoice_number",
                F.coalesce("root", "bill").alias("cluster"),
            )
        )
    clusters = (
        members.groupBy("cluster")
        .agg(
            F.min("invoice_number").alias("cluster_number"),
            F.count("*").alias("cluster_size"),
        )
        .filter(F.col("cluster_size") > 1)
    )
    return skew_aware_join(
        members, clusters, ["cluster"], spread_by=["invoice_number"]
    ).drop("cluster")
