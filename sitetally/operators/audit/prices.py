"""Detect purchase order overruns and material price spikes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitetally.functions.money import to_exact_decimal, percent, ratio_margin, total
from sitetally.functions.text import invoice_number_key
from sitetally.ledgers import BUDGET_LINE_KEY, Ledgers
from sitetally.operators.joins import skew_aware_join
from sitetally.settings import Settings
from sitetally.sources.scratch import materialize

_VENDOR_LINE_KEY = [*BUDGET_LINE_KEY, "vendor_id"]


def po_overrun_date(ledgers: Ledgers) -> DataFrame:
    """Return the date each order was first overbilled and whether it still is after credits.

    Invoices are pre-aggregated by day, so each order's window has one row per day, not per invoice.
    """
    running_total = F.col("running")
    invoice_date = F.col("invoice_date")
    overrun_date = F.when(running_total > F.col("po_amount"), invoice_date)
    return (
        ledgers.invoices.dropna(subset=["invoice_date", "invoice_amount"])
        .groupBy("po_number", "invoice_date")
        .agg(total("invoice_amount").alias("billed"))
        .withColumn(
            "running",
            F.sum("billed").over(Window.partitionBy("po_number").orderBy(invoice_date)),
        )
        .join(ledgers.orders, "po_number")
        .groupBy("po_number", "project_id", "po_amount")
        .agg(
            F.min(overrun_date).alias("overrun_date"),
            F.min_by(running_total, overrun_date).alias("billed_at_overrun"),
            total("billed").alias("billed_total"),
        )
        .filter(F.isnotnull("overrun_date"))
        .withColumn("still_over", F.col("billed_total") > F.col("po_amount"))
    )


def _material_purchases(ledgers: Ledgers, settings: Settings) -> DataFrame:
    """Aggregate invoice count (`bills`) and amount (`billed`) per material order and day."""
    prefixes = F.lit(list(settings.material_codes)).cast("array<string>")
    is_material = F.exists(
        prefixes, lambda prefix: F.col("cost_code").startswith(prefix)
    )
    number_key = F.nullif(invoice_number_key("invoice_number"), F.lit(""))
    dedup_key = F.coalesce(number_key, F.col("invoice_date").cast("string"))
    return (
        ledgers.invoices.filter(F.col("invoice_amount") > 0)
        .filter(F.col("invoice_date") <= settings.as_of)
        .groupBy("po_number", dedup_key, "invoice_amount")
        .agg(F.min("invoice_date").alias("invoice_date"))
        .groupBy("po_number", "invoice_date")
        .agg(F.count("*").alias("bills"), total("invoice_amount").alias("billed"))
        .join(
            ledgers.orders.filter(is_material).select("po_number", *_VENDOR_LINE_KEY),
            "po_number",
        )
    )


def material_price_spike(ledgers: Ledgers, settings: Settings) -> DataFrame:
    """Find material purchases that exceed the historical mean price by more than the threshold.

    The ledgers have no quantities or unit rates, so each invoice is treated as one delivery and its
    amount as the price. A purchase is an order's invoices for one day. Its `price` is compared with
    the mean of all earlier invoices for the same vendor and cost code within the same project,
    since delivery sizes vary by site. Credit notes are excluded, and duplicate invoices count once,
    even if their numbers are formatted differently.
    """
    purchases = materialize(_material_purchases(ledgers, settings))
    date_window = Window.partitionBy(_VENDOR_LINE_KEY).orderBy("invoice_date")
    history_window = date_window.rowsBetween(Window.unboundedPreceding, -1)
    daily_keys = [*_VENDOR_LINE_KEY, "invoice_date"]
    history = purchases.groupBy(daily_keys).agg(
        F.sum(F.sum("bills")).over(history_window).alias("earlier_bills"),
        F.sum(F.sum("billed")).over(history_window).alias("earlier_billed"),
    )
    # Cross-multiply by the invoice counts to compare mean prices without division.
    scaled_baseline = to_exact_decimal("earlier_billed") * F.col("bills")
    scaled_increase = to_exact_decimal(
        to_exact_decimal("billed") * F.col("earlier_bills")
    ) - to_exact_decimal(scaled_baseline)
    return (
        skew_aware_join(purchases, history, daily_keys, spread_by=["po_number"])
        .filter(
            ratio_margin(scaled_increase, scaled_baseline, settings.price_spike) > 0
        )
        .select(
            "po_number",
            *daily_keys,
            "bills",
            percent("billed", 100 * F.col("bills")).alias("price"),
            "earlier_bills",
            percent("earlier_billed", 100 * F.col("earlier_bills")).alias(
                "earlier_price"
            ),
            percent(scaled_increase, scaled_baseline).alias("price_rise_pct"),
        )
    )
