"""Earned value and contract balance reports."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitetally.functions.money import (
    zero_if_null,
    percent,
    round_half_up,
    total,
    sum_or_zero,
    sum_where,
)
from sitetally.functions.payments import is_paid, is_unpaid
from sitetally.ledgers import BUDGET_LINE_KEY, Ledgers
from sitetally.operators.views.cost import unified_cost
from sitetally.settings import Settings


def _latest_progress(progress: DataFrame, as_of: date) -> DataFrame:
    """Return each line's latest valid (0-100) `percent_complete`, superseding earlier reports."""
    progress_record = F.struct("progress_month", "progress_id", "percent_complete")
    return (
        progress.filter(F.col("progress_month") <= as_of)
        .filter(F.col("percent_complete").between(0, 100))
        .groupBy(BUDGET_LINE_KEY)
        .agg(F.max(progress_record)["percent_complete"].alias("percent_complete"))
    )


def earned_value(
    ledgers: Ledgers, baselines: DataFrame, progress: DataFrame, settings: Settings
) -> DataFrame:
    """Compare each project's earned value with its actual cost and planned value, in rupees.

    A line's earned value is its budget times its reported percent complete. Planned value accrues
    linearly over the baseline days; a line without a valid baseline is treated as on schedule.
    A `cpi` below 1 indicates a cost overrun, and an `spi` below 1 indicates a schedule delay.
    """

    def safe_divide(numerator: str, denominator: str) -> Column:
        return F.try_divide(
            F.col(numerator).cast("double"), F.col(denominator).cast("double")
        )

    budget = zero_if_null("revised_budget")
    earned = round_half_up(budget * zero_if_null("percent_complete") * Decimal("0.01"))
    duration = F.datediff("baseline_finish", "baseline_start") + 1
    days_since_start = F.datediff(F.lit(settings.as_of), "baseline_start") + 1
    elapsed_days = F.least(F.greatest(days_since_start, F.lit(0)), duration)
    planned = F.when(
        duration > 0, percent(budget * elapsed_days, duration * 100)
    ).otherwise(earned)
    return (
        unified_cost(ledgers)
        .join(_latest_progress(progress, settings.as_of), BUDGET_LINE_KEY, "left")
        .join(baselines, BUDGET_LINE_KEY, "left")
        .groupBy("project_id")
        .agg(
            total(budget).alias("budget"),
            total(planned).alias("planned_value"),
            total(earned).alias("earned_value"),
            total(F.col("total_invoiced") + F.col("total_accrued")).alias(
                "actual_cost"
            ),
        )
        .join(ledgers.projects, "project_id", "left_semi")
        .withColumns(
            {
                "cost_variance": F.col("earned_value") - F.col("actual_cost"),
                "schedule_variance": F.col("earned_value") - F.col("planned_value"),
                "cpi": safe_divide("earned_value", "actual_cost"),
                "spi": safe_divide("earned_value", "planned_value"),
            }
        )
        .withColumn("estimate_at_completion", safe_divide("budget", "cpi"))
    )


def contract_account(ledgers: Ledgers) -> DataFrame:
    """Return each contract's ordered, invoiced, paid and remaining amounts, in rupees.

    Invoices join to contracts through their purchase order. Each level is aggregated before its
    join to avoid skew from high-volume orders or contracts.
    """
    invoice_aggs = {
        "invoiced": sum_or_zero("invoice_amount"),
        "paid": sum_where(is_paid(), "invoice_amount"),
        "unpaid": sum_where(is_unpaid(), "invoice_amount"),
    }
    by_order = ledgers.invoices.groupBy("po_number").agg(
        F.count("*").alias("invoice_count"),
        F.max("invoice_date").alias("invoice_date"),
        *(expr.alias(name) for name, expr in invoice_aggs.items()),
    )
    contract_aggs = {
        "order_count": F.count("*"),
        "invoice_count": F.sum("invoice_count"),
        "ordered": total("po_amount"),
        **{name: total(name) for name in invoice_aggs},
    }
    by_contract = (
        ledgers.orders.join(by_order, "po_number", "left")
        .groupBy("contract_id")
        .agg(
            F.max("invoice_date").alias("last_invoice_date"),
            *(expr.alias(name) for name, expr in contract_aggs.items()),
        )
    )
    contract_value = F.col("revised_contract_value")
    return ledgers.contracts.join(by_contract, "contract_id", "left").select(
        "contract_id",
        *BUDGET_LINE_KEY,
        "vendor_id",
        "contract_status",
        contract_value,
        *(zero_if_null(name).alias(name) for name in contract_aggs),
        (contract_value - zero_if_null("ordered")).alias("left_to_order"),
        (contract_value - zero_if_null("invoiced")).alias("left_to_invoice"),
        "last_invoice_date",
    )
