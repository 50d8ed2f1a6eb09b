"""Accounts payable aging by vendor and at historical month ends."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitetally.functions.money import sum_or_zero, sum_where
from sitetally.functions.months import month_from_offset, month_offset
from sitetally.functions.payments import (
    AGING_BUCKETS,
    aging_label,
    aging_order,
    days_overdue,
    is_paid,
    is_unpaid,
)
from sitetally.ledgers import Ledgers
from sitetally.operators.views.aging import invoice_aging
from sitetally.settings import Settings

_AGING_BUCKET_COLUMNS = (
    "not_yet_due",
    "days_0_30",
    "days_31_60",
    "days_61_90",
    "days_over_90",
)


def latest_vendor_names(contracts: DataFrame) -> DataFrame:
    """Return each vendor's name from its latest contract with a non-null vendor name."""
    latest = F.max(F.struct("contract_start_date", "contract_id", "vendor_name"))
    named_contracts = contracts.filter(F.isnotnull("vendor_name"))
    return named_contracts.groupBy("vendor_id").agg(
        latest["vendor_name"].alias("vendor_name")
    )


def vendor_aging(ledgers: Ledgers, settings: Settings) -> DataFrame:
    """Return each vendor's outstanding balance across known projects, by aging bucket."""
    amount_aggs = {
        name: sum_where(F.col("aging_bucket") == bucket, "invoice_amount")
        for name, bucket in zip(_AGING_BUCKET_COLUMNS, AGING_BUCKETS)
    }
    amount_aggs["total_unpaid"] = sum_or_zero("invoice_amount")
    vendor_balances = (
        invoice_aging(ledgers, settings)
        .groupBy("vendor_id")
        .agg(
            F.count("*").alias("invoice_count"),
            F.count_distinct("project_id").alias("project_count"),
            *(expr.alias(name) for name, expr in amount_aggs.items()),
        )
    )
    return latest_vendor_names(ledgers.contracts).join(
        vendor_balances, "vendor_id", "right"
    )


def month_end_aging_history(
    ledgers: Ledgers, settings: Settings, months: int = 12
) -> DataFrame:
    """Aggregate outstanding invoices by known project and aging bucket at recent month ends.

    An invoice is outstanding from its invoice date until it is paid. It is exploded to those month
    ends only, so the many invoices settled before the reporting period are filtered out at the scan.
    """
    # Offsets are relative to the first incomplete month, so the latest month end is -1.
    base_date = settings.as_of + timedelta(days=1)
    start_offset = F.greatest(month_offset("invoice_date", base_date), F.lit(-months))
    payment_offset = F.when(is_paid(), month_offset("payment_date", base_date))
    end_offset = F.least(payment_offset, F.lit(0)) - 1
    has_payment_info = is_unpaid() | (is_paid() & F.isnotnull("payment_date"))
    return (
        ledgers.invoices.filter(
            F.isnotnull("invoice_date")
            & has_payment_info
            & (start_offset <= end_offset)
        )
        .withColumn("offset", F.explode(F.sequence(start_offset, end_offset)))
        .withColumn(
            "month_end", F.last_day(month_from_offset(F.col("offset"), base_date))
        )
        .withColumn("position", aging_order(days_overdue(F.col("month_end"))))
        .groupBy("month_end", "project_id", "position")
        .agg(
            F.count("*").alias("invoice_count"),
            sum_or_zero("invoice_amount").alias("amount"),
        )
        .join(ledgers.projects, "project_id", "left_semi")
        .withColumn("aging_bucket", aging_label(F.col("position")))
        .select("month_end", "project_id", "aging_bucket", "invoice_count", "amount")
    )
