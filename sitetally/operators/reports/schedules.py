"""Monthly cost, accrual and cash schedules for each project.

Records are aggregated by month before any window function runs, so a window partition holds one
row per month regardless of the project's record count.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitetally.functions.money import zero_if_null, percent, total, sum_or_zero
from sitetally.functions.months import (
    month_from_offset,
    truncate_to_month,
    month_offset,
)
from sitetally.functions.payments import is_paid, is_unpaid
from sitetally.ledgers import BUDGET_LINE_KEY, MONEY, Ledgers
from sitetally.operators.joins import union_by_name
from sitetally.operators.views.cash import cash_need, is_open_accrual
from sitetally.operators.views.totals import orders_with_billing
from sitetally.settings import Settings

_FLOW_COLUMNS = ("ordered", "invoiced", "paid")


def _explode_postings(amount_col: str, **months: Column) -> Column:
    """Explode a record into one row per flow, setting `month` and that flow's amount column."""
    null_amount = F.lit(None).cast(MONEY)
    postings = [
        F.struct(
            month.alias("month"),
            *(
                (F.col(amount_col) if name == flow else null_amount).alias(name)
                for name in months
            ),
        )
        for flow, month in months.items()
    ]
    return F.inline(F.array(*postings))


def monthly_flows(ledgers: Ledgers) -> DataFrame:
    """Sum ordered, invoiced and paid amounts for each project and month with activity."""
    payment_month = F.when(is_paid(), truncate_to_month("payment_date"))
    order_postings = _explode_postings(
        "po_amount", ordered=truncate_to_month("po_date")
    )
    invoice_postings = _explode_postings(
        "invoice_amount", invoiced=truncate_to_month("invoice_date"), paid=payment_month
    )
    orders = ledgers.orders.select("project_id", order_postings)
    invoices = ledgers.invoices.select("project_id", invoice_postings)
    return (
        union_by_name([orders, invoices])
        .filter(F.isnotnull("month"))
        .groupBy("project_id", "month")
        .agg(*(sum_or_zero(flow).alias(flow) for flow in _FLOW_COLUMNS))
    )


def monthly_cost_curve(ledgers: Ledgers) -> DataFrame:
    """Return each known project's monthly flows, running totals and percent of budget invoiced."""
    budgets = ledgers.budget.groupBy("project_id").agg(
        total("revised_budget").alias("budget")
    )
    window = Window.partitionBy("project_id").orderBy("month")
    return (
        monthly_flows(ledgers)
        .withColumns(
            {f"cumulative_{flow}": F.sum(flow).over(window) for flow in _FLOW_COLUMNS}
        )
        .join(ledgers.projects, "project_id", "left_semi")
        .join(budgets, "project_id", "left")
        .withColumn("invoiced_pct", percent("cumulative_invoiced", "budget"))
        .drop("budget")
    )


def accrual_roll_forward(
    accruals: DataFrame, settings: Settings, months: int = 12
) -> DataFrame:
    """Return each project's opening accrual balance, additions, reversals and closing balance.

    Each project has one row per month through the reporting month. A reversal dated before its
    accrual is moved to the accrual month, and an accrual with no reversal date is never reversed.
    """
    start_offset = 1 - months
    accrual_offset = month_offset("accrual_month", settings.as_of)
    due_offset = month_offset("reversal_month", settings.as_of)
    reversal_offset = F.when(due_offset < accrual_offset, accrual_offset).otherwise(
        due_offset
    )
    # Clamp out-of-range months to one offset on either side of the period to bound the map size.
    clamped_offset = F.least(F.greatest("month", F.lit(start_offset - 1)), F.lit(1))
    map_entry = F.struct("slot", F.struct("added", "reversed"))
    movements = (
        accruals.dropna(subset=["accrual_month", "accrued_amount"])
        .select(
            "project_id",
            _explode_postings(
                "accrued_amount", added=accrual_offset, reversed=reversal_offset
            ),
        )
        .filter(F.isnotnull("month"))
        .groupBy("project_id", clamped_offset.alias("slot"))
        .agg(total("added").alias("added"), total("reversed").alias("reversed"))
        .groupBy("project_id")
        .agg(F.map_from_entries(F.collect_list(map_entry)).alias("by_slot"))
    )
    movement = F.try_element_at("by_slot", "slot")
    net_change = F.col("added") - F.col("reversed")
    closing_balance = F.sum(net_change).over(
        Window.partitionBy("project_id").orderBy("slot")
    )
    return (
        movements.withColumn(
            "slot", F.explode(F.sequence(F.lit(start_offset - 1), F.lit(0)))
        )
        .withColumns(
            {name: zero_if_null(movement[name]) for name in ("added", "reversed")}
        )
        .withColumn("closing_balance", closing_balance)
        .filter(F.col("slot") >= start_offset)
        .select(
            "project_id",
            month_from_offset(F.col("slot"), settings.as_of).alias("month"),
            (F.col("closing_balance") - net_change).alias("opening_balance"),
            "added",
            "reversed",
            "closing_balance",
        )
    )


def cash_need_schedule(ledgers: Ledgers, settings: Settings) -> DataFrame:
    """Return each known project's projected cash need by due month.

    Overdue and undated amounts are treated as due the day after the reporting date. The monthly
    amounts sum to the projected cash need in the cash view.
    """

    def to_due_month(date_col: str) -> Column:
        return truncate_to_month(
            F.greatest(date_col, F.lit(settings.as_of + timedelta(days=1)))
        ).alias("month")

    unpaid_invoices = ledgers.invoices.filter(is_unpaid()).select(
        "project_id",
        to_due_month("due_date"),
        F.col("invoice_amount").alias("unpaid_invoices"),
    )
    open_accruals = ledgers.accruals.filter(is_open_accrual(settings)).select(
        "project_id",
        to_due_month("reversal_month"),
        F.col("accrued_amount").alias("open_accruals"),
    )
    # As in the order totals, a budget line whose order amounts are all null has no balance.
    open_po_balances = (
        orders_with_billing(ledgers.orders, ledgers.invoices)
        .groupBy(*BUDGET_LINE_KEY, to_due_month("expected_delivery_date"))
        .agg(total("po_amount").alias("ordered"), sum_or_zero("billed").alias("billed"))
        .withColumn(
            "priced_months",
            F.count("ordered").over(Window.partitionBy(*BUDGET_LINE_KEY)),
        )
        .filter(F.col("priced_months") > 0)
        .withColumn("open_po_balance", zero_if_null("ordered") - F.col("billed"))
    )
    amount_cols = ("unpaid_invoices", "open_po_balance", "open_accruals")
    return (
        union_by_name([unpaid_invoices, open_po_balances, open_accruals])
        .groupBy("project_id", "month")
        .agg(*(sum_or_zero(name).alias(name) for name in amount_cols))
        .join(ledgers.projects, "project_id", "left_semi")
        .withColumn("cash_need", cash_need())
    )
