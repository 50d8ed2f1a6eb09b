"""Datasets for the four dashboard pages.

Functions take their source view as an argument, so a refresh computes each view only once.
Portfolio totals are summed from exact rupee amounts, never from rounded project figures.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitetally.functions.money import (
    to_crore_columns,
    percent,
    total,
    sum_or_zero,
    sum_where,
)
from sitetally.functions.payments import (
    AGING_BUCKETS,
    aging_order,
    days_overdue,
    is_unpaid,
)
from sitetally.ledgers import BUDGET_LINE_KEY, Ledgers
from sitetally.operators.views.cash import cash_risk
from sitetally.operators.views.cost import variance_columns
from sitetally.settings import Settings
from sitetally.sources.scratch import materialize_and_measure

_COST_COLUMNS = ("revised_budget", "forecast_cost")


def portfolio_kpis(project_costs: DataFrame) -> DataFrame:
    """Return one row with the budgeted project count and total budget, forecast and variance."""
    agg_exprs = [sum_or_zero(name).alias(name) for name in _COST_COLUMNS]
    portfolio = project_costs.agg(F.count("*").alias("project_count"), *agg_exprs)
    return portfolio.select(
        "project_count", *to_crore_columns(*_COST_COLUMNS), *variance_columns()
    )


def budget_vs_forecast(project_costs: DataFrame) -> DataFrame:
    """Return the budget, forecast and variance for each project."""
    return project_costs.select(
        "project_id",
        "project_name",
        *to_crore_columns(*_COST_COLUMNS),
        *variance_columns(),
    )


def cost_by_category(unified_cost: DataFrame) -> DataFrame:
    """Return each cost category's forecast and its percentage of the total."""
    by_category = unified_cost.groupBy("cost_category").agg(
        F.count("*").alias("line_count"), total("forecast_cost").alias("forecast_cost")
    )
    categories, total_forecast = materialize_and_measure(
        by_category, sum_or_zero("forecast_cost")
    )
    return categories.select(
        "cost_category",
        "line_count",
        *to_crore_columns("forecast_cost"),
        percent("forecast_cost", F.lit(total_forecast)).alias("share_pct"),
    )


def filter_lines(
    unified_cost: DataFrame,
    projects: Sequence[str] | None = None,
    cost_codes: Sequence[str] | None = None,
) -> DataFrame:
    """Filter budget lines by project and cost code. Passing `None` skips that filter."""
    for name, allowed_values in zip(BUDGET_LINE_KEY, (projects, cost_codes)):
        if allowed_values is not None:
            unified_cost = unified_cost.filter(F.col(name).isin(list(allowed_values)))
    return unified_cost


def contract_vs_budget(unified_cost: DataFrame) -> DataFrame:
    """Return the budget, contracted value and utilisation per cost code across projects."""
    return (
        unified_cost.groupBy("cost_code")
        .agg(
            F.count("*").alias("line_count"),
            total("revised_budget").alias("revised_budget"),
            total("total_contract").alias("total_contract"),
        )
        .withColumn("utilisation_pct", percent("total_contract", "revised_budget"))
    )


def cost_detail(unified_cost: DataFrame) -> DataFrame:
    """Return each line's budget, contracted, invoiced, forecast, paid and unpaid amounts."""
    return unified_cost.select(
        *BUDGET_LINE_KEY,
        "cost_description",
        "revised_budget",
        "total_contract",
        "total_invoiced",
        "forecast_cost",
        "total_paid",
        "total_unpaid",
    )


def cashflow_kpis(project_cash: DataFrame) -> DataFrame:
    """Return one row with total cash spent, unpaid, overdue and needed across known projects."""
    amount_cols = (
        "cash_spent",
        "unpaid_invoices",
        "overdue_unpaid",
        "projected_cash_need",
    )
    portfolio = project_cash.agg(
        *(sum_or_zero(name).alias(name) for name in amount_cols)
    )
    return portfolio.select(*to_crore_columns(*amount_cols))


def aging_waterfall(ledgers: Ledgers, settings: Settings) -> DataFrame:
    """Aggregate unpaid invoices for known projects by aging bucket, with a running total by age."""
    by_project = (
        ledgers.invoices.filter(is_unpaid())
        .groupBy(
            "project_id", aging_order(days_overdue(settings.as_of)).alias("position")
        )
        .agg(F.count("*").alias("invoices"), total("invoice_amount").alias("amount"))
        .join(ledgers.projects, "project_id", "left_semi")
    )
    bucket_order = F.col("position")
    bucket_structs = [
        F.struct(
            F.lit(index).alias("bucket_order"),
            F.lit(bucket).alias("aging_bucket"),
            F.sum(F.when(bucket_order == index, F.col("invoices"))).alias(
                "invoice_count"
            ),
            sum_where(bucket_order == index, "amount").alias("amount"),
            sum_where(bucket_order <= index, "amount").alias("running_total"),
        )
        for index, bucket in enumerate(AGING_BUCKETS, start=1)
    ]
    waterfall = by_project.agg(F.array(*bucket_structs).alias("steps")).select(
        F.inline("steps")
    )
    return waterfall.filter(F.col("invoice_count") > 0)


def cash_risk_table(project_cash: DataFrame, settings: Settings) -> DataFrame:
    """Return the projected cash need and cash risk tier for each project."""
    return project_cash.select(
        "project_id",
        "project_name",
        *to_crore_columns("projected_cash_need"),
        cash_risk(settings),
    )


def risk_matrix(project_risk: DataFrame) -> DataFrame:
    """Return each project's variance, cash need, combined risk tier and stressed forecast."""
    return project_risk.select(
        "project_id",
        "project_name",
        "variance_pct",
        "projected_cash_need_cr",
        "combined_risk",
        "stressed_forecast_cr",
    )
