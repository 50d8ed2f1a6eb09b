"""Cost forecasts per budget line and per project."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitetally.functions.money import (
    to_crore,
    to_crore_columns,
    zero_if_null,
    percent,
    total,
)
from sitetally.functions.tiers import cost_tier
from sitetally.ledgers import BUDGET_LINE_KEY, Ledgers
from sitetally.operators.views import totals
from sitetally.settings import Settings

PROJECT_DETAILS = ["project_id", "project_name", "location", "project_type", "status"]

_PROJECT_SUM_COLUMNS = [
    "revised_budget",
    "total_contract",
    "total_po",
    "total_invoiced",
    "total_accrued",
    "forecast_cost",
]


def forecast_cost() -> Column:
    """Return the sum of a line's invoiced amount, accrued amount and remaining PO balance."""
    return (
        zero_if_null("total_invoiced")
        + zero_if_null("total_accrued")
        + zero_if_null("remaining_po_balance")
    )


def line_totals(ledgers: Ledgers) -> list[DataFrame]:
    """Return the totals of the four cost ledgers, each with one row per line."""
    return [
        totals.contract_totals(ledgers.contracts),
        totals.po_totals(ledgers.orders, ledgers.invoices),
        totals.invoice_totals(ledgers.invoices),
        totals.accrual_totals(ledgers.accruals),
    ]


def cost_model(budget: DataFrame, ledger_totals: Iterable[DataFrame]) -> DataFrame:
    """Left join the given budget lines to the totals of the four cost ledgers.

    The joins reuse the partitioning of the totals, and Spark prunes any ledger from the query plan
    whose columns the caller does not select.
    """
    lines = budget
    for totals_df in ledger_totals:
        lines = lines.join(totals_df, BUDGET_LINE_KEY, "left")
    contracted_amount = zero_if_null("total_revised_contract")
    amount_columns = [
        "total_po",
        "remaining_po_balance",
        "total_invoiced",
        "total_paid",
        "total_unpaid",
        "total_accrued",
    ]
    return lines.select(
        *BUDGET_LINE_KEY,
        "cost_description",
        "cost_category",
        "original_budget",
        "approved_variations",
        "revised_budget",
        contracted_amount.alias("total_contract"),
        (contracted_amount - F.col("revised_budget")).alias("contract_vs_budget"),
        percent(contracted_amount, "revised_budget").alias("contract_utilisation_pct"),
        *(zero_if_null(name).alias(name) for name in amount_columns),
        forecast_cost().alias("forecast_cost"),
    )


def unified_cost(ledgers: Ledgers) -> DataFrame:
    """Return one row per budget line with its commitments, costs and forecast, in rupees."""
    return cost_model(ledgers.budget, line_totals(ledgers))


def sum_by_project(lines: DataFrame, projects: DataFrame) -> DataFrame:
    """Aggregate cost model lines by project and inner join them to the project details."""
    aggregations = [total(name).alias(name) for name in _PROJECT_SUM_COLUMNS]
    project_totals = lines.groupBy("project_id").agg(*aggregations)
    return projects.select(PROJECT_DETAILS).join(project_totals, "project_id")


def project_costs(ledgers: Ledgers) -> DataFrame:
    """Return budget, commitments, costs and forecast per budgeted project, in unrounded rupees."""
    return sum_by_project(unified_cost(ledgers), ledgers.projects)


def variance() -> Column:
    """Return forecast cost minus revised budget, in rupees."""
    return F.col("forecast_cost") - F.col("revised_budget")


def variance_columns() -> list[Column]:
    """Return the variance in crore and as a percentage of the budget."""
    return [
        to_crore(variance()).alias("variance_cr"),
        percent(variance(), "revised_budget").alias("variance_pct"),
    ]


def cost_risk(settings: Settings) -> Column:
    """Return the risk tier based on the unrounded variance."""
    return cost_tier(variance(), F.col("revised_budget"), settings).alias("cost_risk")


def forecast_summary(ledgers: Ledgers, settings: Settings) -> DataFrame:
    """Return each project's forecast versus budget in crore, with variance and cost risk tier."""
    return project_costs(ledgers).select(
        *PROJECT_DETAILS,
        *to_crore_columns(*_PROJECT_SUM_COLUMNS),
        *variance_columns(),
        cost_risk(settings),
    )
