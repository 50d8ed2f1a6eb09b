"""Combined cost and cash risk tiers, stress testing and portfolio ranking."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitetally.functions.money import (
    to_exact_decimal,
    to_crore_columns,
    round_half_up,
    multiply_exact,
    total,
    sum_or_zero,
)
from sitetally.functions.tiers import combined_tier
from sitetally.ledgers import BUDGET_LINE_KEY, Ledgers
from sitetally.operators.joins import full_outer_join
from sitetally.operators.ranking import with_descending_rank
from sitetally.operators.views import cash, cost
from sitetally.settings import Settings
from sitetally.sources.scratch import materialize

_COST_COLUMNS = ("revised_budget", "forecast_cost")
_CASH_COLUMNS = ("projected_cash_need", "overdue_unpaid")


def booked_positions(ledgers: Ledgers, settings: Settings) -> DataFrame:
    """Return budget, forecast and cash need in unrounded rupees per project ID in the ledgers.

    The forecast covers only budgeted lines, while the cash need covers all lines.
    """
    budget_totals = ledgers.budget.groupBy(BUDGET_LINE_KEY).agg(
        total("revised_budget").alias("revised_budget"), F.lit(True).alias("budgeted")
    )
    return (
        full_outer_join(
            [budget_totals, *cash.line_totals_with_cash(ledgers, settings)],
            BUDGET_LINE_KEY,
        )
        .groupBy("project_id")
        .agg(
            total("revised_budget").alias("revised_budget"),
            total(F.when(F.col("budgeted"), cost.forecast_cost())).alias(
                "forecast_cost"
            ),
            total(cash.cash_need()).alias("projected_cash_need"),
            sum_or_zero("overdue_unpaid").alias("overdue_unpaid"),
        )
    )


def project_positions(ledgers: Ledgers, settings: Settings) -> DataFrame:
    """Inner join project details to `booked_positions` for projects that have a budget line."""
    budgeted_positions = booked_positions(ledgers, settings).filter(
        F.isnotnull("forecast_cost")
    )
    return ledgers.projects.select(cost.PROJECT_DETAILS).join(
        budgeted_positions, "project_id"
    )


def stress_columns(factor: Column | Decimal) -> list[Column]:
    """Return the stressed forecast and variance, scaling the reported forecast by `factor`."""
    stressed_forecast = multiply_exact("forecast_cost_cr", factor)
    return [
        round_half_up(stressed_forecast).alias("stressed_forecast_cr"),
        round_half_up(stressed_forecast - to_exact_decimal("revised_budget_cr")).alias(
            "stressed_variance_cr"
        ),
    ]


def with_risk_tiers(positions: DataFrame, settings: Settings) -> DataFrame:
    """Add reporting columns, the three risk tiers and stress test results to project positions."""
    report_df = positions.select(
        "*",
        *to_crore_columns(*_COST_COLUMNS),
        *cost.variance_columns(),
        cost.cost_risk(settings),
        cash.cash_risk(settings),
        *to_crore_columns(*_CASH_COLUMNS),
    )
    combined_risk = combined_tier(F.col("variance_pct"), F.col("cash_risk"), settings)
    return report_df.select(
        "*",
        combined_risk.alias("combined_risk"),
        *stress_columns(settings.stress_factor),
    )


def project_risk(ledgers: Ledgers, settings: Settings) -> DataFrame:
    """Return the per-project columns of `portfolio_risk`, without the portfolio-wide rank."""
    return with_risk_tiers(project_positions(ledgers, settings), settings).drop(
        *_COST_COLUMNS, *_CASH_COLUMNS
    )


def with_risk_rank(projects: DataFrame) -> DataFrame:
    """Rank projects by variance percentage, descending with nulls last. Ties share a rank."""
    return with_descending_rank(projects, "variance_pct", name="risk_rank")


def portfolio_risk(ledgers: Ledgers, settings: Settings) -> DataFrame:
    """Return each project's cost, cash and combined risk tiers, stressed forecast and rank."""
    return with_risk_rank(materialize(project_risk(ledgers, settings)))
