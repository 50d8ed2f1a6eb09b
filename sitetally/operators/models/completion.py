"""Cost-at-completion forecasts for active projects.

The cost model's forecast covers only committed cost (orders and accruals). The additional cost is
estimated from completed projects: their cost curves are rebuilt and, at each spending stage, the
remaining cost is regressed on the amounts committed and contracted to date.

Amounts are normalized by project size, the greatest of its budget and its running totals. This
keeps every share bounded and avoids special handling for projects without a budget.
"""

from __future__ import annotations

from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitetally.functions.money import (
    TOTAL_TYPE,
    to_crore,
    to_crore_columns,
    percent,
    sum_or_zero,
)
from sitetally.functions.months import month_offset
from sitetally.ledgers import Ledgers
from sitetally.operators.joins import union_by_name
from sitetally.operators.views.cost import project_costs
from sitetally.settings import Settings
from sitetally.sources.scratch import materialize

# Stage 0 precedes a project's first record. Later stages bucket its invoiced share in 10% steps.
_NUM_STAGES = 12
_CURVES = ("contracted", "committed", "invoiced")
_PREDICTORS = ("committed_share", "contracted_share")
# Added to each predictor's variance, so that a solution exists for constant or collinear predictors.
_RIDGE_PENALTY = 1e-3
# Caps the target to limit the influence of projects that started with a very small budget.
_MAX_REMAINING_SHARE = 3.0
_RANGE_QUANTILES = [0.1, 0.5, 0.9]

# Each stage's fit is shrunk towards the pooled fit, which is shrunk towards the prior that final
# cost equals project size, +/- 25%. At both levels, the prior is weighted as this many projects.
_PRIOR_PROJECTS = 5
_PRIOR_WEIGHTS = np.array([1.0, -1.0, 0.0])
_PRIOR_ERRORS = np.array([-0.25, 0.0, 0.25])


def _has_status(pattern: str) -> Column:
    return F.col("status").rlike(rf"(?iU)^\s*({pattern})\s*$").eqNullSafe(True)


def _cost_curves(ledgers: Ledgers, as_of: date) -> DataFrame:
    """Return each project's monthly running totals, starting with a zero row whose month is null."""
    events = [
        df.filter(F.col(date_col) <= as_of).select(
            "project_id",
            month_offset(date_col, as_of).alias("month"),
            F.col(amount_col).alias(curve),
        )
        for df, date_col, amount_col, curve in (
            (
                ledgers.contracts,
                "contract_start_date",
                "original_contract_value",
                "contracted",
            ),
            (ledgers.orders, "po_date", "po_amount", "committed"),
            (ledgers.accruals, "accrual_month", "accrued_amount", "committed"),
            (ledgers.invoices, "invoice_date", "invoice_amount", "invoiced"),
        )
    ]
    month_window = Window.partitionBy("project_id").orderBy(F.asc_nulls_first("month"))
    # The computed key works around a Spark 4.1 issue: a union of ledgers that are all partitioned
    # by project is treated as partitioned the same way, which fails when their joins are replanned.
    initial_rows = ledgers.projects.select(
        F.concat("project_id", F.lit("")).alias("project_id")
    )
    curves = (
        union_by_name([initial_rows, *events])
        .groupBy("project_id", "month")
        .agg(*(sum_or_zero(name).alias(name) for name in _CURVES))
        .withColumns({name: F.sum(name).over(month_window) for name in _CURVES})
        .withColumn("latest", F.lead("month").over(month_window).isNull())
    )
    booked_cost = F.when(F.col("latest"), F.greatest("committed", "invoiced"))
    budgets = project_costs(ledgers).select(
        "project_id", "revised_budget", "forecast_cost"
    )

    def normalize(amount: Column) -> Column:
        return F.coalesce(F.try_divide(amount.cast("double"), "size"), F.lit(0.0))

    invoiced_bucket = F.floor(
        10 * F.greatest(normalize(F.col("invoiced")), F.lit(0.0))
    ).cast("int")
    remaining_share = normalize(F.col("forecast_cost") - F.col("committed"))
    return (
        ledgers.projects.select("project_id", "project_name", "status")
        .join(budgets, "project_id", "left")
        .join(curves, "project_id")
        .withColumns(
            {
                "size": F.greatest("revised_budget", *map(F.abs, _CURVES)).cast(
                    "double"
                ),
                "forecast_cost": F.coalesce(
                    "forecast_cost",
                    F.max(booked_cost).over(Window.partitionBy("project_id")),
                ),
            }
        )
        .withColumns(
            {
                "stage": F.when(F.isnull("month"), 0).otherwise(invoiced_bucket + 1),
                "committed_share": normalize(F.col("committed")),
                "contracted_share": normalize(F.col("contracted")),
                "to_come": F.least(remaining_share, F.lit(_MAX_REMAINING_SHARE)),
            }
        )
    )


def _aggregate_by_stage(
    train_df: DataFrame, agg_expr: Column
) -> dict[int | None, tuple[int, np.ndarray]]:
    """Collect the project count and `agg_expr` per stage, with the overall result keyed by None."""
    rows = (
        train_df.rollup("stage").agg(F.count_distinct("project_id"), agg_expr).collect()
    )
    return {
        stage: (project_count, np.array(values))
        for stage, project_count, values in rows
    }


def _shrink_stage_estimates(
    estimates: dict[int | None, tuple[int, np.ndarray]], prior: np.ndarray
) -> Column:
    """Look up each row's stage estimate, shrunk towards the pooled one more for sparser stages."""

    def shrink_towards(baseline: np.ndarray, stage: int | None) -> np.ndarray:
        project_count, estimate = estimates.get(stage, (0, baseline))
        return (project_count * estimate + _PRIOR_PROJECTS * baseline) / (
            project_count + _PRIOR_PROJECTS
        )

    pooled = shrink_towards(prior, None)
    return F.lit(
        [shrink_towards(pooled, stage).tolist() for stage in range(_NUM_STAGES)]
    )[F.col("stage")]


def _solve_least_squares(moments: np.ndarray) -> np.ndarray:
    """Solve the ridge normal equations for the intercept and weights, given mean cross-products."""
    return np.linalg.solve(
        moments[:, :-1] + np.diag([0, _RIDGE_PENALTY, _RIDGE_PENALTY]), moments[:, -1]
    )


def cost_at_completion(ledgers: Ledgers, settings: Settings) -> DataFrame:
    """Estimate the final cost of each active project, with an 80% prediction interval.

    A project is active unless its status is Planned or Completed, ignoring case and surrounding
    whitespace. `forecast_cost_cr` is the committed cost from the cost model, or the ledger total
    if the project has no budget lines. Estimates are never below that or the invoiced amount.
    `precedents` is the number of completed projects observed at the same stage.
    """
    curves = materialize(_cost_curves(ledgers, settings.as_of))
    # Active projects can be scored in any month of a stage, so train on all but a project's last month.
    train_df = curves.filter(
        _has_status("completed") & ~F.col("latest") & (F.col("size") > 0)
    )

    terms = [F.lit(1.0), *map(F.col, _PREDICTORS)]
    target = F.col("to_come")
    cross_products = (
        F.array(*(F.avg(term * other) for other in (*terms, target))) for term in terms
    )
    moments = _aggregate_by_stage(train_df, F.array(*cross_products))
    fits = {
        stage: (count, _solve_least_squares(values))
        for stage, (count, values) in moments.items()
    }
    weights = _shrink_stage_estimates(fits, _PRIOR_WEIGHTS)
    prediction = sum(weights[i] * term for i, term in enumerate(terms))
    residual_quantiles = _aggregate_by_stage(
        train_df, F.percentile_approx(target - prediction, _RANGE_QUANTILES)
    )
    errors = _shrink_stage_estimates(residual_quantiles, _PRIOR_ERRORS)

    def estimate_cost(quantile_index: int) -> Column:
        remaining_cost = ((prediction + errors[quantile_index]) * F.col("size")).cast(
            TOTAL_TYPE
        )
        return F.greatest(
            F.col("committed") + remaining_cost, "forecast_cost", "invoiced"
        )

    project_count = F.lit([fits.get(stage, (0,))[0] for stage in range(_NUM_STAGES)])[
        F.col("stage")
    ]
    return curves.filter(F.col("latest") & ~_has_status("planned|completed")).select(
        "project_id",
        "project_name",
        "status",
        *to_crore_columns("revised_budget", "invoiced", "forecast_cost"),
        to_crore(estimate_cost(0)).alias("final_cost_low_cr"),
        to_crore(estimate_cost(1)).alias("final_cost_cr"),
        to_crore(estimate_cost(2)).alias("final_cost_high_cr"),
        percent(estimate_cost(1) - F.col("revised_budget"), "revised_budget").alias(
            "overrun_pct"
        ),
        project_count.cast("long").alias("precedents"),
    )
