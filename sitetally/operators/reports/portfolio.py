"""Portfolio risk reports: exposure, rollups, stress scenarios and changes between snapshots."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitetally.functions.money import (
    to_crore_columns,
    zero_if_null,
    percent,
    multiply_exact,
    sum_or_zero,
)
from sitetally.functions.tiers import combined_tier, severity
from sitetally.operators.joins import append_null_row
from sitetally.operators.views.cost import variance
from sitetally.operators.views.risk import stress_columns
from sitetally.settings import Settings

RULE_CATEGORIES = ("BUDGET", "CONTRACT", "PO", "INVOICE", "ACCRUAL")
STRESS_FACTORS = (Decimal("1.05"), Decimal("1.10"), Decimal("1.20"))

# Indexed by grouping_id: the high bit is set when location is rolled up, the low bit when type is.
_ROLLUP_LEVELS = ["location_type", "location", "type", "total"]


def exposure_by_project(
    exception_log: DataFrame, projects: DataFrame, project_risk: DataFrame
) -> DataFrame:
    """Summarise violations and exposure for every project in `projects` or the exception log."""

    def sum_exposure(*categories: str) -> Column:
        return F.sum(F.when(F.col("category").isin(*categories), F.col("exposure_cr")))

    measures = {
        "violation_count": F.sum("violations"),
        "rules_failed": F.count("*"),
        **{
            f"{category.lower()}_exposure_cr": sum_exposure(category)
            for category in RULE_CATEGORIES
        },
        "total_exposure_cr": sum_exposure(*RULE_CATEGORIES),
    }
    project_exposure = (
        exception_log.groupBy("project_id", "rule", "category")
        .agg(
            F.count("*").alias("violations"), F.sum("exposure_cr").alias("exposure_cr")
        )
        .groupBy("project_id")
        .agg(*(measure.alias(name) for name, measure in measures.items()))
    )
    return (
        projects.select("project_id", "project_name")
        .join(project_risk.select("project_id", "combined_risk"), "project_id", "left")
        .join(project_exposure, "project_id", "full")
        .withColumns({name: zero_if_null(name) for name in measures})
    )


def portfolio_rollup(projects_with_tiers: DataFrame) -> DataFrame:
    """Cube budget, forecast, cash need and critical project count by location and project type."""
    amount_cols = ("revised_budget", "forecast_cost", "projected_cash_need")
    cube_df = (
        append_null_row(projects_with_tiers)
        .cube("location", "project_type")
        .agg(
            F.lit(_ROLLUP_LEVELS)[F.grouping_id()].alias("level"),
            F.count("project_id").alias("project_count"),
            F.count_if(F.col("combined_risk") == "Critical").alias("critical_count"),
            *(sum_or_zero(name).alias(name) for name in amount_cols),
        )
    )
    return cube_df.filter(
        (F.col("project_count") > 0) | (F.col("level") == "total")
    ).select(
        "level",
        "location",
        "project_type",
        "project_count",
        "critical_count",
        *to_crore_columns(*amount_cols),
        percent(variance(), "revised_budget").alias("variance_pct"),
    )


def stress_scenarios(
    project_risk: DataFrame,
    settings: Settings,
    factors: Sequence[Decimal] = STRESS_FACTORS,
) -> DataFrame:
    """Return each project's forecast, variance and risk tier for each two-decimal stress factor."""
    scenarios = F.explode(F.lit(list(factors)).cast("array<decimal(3,2)>")).alias(
        "stress_factor"
    )
    factor = F.col("stress_factor")
    # Work in hundredths of a crore so the stressed forecast fits the money type's decimal scale.
    scaled_forecast = multiply_exact("forecast_cost_cr", factor * Decimal(100))
    scaled_budget = multiply_exact("revised_budget_cr", Decimal(100))
    stressed_variance_pct = percent(scaled_forecast - scaled_budget, scaled_budget)
    return (
        project_risk.select("*", scenarios)
        .withColumn("stressed_variance_pct", stressed_variance_pct)
        .select(
            "project_id",
            "stress_factor",
            *stress_columns(factor),
            "stressed_variance_pct",
            "combined_risk",
            combined_tier(
                F.col("stressed_variance_pct"), F.col("cash_risk"), settings
            ).alias("stressed_risk"),
        )
    )


def risk_movement(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Compare two snapshots of the portfolio risk view for each project in `after_df`."""
    source_cols_by_template = {
        "risk_{}": "combined_risk",
        "variance_pct_{}": "variance_pct",
        "need_{}_cr": "projected_cash_need_cr",
        "rank_{}": "risk_rank",
    }
    comparison_cols = [
        F.col(f"{side}.{source_col}").alias(template.format(side))
        for template, source_col in source_cols_by_template.items()
        for side in ("before", "after")
    ]
    delta = severity(F.col("after.combined_risk")) - severity(
        F.col("before.combined_risk")
    )
    movement = (
        F.when(delta > 0, "worse")
        .when(delta < 0, "better")
        .when(delta == 0, "same")
        .otherwise("new")
    )
    joined_df = after_df.alias("after").join(
        before_df.alias("before"), "project_id", "left"
    )
    return joined_df.select("project_id", *comparison_cols, movement.alias("movement"))
