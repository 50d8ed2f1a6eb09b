"""Cost overrun prediction for budget lines."""

from __future__ import annotations

from pyspark.sql import functions as F

from sitetally.ledgers import BUDGET_LINE_KEY, Ledgers
from sitetally.operators.joins import skew_aware_join
from sitetally.operators.models.classifier import (
    FeatureSpec,
    ScoringResult,
    evaluate_scores,
    with_predicted_probability,
)
from sitetally.operators.views.cost import unified_cost
from sitetally.sources.scratch import materialize


def _build_features() -> FeatureSpec:
    """Build features from budget and project master data, excluding spend to avoid target leakage."""
    variation = F.try_divide(
        F.col("approved_variations").cast("double"), "original_budget"
    )
    delay_years = (
        F.coalesce(F.datediff("revised_end_date", "planned_end_date"), F.lit(0)) / 365
    )
    return FeatureSpec(
        categories={"category": F.col("cost_category"), "type": F.col("project_type")},
        # Bound with tanh so that a single outlier cannot dominate the fit.
        measures={"variation": F.tanh(variation), "delay": F.tanh(delay_years)},
    )


def score_line_overrun(ledgers: Ledgers) -> ScoringResult:
    """Train on the funded budget lines of completed projects and score those of all other projects."""
    lines = materialize(
        unified_cost(ledgers)
        .filter(F.col("revised_budget") > 0)
        .select(
            *BUDGET_LINE_KEY,
            "cost_category",
            "original_budget",
            "approved_variations",
            "revised_budget",
            (F.col("forecast_cost") > F.col("revised_budget")).alias("overruns"),
        )
    )
    projects = ledgers.projects.select(
        "project_id", "project_type", "status", "planned_end_date", "revised_end_date"
    )
    lines = materialize(
        skew_aware_join(lines, projects, ["project_id"], spread_by=["cost_code"])
    )
    is_completed = F.col("status").eqNullSafe("Completed")
    train_df = lines.filter(is_completed)
    scoring_df = lines.filter(~is_completed)
    label_col = "overruns"
    probability_col = "overrun_probability"
    scored = with_predicted_probability(
        train_df, F.col(label_col), scoring_df, _build_features(), probability_col
    )
    return evaluate_scores(
        scored.select(*BUDGET_LINE_KEY, label_col, probability_col),
        label_col,
        probability_col,
    )
