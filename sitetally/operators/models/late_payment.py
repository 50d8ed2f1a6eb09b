"""Late payment prediction for invoices."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitetally.functions.payments import payment_delay
from sitetally.operators.models.classifier import (
    FeatureSpec,
    ScoringResult,
    evaluate_scores,
    with_predicted_probability,
)


def _build_features() -> FeatureSpec:
    """Build features known at booking time, excluding payment data to avoid target leakage."""
    credit_days = F.datediff("due_date", "invoice_date")
    return FeatureSpec(
        categories={"vendor": F.col("vendor_id"), "project": F.col("project_id")},
        measures={
            "size": F.log1p(F.abs("invoice_amount")),
            "credit_period": F.log1p(F.when(credit_days >= 0, credit_days)),
        },
    )


def score_late_payment(invoices: DataFrame, cutoff: date) -> ScoringResult:
    """Train on paid invoices due before `cutoff` and score all invoices due on or after it."""
    labelled_df = invoices.withColumn("paid_late", payment_delay() > 0)
    train_df = labelled_df.filter(
        (F.col("due_date") < cutoff) & F.isnotnull("paid_late")
    )
    scoring_df = labelled_df.filter(F.col("due_date") >= cutoff)
    scored = with_predicted_probability(
        train_df, F.col("paid_late"), scoring_df, _build_features(), "late_probability"
    )
    report = scored.select(
        "invoice_number",
        "vendor_id",
        "project_id",
        "invoice_amount",
        "due_date",
        "paid_late",
        "late_probability",
    )
    return evaluate_scores(report, "paid_late", "late_probability")
