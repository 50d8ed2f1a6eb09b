"""Logistic regression on numeric and high-cardinality categorical features.

Categorical features such as the vendor are target-encoded as smoothed log-odds. The encodings are
stored in tables and joined to the input, so model size does not depend on cardinality.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitetally.operators.joins import skew_aware_join
from sitetally.session import run_concurrently
from sitetally.sources.scratch import (
    IntermediateTables,
    materialize,
    materialize_and_measure,
)

log = logging.getLogger(__name__)

_MAX_ITERATIONS = 1000
# Training rows use out-of-fold encodings to prevent target leakage.
_NUM_FOLDS = 5
# Prior weight, in rows, for smoothing each encoding towards the base rate.
_PRIOR_ROWS = 10


class ScoringResult(NamedTuple):
    """Scored rows and the ROC AUC over the labelled ones (None if undefined)."""

    scores: DataFrame
    area_under_roc: float | None


@dataclass(frozen=True)
class FeatureSpec:
    """A model's categorical and numeric feature expressions. All features are nullable."""

    categories: Mapping[str, Column]
    measures: Mapping[str, Column]

    def columns(self) -> list[Column]:
        features = {**self.categories, **self.measures}
        return [expr.alias(f"_{name}") for name, expr in features.items()]


def _target_encode(train_df: DataFrame, category: str, base_rate: float) -> DataFrame:
    """Return each category value's out-of-fold log-odds per fold, then its all-fold log-odds."""
    log_odds = []
    for fold in range(_NUM_FOLDS + 1):
        label = F.when(F.col("_fold") != fold, F.col("_label"))
        positives = F.count_if(label == 1) + _PRIOR_ROWS * base_rate
        negatives = F.count_if(label == 0) + _PRIOR_ROWS * (1 - base_rate)
        log_odds.append(F.log(positives / negatives * ((1 - base_rate) / base_rate)))
    encoding = F.array(*log_odds).alias(f"_{category}_odds")
    return materialize(train_df.groupBy(f"_{category}").agg(encoding))


def with_predicted_probability(
    labelled_df: DataFrame,
    label: Column,
    scoring_df: DataFrame,
    features: FeatureSpec,
    output_col: str,
) -> DataFrame:
    """Train a binary classifier on `labelled_df` and add its predicted probability to `scoring_df`.

    Unseen categories and null numeric features are imputed as average. If the training data is
    empty or has only one class, no model is fitted and all rows get the same probability.
    """
    numeric_cols = [f"_{measure}" for measure in features.measures]
    examples = labelled_df.select(
        label.cast("double").alias("_label"), *features.columns()
    )
    examples = examples.withColumn(
        "_fold", F.pmod(F.hash(*examples.columns[1:]), F.lit(_NUM_FOLDS))
    )
    train_df, row_count, positives, *means = materialize_and_measure(
        examples,
        F.count("*"),
        F.count_if(F.col("_label") == 1),
        *map(F.avg, numeric_cols),
    )
    base_rate = (positives + 1) / (row_count + 2)
    if positives in (0, row_count):
        return scoring_df.withColumn(output_col, F.lit(base_rate))

    encodings = run_concurrently(
        scoring_df.sparkSession,
        lambda category: _target_encode(train_df, category, base_rate),
        features.categories,
    )

    def with_encodings(df: DataFrame) -> DataFrame:
        joined = df
        for encoding in encodings:
            joined = skew_aware_join(
                joined,
                encoding,
                encoding.columns[:1],
                "left",
                numeric_cols,
                sample_from=df,
            )
        return joined

    centred = [F.col(name) - (mean or 0.0) for name, mean in zip(numeric_cols, means)]
    log_odds = [F.col(encoding.columns[1])[F.col("_fold")] for encoding in encodings]
    inputs = [F.coalesce(value, F.lit(0.0)) for value in (*centred, *log_odds)]
    vectors = with_encodings(train_df).select(
        F.col("_label").alias("label"),
        array_to_vector(F.array(*inputs)).alias("features"),
    )
    estimator = LogisticRegression(regParam=1e-3, maxIter=_MAX_ITERATIONS, tol=1e-4)
    with IntermediateTables() as intermediates:
        model = estimator.fit(intermediates.store(vectors))
        if model.summary.totalIterations >= _MAX_ITERATIONS:
            raise ArithmeticError(
                f"{output_col}: the fit has not converged in {_MAX_ITERATIONS} steps"
            )

    # Score with a native expression, which is compiled into the scan and avoids a per-row model call.
    margin = sum(
        float(weight) * value for weight, value in zip(model.coefficients, inputs)
    )
    probability = 1 / (1 + F.exp(-(margin + model.intercept)))
    features_df = scoring_df.select(
        "*", *features.columns(), F.lit(_NUM_FOLDS).alias("_fold")
    )
    return with_encodings(features_df).select(
        *scoring_df.columns, probability.alias(output_col)
    )


def evaluate_scores(
    scored: DataFrame, label_col: str, probability_col: str
) -> ScoringResult:
    """Materialize the scores, then compute and log the ROC AUC over the labelled rows."""
    label = F.col(label_col)
    class_counts = (F.count_if(label), F.count_if(~label))
    scores, positives, negatives = materialize_and_measure(scored, *class_counts)
    auc = None
    if positives and negatives:
        labelled_df = scores.filter(label.isNotNull()).select(
            label.cast("double"), probability_col
        )
        evaluator = BinaryClassificationEvaluator(
            labelCol=label_col, rawPredictionCol=probability_col
        )
        auc = evaluator.evaluate(labelled_df)
    log.info(
        "%s: area under ROC %s on %d held-out rows",
        probability_col,
        auc,
        positives + negatives,
    )
    return ScoringResult(scores, auc)
