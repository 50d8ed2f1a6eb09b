"""K-means segmentation of projects by cost and cash profile."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitetally.sources.scratch import materialize_and_measure

Point = Sequence[float]

_FEATURES = ("variance_pct", "need_pct", "overdue_pct")
# Maximum number of MLlib iterations before `_refine_centroids` takes over.
_FIRST_STEPS = 100
# Tolerances for centroid convergence and for point equality, in standard deviations.
_TOLERANCE = 1e-6
_SAME_POINT_TOLERANCE = 1e-10


def _build_feature_vectors(project_risk: DataFrame) -> tuple[DataFrame, int]:
    """Return funded projects with their features and standardised `point`, plus the row count."""

    def pct_of_budget(amount_col: str) -> Column:
        return (
            100
            * F.col(amount_col).cast("double")
            / F.col("revised_budget_cr").cast("double")
        )

    raw_features = project_risk.filter(F.col("revised_budget_cr") > 0).select(
        "project_id",
        "variance_pct",
        pct_of_budget("projected_cash_need_cr").alias("need_pct"),
        pct_of_budget("overdue_unpaid_cr").alias("overdue_pct"),
    )
    feature_cols = [F.col(name).cast("double") for name in _FEATURES]
    stat_exprs = [
        agg_func(feature)
        for feature in feature_cols
        for agg_func in (F.avg, F.stddev_pop)
    ]
    features_df, row_count, *stats = materialize_and_measure(
        raw_features, F.count("*"), *stat_exprs
    )
    standardised = [
        (feature - mean) / stddev if stddev else F.lit(0.0)
        for feature, mean, stddev in zip(feature_cols, stats[::2], stats[1::2])
    ]
    return features_df.withColumn("point", F.array(*standardised)), row_count


def _nearest_centroid(centroids: Sequence[Point]) -> Column:
    """Return a struct of the `distance` to the nearest centroid and its 1-based `segment`."""
    candidates = []
    for segment, centroid in enumerate(centroids, start=1):
        squared_dist = sum(
            (F.col("point")[axis] - float(coord)) ** 2
            for axis, coord in enumerate(centroid)
        )
        candidates.append(
            F.struct(
                F.sqrt(squared_dist).alias("distance"), F.lit(segment).alias("segment")
            )
        )
    return F.array_min(F.array(*candidates))


def _refine_centroids(
    features_df: DataFrame, centroids: list[Point], num_segments: int
) -> list[Point]:
    """Continue k-means until every centroid is the mean of a non-empty cluster.

    MLlib can return empty clusters or too few centroids. Each missing cluster is seeded with the
    point furthest from its centroid. If none is missing, this takes one iteration. Every
    additional iteration lowers the sum of squared distances, so the loop always converges.
    """
    mean = F.array(*(F.avg(F.col("point")[axis]) for axis in range(len(_FEATURES))))
    while True:
        clusters = (
            features_df.withColumn("nearest", _nearest_centroid(centroids))
            .groupBy("nearest.segment")
            .agg(
                mean.alias("mean"),
                F.max(F.struct("nearest.distance", "point")).alias("furthest"),
            )
            .collect()
        )
        means = [cluster["mean"] for cluster in sorted(clusters)]
        changed = (
            len(means) != len(centroids)
            or max(map(math.dist, means, centroids)) > _TOLERANCE
        )
        furthest = max(cluster.furthest for cluster in clusters)
        if changed:
            centroids = means
        elif len(means) < num_segments and furthest.distance > _SAME_POINT_TOLERANCE:
            centroids = [*means, furthest.point]
        else:
            return centroids


def risk_segments(
    project_risk: DataFrame, num_segments: int = 4, seed: int = 0
) -> DataFrame:
    """Cluster the funded projects by variance, cash need and overdue amount, relative to budget.

    Segments are numbered from 1 in order of mean variance. Fewer than `num_segments` are returned
    only if there are fewer distinct feature vectors.
    """
    features_df, row_count = _build_feature_vectors(project_risk)
    centroids: list[Point] = [[0.0] * len(_FEATURES)]
    if row_count:
        # Use the row solver because the block solver fails when it finds fewer than k centroids.
        kmeans = KMeans(
            k=num_segments,
            seed=seed,
            maxIter=_FIRST_STEPS,
            tol=_TOLERANCE,
            solver="row",
        )
        model = kmeans.fit(
            features_df.select(array_to_vector("point").alias("features"))
        )
        centroids = sorted(
            map(
                tuple,
                _refine_centroids(features_df, model.clusterCenters(), num_segments),
            )
        )
    return features_df.select(
        "project_id",
        *_FEATURES,
        _nearest_centroid(centroids)["segment"].alias("segment"),
    )
