"""Connected components for graphs with paths of any length.

Implements the connect, shortcut and alter scheme of Liu and Tarjan, "Simple Concurrent Labeling
Algorithms for Connected Components" (2019). Each iteration halves the path length, and the
number of edges never grows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitetally.operators.joins import repartition_like, skew_aware_join
from sitetally.sources.scratch import IntermediateTables, materialize


def _contract_edges(edges: DataFrame) -> DataFrame:
    """Move each edge towards the smallest node of its component and flag the edges that moved.

    Edges point from `high` to `low`, and a node's parent is its smallest `low` neighbour. An edge
    to the parent is redirected to the grandparent. Any other edge is redirected to the parents of
    both endpoints.
    """
    parents = edges.groupBy("high").agg(F.min("low").alias("parent"))
    joined = skew_aware_join(edges, parents, ["high"], spread_by=["low"])
    low_parents = parents.toDF("low", "low_parent")
    joined = skew_aware_join(
        joined, low_parents, ["low"], "left", spread_by=["high"], sample_from=edges
    )

    is_parent_edge = F.col("low") == F.col("parent")
    src = F.when(is_parent_edge, F.col("high")).otherwise(F.col("parent"))
    dst = F.coalesce("low_parent", "low")
    return (
        joined.filter(src != dst)
        .select(
            F.greatest(src, dst).alias("high"),
            F.least(src, dst).alias("low"),
            (~is_parent_edge | F.col("low_parent").isNotNull()).alias("moved"),
        )
        .groupBy("high", "low")
        .agg(F.bool_or("moved").alias("moved"))
    )


def _with_leaf_flag(edges: DataFrame) -> DataFrame:
    """Flag edges whose `high` node is a leaf (has degree 1)."""
    degrees = (
        edges.select(F.explode(F.array("high", "low")).alias("high"))
        .groupBy("high")
        .count()
    )
    with_degrees = skew_aware_join(edges, degrees, ["high"], spread_by=["low"])
    return with_degrees.select("high", "low", (F.col("count") == 1).alias("leaf"))


def find_connected_components(
    pairs: DataFrame, store: Callable[[DataFrame], DataFrame] = materialize
) -> DataFrame:
    """Map each `node` in a two-column edge list to its `root`, the smallest node in its component.

    Roots, including isolated nodes, are omitted from the result. Leaves, which make up pairs and
    stars of any size, are excluded from the iterations and joined back at the end. Intermediate
    tables are deleted once `store` has materialized the result.
    """
    src, dst = (F.col(name) for name in pairs.columns)
    oriented_edges = pairs.filter(src != dst).select(
        F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low")
    )
    with IntermediateTables() as intermediates:
        edges = intermediates.store(repartition_like(oriented_edges.distinct(), pairs))
        flagged = repartition_like(_with_leaf_flag(edges), edges)
        edges, needs_iteration = intermediates.store_and_measure(
            flagged, ~F.bool_and("leaf")
        )
        inner_edges = edges.filter(~F.col("leaf"))
        while needs_iteration:
            previous, contracted = inner_edges, repartition_like(
                _contract_edges(inner_edges), inner_edges
            )
            inner_edges, needs_iteration = intermediates.store_and_measure(
                contracted, F.bool_or("moved")
            )
            intermediates.release(previous)

        roots = inner_edges.select(
            F.col("high").alias("node"), F.col("low").alias("root")
        )
        leaves = skew_aware_join(
            edges.filter("leaf"), roots.toDF("low", "root"), ["low"], "left", ["high"]
        )
        return store(roots.union(leaves.select("high", F.coalesce("root", "low"))))
