"""Check that skew-aware joins, ranking and connected components return exact results."""

import random
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from sitetally.operators.components import find_connected_components
from sitetally.operators.joins import (
    find_hot_key_hashes,
    repartition_like,
    skew_aware_join,
    narrowed,
    full_outer_join,
)
from sitetally.operators.ranking import with_descending_rank
from tests.compare import collect_multiset

ROW_COUNT = 60_000


@pytest.fixture
def facts(spark):
    """Return a skewed fact table where a third of the keys are 0 and another third are null."""
    key = F.expr("CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id % 5000 END")
    return spark.range(ROW_COUNT, numPartitions=8).select(key.alias("key"), "id")


@pytest.fixture
def dimension(spark):
    keys_df = spark.range(-2, 5000, 2).select(F.nullif("id", F.lit(-2)).alias("key"))
    return keys_df.withColumn("name", F.concat_ws("", F.lit("n"), "key"))


def largest_task_share(df):
    partition_sizes = [
        size for _, size in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_only_hot_keys_are_salted(facts):
    assert len(find_hot_key_hashes(facts, ["key"])) == 2


def test_hot_key_count_is_not_capped(spark, configure):
    configure("spark.sql.shuffle.partitions", "2000")
    facts_df = spark.range(12_000_000).select((F.col("id") % 1200).alias("key"))
    assert len(find_hot_key_hashes(facts_df, ["key"])) == 1200


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("nulls_match", [False, True])
def test_salted_join_matches_plain_join(
    facts, dimension, no_broadcast, how, nulls_match
):
    renamed_df = dimension.withColumnRenamed("key", "other")
    expected_df = facts.join(
        renamed_df, F.expr("key <=> other" if nulls_match else "key = other"), how
    )
    salted_df = skew_aware_join(facts, dimension, ["key"], how, ["id"], nulls_match)
    assert collect_multiset(salted_df) == collect_multiset(expected_df.drop("other"))


def test_salted_join_handles_narrower_dimension_key_type(
    facts, dimension, no_broadcast
):
    int_key_df = dimension.withColumn("key", F.col("key").cast("int"))
    assert collect_multiset(
        skew_aware_join(facts, int_key_df, ["key"], spread_by=["id"])
    ) == collect_multiset(facts.join(int_key_df, "key"))


@pytest.mark.parametrize("spread_by", [["id"], []])
def test_salted_join_reduces_skew_with_or_without_salt_columns(
    spark, dimension, no_broadcast, configure, spread_by
):
    configure("spark.sql.adaptive.enabled", "false")
    facts_df = spark.range(ROW_COUNT, numPartitions=64).withColumn(
        "key", F.col("id") % 2 * F.col("id")
    )
    assert largest_task_share(facts_df.join(dimension, "key", "left")) > 0.5
    assert (
        largest_task_share(
            skew_aware_join(facts_df, dimension, ["key"], "left", spread_by)
        )
        < 0.25
    )


def test_large_table_is_prefiltered_only_by_broadcastable_table(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "1k")
    large_df = spark.range(10_000)
    assert narrowed(large_df, spark.range(3), ["id"]).count() == 3
    assert narrowed(large_df, spark.range(5000), ["id"]) is large_df


def test_full_outer_join_matches_null_keys(spark):
    left_df = spark.createDataFrame([(None, 1), ("a", 2)], "key string, left int")
    right_df = spark.createDataFrame([(None, 3), ("b", 4)], "key string, right int")
    assert set(collect_multiset(full_outer_join([left_df, right_df], ["key"]))) == {
        (None, 1, 3),
        ("a", 2, None),
        ("b", None, 4),
    }


def test_bucketed_rank_matches_global_window_rank(spark, no_broadcast):
    rng = random.Random(0)
    values = [None] * 700 + [Decimal(-100)] * 900 + [Decimal(0)] * 5
    for _ in range(2000):
        limit = 10 ** rng.randint(1, 24)
        values += [
            Decimal(rng.randint(-limit, limit) + offset).scaleb(-2) for offset in (0, 1)
        ]
    df = spark.createDataFrame(enumerate(values), "id int, value decimal(38,2)")
    rank = F.rank().over(Window.orderBy(F.desc_nulls_last("value")))
    assert collect_multiset(
        with_descending_rank(df, "value", "rank")
    ) == collect_multiset(df.select("*", rank))


def brute_force_roots(edges):
    components = []
    for edge in filter(lambda edge: None not in edge, edges):
        overlapping = [nodes for nodes in components if nodes & set(edge)]
        components = [nodes for nodes in components if nodes not in overlapping]
        components.append(set(edge).union(*overlapping))
    return {
        node: min(nodes) for nodes in components for node in nodes if node != min(nodes)
    }


def test_connected_components_of_chains_stars_and_random_edges(spark):
    rng = random.Random(0)
    shuffled_nodes = rng.sample(range(1000, 1300), 300)
    edges = [
        *((node, node + 1) for node in range(300)),
        *zip(shuffled_nodes, shuffled_nodes[1:]),
        *((2500, leaf) for leaf in range(2000, 2500)),
        *((rng.randrange(3000, 3500), rng.randrange(3000, 3500)) for _ in range(300)),
        *((4000, 4000), (4001, None), (1, 0), (1, 0)),
    ]
    roots_df = find_connected_components(
        spark.createDataFrame(edges, "one int, other int")
    )
    assert collect_multiset(roots_df) == dict.fromkeys(
        brute_force_roots(edges).items(), 1
    )


@pytest.mark.parametrize(("merging", "shuffles"), [("true", 1), ("false", 2)])
def test_small_result_has_one_partition_with_minimal_shuffles(
    facts, configure, capsys, merging, shuffles
):
    configure("spark.sql.shuffle.partitions", "16")
    configure("spark.sql.adaptive.coalescePartitions.enabled", merging)
    counts_df = repartition_like(facts.groupBy("key").count(), facts)
    counts_df.explain()
    assert capsys.readouterr().out.count("Exchange") == shuffles
    assert counts_df.rdd.getNumPartitions() == 1


def test_empty_edge_list_returns_no_components(spark):
    assert (
        find_connected_components(
            spark.createDataFrame([], "one string, other string")
        ).count()
        == 0
    )


def test_connected_components_cleans_up_intermediate_tables(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        "sitetally.sources.scratch._shared_folder", lambda _: str(tmp_path)
    )
    assert (
        find_connected_components(
            spark.range(3).selectExpr("id", "id + 1 AS next")
        ).count()
        == 3
    )
    assert len(list(tmp_path.iterdir())) == 1
