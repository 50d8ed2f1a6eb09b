"""Join and union helpers for tables with potentially skewed keys."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SAMPLE_FRACTION = 0.01
_MIN_SAMPLED_ROWS = 20
# Salts are hash-partitioned, so an even distribution needs several salts per partition.
_SALTS_PER_PARTITION = 4
# Compaction costs a shuffle, so it must reduce the file count by more than this factor.
_SMALL_FILE_COUNT = 8


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def append_null_row(df: DataFrame) -> DataFrame:
    """Append an all-null row so that a rollup emits a grand total even for empty input."""
    return union_by_name([df, df.sparkSession.range(1, numPartitions=1).select()])


def full_outer_join(dfs: Iterable[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Return a null-safe full outer join of DataFrames that each have one row per key."""
    unioned = union_by_name(dfs)
    agg_exprs = [
        F.max(name).alias(name) for name in unioned.columns if name not in keys
    ]
    return unioned.groupBy(*keys).agg(*agg_exprs)


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the initial number of shuffle partitions for the DataFrame's session."""
    return df.sparkSession._jsparkSession.sessionState().conf().numShufflePartitions()


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is very large if statistics are unavailable."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether Spark's size estimate is within the session's broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(df) <= threshold


def repartition_like(df: DataFrame, reference_df: DataFrame) -> DataFrame:
    """Repartition `df` for writing to match the estimated scan partition count of `reference_df`.

    This keeps a small result from being written as one tiny file per shuffle partition. It is a
    no-op if AQE partition coalescing is enabled, since that needs no extra shuffle.
    """
    conf = df.sparkSession._jsparkSession.sessionState().conf()
    if conf.adaptiveExecutionEnabled() and conf.coalesceShufflePartitionsEnabled():
        return df
    partitions = estimate_size_bytes(reference_df) // conf.filesMaxPartitionBytes() + 1
    return (
        df.repartition(partitions)
        if _SMALL_FILE_COUNT * partitions < get_shuffle_partitions(df)
        else df
    )


def narrowed(df: DataFrame, keys_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Pre-filter `df` to the join keys in `keys_df` using a broadcast semi join.

    This needs no shuffle. It is a no-op unless `keys_df` can be broadcast and `df` cannot.
    """
    keys_df = keys_df.select(*keys)
    if fits_broadcast(keys_df) and not fits_broadcast(df):
        return df.join(keys_df, list(keys), "left_semi")
    return df


def find_hot_key_hashes(df: DataFrame, keys: Sequence[str]) -> list[int]:
    """Sample `df` and return the hashes of keys that would fill at least half a shuffle partition.

    The result therefore has at most twice as many entries as there are partitions.
    """
    sample = df.sample(fraction=_SAMPLE_FRACTION, seed=0).select(
        F.xxhash64(*keys).alias("key")
    )
    sample_count = sample.count()
    if sample_count < _MIN_SAMPLED_ROWS:
        return []
    threshold = max(_MIN_SAMPLED_ROWS, sample_count / (2 * get_shuffle_partitions(df)))
    hot_keys = sample.groupBy("key").count().filter(F.col("count") >= threshold)
    return [row.key for row in hot_keys.collect()]


def _join_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str,
    nulls_match: bool,
) -> DataFrame:
    if not nulls_match:
        return facts.join(dimension, list(keys), how)
    aliases = {key: f"_dimension_{key}" for key in keys}
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return facts.join(dimension.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def skew_aware_join(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    spread_by: Sequence[str] = (),
    nulls_match: bool = False,
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Join facts to a dimension (many-to-one), salting hot keys to avoid skewed tasks.

    A dimension within the broadcast threshold is left for Spark to broadcast. Otherwise fact rows
    with hot keys are salted across all partitions, and only the dimension rows for those keys are
    replicated. Sampling affects only the salting: the result always matches a plain join.

    Args:
        how: `inner`, `left`, `left_semi` or `left_anti`.
        spread_by: Fact columns that vary within a key, used to derive the salt. Identical rows are
            still distributed by input partition ID. The salt is never random, so a retried task
            produces the same output.
        nulls_match: Whether to compare join keys with null-safe equality.
        sample_from: The facts before any upstream joins, so that sampling does not run those joins.
    """
    sample_source = facts if sample_from is None else sample_from
    hot_key_hashes = (
        [] if fits_broadcast(dimension) else find_hot_key_hashes(sample_source, keys)
    )
    if not hot_key_hashes:
        return _join_dimension(facts, dimension, keys, how, nulls_match)

    num_salts = _SALTS_PER_PARTITION * get_shuffle_partitions(facts)
    # Hashes are type-dependent, so cast to the fact key types to get the same hot keys on both sides.
    cast_keys = [
        F.col(key).try_cast(sample_source.schema[key].dataType) for key in keys
    ]
    salt_buckets = F.when(
        F.xxhash64(*cast_keys).isin(hot_key_hashes), num_salts
    ).otherwise(1)
    salted = facts.withColumn(
        "_salt", F.pmod(F.hash(F.spark_partition_id(), *spread_by), salt_buckets)
    )
    replicated = dimension.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), salt_buckets - 1))
    )
    return _join_dimension(salted, replicated, [*keys, "_salt"], how, nulls_match).drop(
        "_salt"
    )
