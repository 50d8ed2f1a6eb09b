"""Helpers for configuring a Spark session and sharing it across concurrent jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Item = TypeVar("Item")
Result = TypeVar("Result")

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_INPUT_BYTES_PER_PARTITION = 256 * 2**20


def session_builder() -> SparkSession.Builder:
    """Return a session builder tuned for performance. None of these settings affect results."""
    return (
        SparkSession.builder.appName("sitetally")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.codegen.hugeMethodLimit", "8000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
    )


def size_shuffles(spark: SparkSession, input_bytes: int) -> None:
    """Set the shuffle partition count from the input size, unless it is already configured.

    Adaptive query execution coalesces small partitions but does not add more if there are too few.
    """
    if spark.conf.get(SHUFFLE_PARTITIONS, None) is None:
        num_partitions = input_bytes // _INPUT_BYTES_PER_PARTITION
        spark.conf.set(
            SHUFFLE_PARTITIONS,
            max(num_partitions, spark.sparkContext.defaultParallelism),
        )


def create_literal_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Build a small DataFrame from literals, avoiding the Python workers `createDataFrame` uses."""
    row_array = F.array(
        *(F.struct(*map(F.lit, row)).cast(f"struct<{schema}>") for row in rows)
    )
    return spark.range(1, numPartitions=1).select(F.inline(row_array))


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run `job` in one thread per item, so small tables use capacity left idle by large ones.

    Intended for a small number of items. Results are returned in input order. If a job fails, its
    exception is raised after the others finish.
    """
    items = list(items)
    with ThreadPoolExecutor(max(1, len(items))) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
    return [future.result() for future in futures]


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
