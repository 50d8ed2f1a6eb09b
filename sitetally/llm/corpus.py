"""Document keys and Spark execution helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sitetally.llm.arrays import lengths_to_bounds, is_run_start, split_batch_by_bytes
from sitetally.operators.joins import get_shuffle_partitions
from sitetally.session import session_settings
from sitetally.sources.files import literal_path
from sitetally.sources.scratch import IntermediateTables

DOC_KEY = ["doc", "variant"]

Batches = Iterator[pa.RecordBatch]

_BATCH_BYTES = 2**20
_SURROGATE_ID_RANGE = 2**62
_STEP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<name>.parquet` from `data_dir`."""
    return spark.read.parquet(literal_path(f"{data_dir}/{name}.parquet"))


def to_keyed_texts(
    docs: DataFrame, id_col: str, text_col: str, *extra_cols: Column
) -> DataFrame:
    """Select `doc_id`, UTF-8 `text` (empty if null), the `DOC_KEY` columns and any `extra_cols`.

    The key is never null and distinguishes rows unless both id and text are equal. `doc` is the id
    or, if that is null, a surrogate id of at least 2**62 derived only from the text. `variant` is
    a hash of the text.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit("")).cast("binary")
    doc_id = F.col(id_col).cast("long")
    surrogate_id = F.shiftrightunsigned(F.xxhash64(text), 2) + _SURROGATE_ID_RANGE
    return docs.select(
        doc_id.alias("doc_id"),
        text.alias("text"),
        F.coalesce(doc_id, surrogate_id).alias("doc"),
        F.hash(text).alias("variant"),
        *extra_cols,
    )


def to_keyed_rows(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Select `DOC_KEY` and nest the original columns in a `row` struct to avoid name collisions."""
    return to_keyed_texts(docs, id_col, text_col, F.struct("*").alias("row")).select(
        *DOC_KEY, "row"
    )


def text_slices(batches: Batches) -> Batches:
    """Split batches into about 1 MiB of `text` each, or one longer text, to limit task memory."""
    for batch in batches:
        yield from split_batch_by_bytes(batch, "text", _BATCH_BYTES)


def map_batches(
    df: DataFrame,
    batch_fn: Callable[[pa.RecordBatch], Iterable[dict]],
    schema: str,
    rebatch: Callable[[Batches], Batches] = text_slices,
) -> DataFrame:
    """Apply `batch_fn`, which yields dicts of output columns, to each Arrow batch of `df`."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(batches: Batches) -> Batches:
        for batch in rebatch(batches):
            for columns in batch_fn(batch):
                yield pa.RecordBatch.from_pydict(columns, schema=arrow_schema)

    return df.mapInArrow(process_partition, spark_schema)


def whole_groups(key: str, size: str, batch_size: int, batches: Batches) -> Batches:
    """Rebatch rows sorted by `key` so `size` sums to about `batch_size`, keeping groups intact."""
    pending = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        group_starts = np.flatnonzero(is_run_start(combined[key].to_numpy()))
        splits = group_starts[
            is_run_start(
                lengths_to_bounds(combined[size].to_numpy())[group_starts] // batch_size
            )
        ]
        for start, end in pairwise(splits):
            yield combined.slice(start, end - start)
        pending = [combined.slice(offset) for offset in splits[-1:]]
    yield from pending


def map_groups(
    df: DataFrame,
    key: str,
    size: str,
    batch_size: int,
    batch_fn: Callable[[pa.RecordBatch], Iterable[dict]],
    schema: str,
) -> DataFrame:
    """Like `map_batches`, but use `whole_groups` to keep rows with the same integer key together.

    Unlike Spark's grouped map functions, this processes many small groups per call and assigns
    consecutive keys to partitions round-robin.
    """
    num_partitions = get_shuffle_partitions(df)
    partition_id = F.pmod(key, F.lit(num_partitions)).cast("int")
    partitioned_df = df.repartitionById(
        num_partitions, partition_id
    ).sortWithinPartitions(key)
    return map_batches(
        partitioned_df, batch_fn, schema, partial(whole_groups, key, size, batch_size)
    )


@contextmanager
def stored_steps(spark: SparkSession) -> Iterator[IntermediateTables]:
    """Yield `IntermediateTables` with forced skew join optimization and shuffle file cleanup."""
    with session_settings(spark, _STEP_SETTINGS), IntermediateTables() as intermediates:
        yield intermediates
