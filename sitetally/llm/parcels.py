"""Shuffles very many tiny records as packed arrays: one parcel for each batch and bucket.

A record of a few numbers costs many times more as a row of its own than as part of an array.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from sitetally.llm.arrays import (
    to_binary_column,
    lengths_to_bounds,
    flatten_binary_column,
    mix64,
    is_run_start,
)
from sitetally.llm.corpus import DOC_KEY, map_groups
from sitetally.operators.joins import estimate_size_bytes, get_shuffle_partitions

SHUFFLE_BLOCK_SCHEMA = "bucket long, size long, records binary"
RECORDS_PER_BATCH = 2**18

# A run is some consecutive windows of a document. None is joined across sections of the text.
POSITION_FIELDS = [("doc", np.int64), ("variant", np.int32), ("start", np.int32)]
RUN_DTYPE = np.dtype(
    [("key", np.uint64), *POSITION_FIELDS, ("windows", np.int32), ("hits", np.int32)]
)
SECTION_BITS = 12

_RUN_LIST_SCHEMA = (
    "doc long, variant int, runs array<struct<start: int, windows: int, key: long>>"
)
_BUCKET_INPUT_BYTES = 2**22
_MAX_BUCKETS = 2**40


def choose_bucket_count(texts: DataFrame) -> int:
    """As many buckets for each partition as keep a bucket small at any size of the corpus."""
    partitions = get_shuffle_partitions(texts)
    by_size = min(estimate_size_bytes(texts) // _BUCKET_INPUT_BYTES, _MAX_BUCKETS)
    return (by_size // partitions + 1) * partitions


def create_records(
    kind: np.dtype, batch: pa.RecordBatch, rows: np.ndarray, **fields: np.ndarray
) -> np.ndarray:
    """Records for the documents at some rows of a batch. Fields that are not given are 0."""
    records = np.zeros(len(rows), kind)
    for name, values in (
        {name: batch[name].to_numpy()[rows] for name in DOC_KEY} | fields
    ).items():
        records[name] = values
    return records


def to_shuffle_blocks(records: np.ndarray, addresses: np.ndarray, buckets: int) -> dict:
    """The `PARCELS` that bring records with equal addresses to one bucket."""
    chosen = (mix64(addresses) % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(chosen, kind="stable")
    heads = np.flatnonzero(is_run_start(chosen[order]))
    bounds = np.append(heads, len(records))
    packed = to_binary_column(
        records.take(order).view(np.uint8), bounds * records.itemsize
    )
    return {"bucket": chosen[order[heads]], "size": np.diff(bounds), "records": packed}


def document_partition_keys(records: np.ndarray) -> np.ndarray:
    return mix64(records["doc"].astype(np.uint64)) + records["variant"].astype(
        np.uint64
    )


def map_buckets(
    parcels: DataFrame, kind: np.dtype, work: Callable[[np.ndarray], dict], schema: str
) -> DataFrame:
    """Run a function that returns a dictionary of columns over the records of whole buckets."""

    def unpacked(batch: pa.RecordBatch) -> Iterator[dict]:
        yield work(flatten_binary_column(batch["records"])[0].view(kind).copy())

    return map_groups(parcels, "bucket", "size", RECORDS_PER_BATCH, unpacked, schema)


def _build_run_lists(runs: np.ndarray) -> dict:
    runs = runs.take(np.lexsort([runs["start"], runs["variant"], runs["doc"]]))
    new_document = is_run_start(runs["doc"]) | is_run_start(runs["variant"])
    after_gap = is_run_start(runs["start"] - lengths_to_bounds(runs["windows"])[:-1])
    new_section = is_run_start(runs["start"] >> SECTION_BITS)
    heads = np.flatnonzero(
        new_document | after_gap | new_section | is_run_start(runs["key"])
    )
    fields = {
        "start": runs["start"][heads],
        "windows": np.add.reduceat(runs["windows"], heads, dtype=np.int32),
        "key": runs["key"][heads].view(np.int64),
    }
    firsts = np.flatnonzero(new_document[heads])
    offsets = np.append(firsts, len(heads)).astype(np.int32)
    lists = pa.ListArray.from_arrays(offsets, pa.record_batch(fields).to_struct_array())
    return {name: runs[name][heads[firsts]] for name in DOC_KEY} | {"runs": lists}


def group_runs_by_document(parcels: DataFrame, name: str) -> DataFrame:
    """From runs that are addressed to their documents, each `KEY` with a sorted list of its runs.

    Neighbouring runs with the same key are joined.
    """
    return map_buckets(
        parcels, RUN_DTYPE, _build_run_lists, _RUN_LIST_SCHEMA
    ).withColumnRenamed("runs", name)
