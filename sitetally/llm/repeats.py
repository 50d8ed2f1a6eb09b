"""Exact duplicate detection for the candidate windows of a corpus, using bounded-size shards.

Candidate runs found by `minimisers` are extracted as text pieces. Identical pieces are
deduplicated, so all copies are shuffled as a single row. Windows with the same `route` (the
grouping key) are then compared to determine which ones to retain.

The windows to remove are the candidates minus the retained windows. Each retained window has a
single position, so reporting those avoids joining the results back to every copy.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitetally.llm.arrays import (
    lengths_to_bounds,
    flatten_binary_column,
    is_run_start,
    bounds_to_segment_ids,
    concat_ranges,
    find_true_runs,
)
from sitetally.llm.corpus import DOC_KEY, map_batches, map_groups, whole_groups
from sitetally.llm.parcels import (
    SHUFFLE_BLOCK_SCHEMA,
    POSITION_FIELDS,
    RUN_DTYPE,
    document_partition_keys,
    map_buckets,
    create_records,
    group_runs_by_document,
    to_shuffle_blocks,
)
from sitetally.operators.joins import skew_aware_join
from sitetally.sources.scratch import IntermediateTables

PIECE_SCHEMA = "doc long, variant int, start int, windows int, route long, text binary"

_WINDOW_DTYPE = np.dtype(
    [("digest", np.uint64, 2), *POSITION_FIELDS, ("copies", np.int64)]
)
_SHARD_SYMBOLS = 2**15
_BATCH_SYMBOLS = 2**21
_ROUTE_SYMBOLS = 2**20
_ROW_SHIFT = 32


@dataclass(frozen=True)
class WindowComparison:
    """Settings and callbacks that a deduplication operator uses to compare windows.

    Attributes:
        width: Number of symbols per window.
        keeps_first: If true, retain the first occurrence of each window. Otherwise, retain only
            windows that occur exactly once.
        in_shard: Takes a shard's pieces in corpus order, the occurrence count of the window starting
            at each symbol (0 if none starts there) and the width. Returns the retained positions.
        symbol_limits: Takes the bytes and bounds of the pieces, and returns the start and end
            offsets of each symbol.
    """

    width: int
    keeps_first: bool
    in_shard: Callable[[pa.Array, np.ndarray, int], np.ndarray]
    symbol_limits: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


def flatten_runs(run_lists: pa.Array) -> tuple[np.ndarray, ...]:
    """Flatten a list column of runs into an array of row indices followed by one array per field."""
    rows = np.repeat(
        np.arange(len(run_lists)), run_lists.value_lengths().fill_null(0).to_numpy()
    )
    return rows, *(
        field.to_numpy().astype(np.int64) for field in run_lists.flatten().flatten()
    )


def _find_retained_runs(
    comparison: WindowComparison, shard: pa.RecordBatch
) -> np.ndarray:
    shard = shard.sort_by([(name, "ascending") for name in (*DOC_KEY, "start")])
    window_counts = shard["windows"].to_numpy()
    bounds = lengths_to_bounds(window_counts + (comparison.width - 1))
    copies = np.zeros(bounds[-1], np.int64)
    copies[concat_ranges(bounds[:-1], window_counts)] = np.repeat(
        shard["copies"].to_numpy(), window_counts
    )

    is_retained = np.zeros(bounds[-1], bool)
    is_retained[comparison.in_shard(shard["text"], copies, comparison.width)] = True
    starts, ends, _ = find_true_runs(is_retained, bounds)
    rows = np.searchsorted(bounds, starts, "right") - 1
    doc_offsets = shard["start"].to_numpy()[rows] + starts - bounds[rows]
    return create_records(
        RUN_DTYPE, shard, rows, start=doc_offsets, windows=ends - starts
    )


def _deduplicate_shards(
    comparison: WindowComparison, buckets: int, pieces: pa.RecordBatch
) -> Iterator[dict]:
    shards = whole_groups("route", "size", _SHARD_SYMBOLS, iter([pieces]))
    runs = np.concatenate([_find_retained_runs(comparison, shard) for shard in shards])
    yield to_shuffle_blocks(runs, document_partition_keys(runs), buckets)


def _merge_by_digest(windows: np.ndarray) -> np.ndarray:
    """Return one record per digest, with its earliest position and total occurrence count."""
    sort_keys = [
        windows["start"],
        windows["variant"],
        windows["doc"],
        *windows["digest"].T,
    ]
    windows = windows.take(np.lexsort(sort_keys))
    group_starts = np.flatnonzero(
        is_run_start(windows["digest"][:, 0]) | is_run_start(windows["digest"][:, 1])
    )
    earliest = windows.take(group_starts)
    earliest["copies"] = np.add.reduceat(windows["copies"], group_starts)
    return earliest


def _partition_by_digest(
    comparison: WindowComparison, buckets: int, pieces: pa.RecordBatch
) -> Iterator[dict]:
    data, bounds = flatten_binary_column(pieces["text"])
    starts, ends = comparison.symbol_limits(data, bounds)
    window_counts = pieces["windows"].to_numpy()
    last_offset = comparison.width - 1
    window_starts = concat_ranges(
        lengths_to_bounds(window_counts + last_offset)[:-1], window_counts
    )
    text = data.tobytes()
    byte_ranges = zip(
        starts[window_starts].tolist(), ends[window_starts + last_offset].tolist()
    )
    digests = b"".join(
        xxhash.xxh3_128_digest(text[start:end]) for start, end in byte_ranges
    )
    rows = bounds_to_segment_ids(lengths_to_bounds(window_counts))
    windows = create_records(
        _WINDOW_DTYPE,
        pieces,
        rows,
        digest=np.frombuffer(digests, np.uint64).reshape(-1, 2),
        start=concat_ranges(pieces["start"].to_numpy(), window_counts),
        copies=pieces["copies"].to_numpy()[rows],
    )
    distinct_windows = _merge_by_digest(windows)
    yield to_shuffle_blocks(distinct_windows, distinct_windows["digest"][:, 0], buckets)


def _deduplicate_by_digest(
    comparison: WindowComparison, buckets: int, windows: np.ndarray
) -> dict:
    distinct_windows = _merge_by_digest(windows)
    retained = (
        distinct_windows
        if comparison.keeps_first
        else distinct_windows[distinct_windows["copies"] == 1]
    )
    runs = np.zeros(len(retained), RUN_DTYPE)
    runs[[*DOC_KEY, "start"]], runs["windows"] = retained[[*DOC_KEY, "start"]], 1
    return to_shuffle_blocks(runs, document_partition_keys(runs), buckets)


def find_retained_windows(
    pieces: DataFrame,
    comparison: WindowComparison,
    max_route_pieces: int,
    buckets: int,
    intermediates: IntermediateTables,
) -> DataFrame:
    """Return each document's runs of candidate windows to retain, in the `cleared` column.

    A phrase that occurs in many different contexts makes its route a hot key that would overflow a
    shard. Windows of hot routes are instead partitioned across all buckets and compared by 128-bit
    digest.
    """
    pieces = intermediates.store(
        pieces.groupBy("route", "text", "windows")
        .agg(
            F.min(F.struct(*DOC_KEY, "start")).alias("first"),
            F.count("*").alias("copies"),
        )
        .select("first.*", "route", "text", "windows", "copies")
        .withColumn("size", F.col("windows") + (comparison.width - 1))
    )
    is_hot_route = (F.count("*") > max_route_pieces) | (F.sum("size") > _ROUTE_SYMBOLS)
    routes = pieces.groupBy("route").agg(is_hot_route.alias("crowded"))
    hot_routes = intermediates.store(routes.filter("crowded").select("route"))

    regular_pieces = skew_aware_join(
        pieces, hot_routes, ["route"], "left_anti", spread_by=["doc"]
    )
    deduplicate_shards = partial(_deduplicate_shards, comparison, buckets)
    retained_by_shard = map_groups(
        regular_pieces,
        "route",
        "size",
        _BATCH_SYMBOLS,
        deduplicate_shards,
        SHUFFLE_BLOCK_SCHEMA,
    )

    hot_pieces = skew_aware_join(
        pieces, hot_routes, ["route"], "left_semi", spread_by=["doc"]
    )
    windows = map_batches(
        hot_pieces,
        partial(_partition_by_digest, comparison, buckets),
        SHUFFLE_BLOCK_SCHEMA,
    )
    retained_by_digest = map_buckets(
        windows,
        _WINDOW_DTYPE,
        partial(_deduplicate_by_digest, comparison, buckets),
        SHUFFLE_BLOCK_SCHEMA,
    )
    return group_runs_by_document(
        retained_by_shard.union(retained_by_digest), "cleared"
    )


def find_removed_spans(
    batch: pa.RecordBatch, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, start and end of each maximal span to remove, in sorted order.

    The spans cover the candidate windows (`suspects`) minus the retained windows (`cleared`).
    """

    def get_sorted_endpoints(column: str) -> tuple[np.ndarray, np.ndarray]:
        rows, starts, window_counts, *_ = flatten_runs(batch[column])
        starts += rows << _ROW_SHIFT
        return np.sort(starts), np.sort(starts + window_counts)

    def is_covered(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return np.searchsorted(starts, endpoints, "right") > np.searchsorted(
            ends, endpoints, "right"
        )

    candidates = get_sorted_endpoints("suspects")
    retained = get_sorted_endpoints("cleared")
    endpoints = np.sort(np.concatenate([*candidates, *retained]))
    endpoints = endpoints[is_run_start(endpoints)]
    duplicate_indices = np.flatnonzero(is_covered(*candidates) & ~is_covered(*retained))
    starts, ends = (
        endpoints[duplicate_indices],
        endpoints[duplicate_indices + 1] + width - 1,
    )

    is_span_boundary = np.ones(len(starts) + 1, bool)
    is_span_boundary[1:-1] = starts[1:] > ends[:-1]
    starts, ends = starts[is_span_boundary[:-1]], ends[is_span_boundary[1:]]
    rows = starts >> _ROW_SHIFT
    return rows, starts - (rows << _ROW_SHIFT), ends - (rows << _ROW_SHIFT)


def to_span_lists(
    rows: np.ndarray, starts: np.ndarray, ends: np.ndarray, num_rows: int
) -> pa.Array:
    """Build a column of `num_rows` lists of (`start`, `end`) structs from spans sorted by row."""
    spans = pa.StructArray.from_arrays(
        [pa.array(starts), pa.array(ends)], ["start", "end"]
    )
    offsets = np.searchsorted(rows, np.arange(num_rows + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, spans)
