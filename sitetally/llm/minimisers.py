"""Finds candidate duplicate windows in a corpus without shuffling any text.

A window is a fixed number of symbols (bytes or words). Its minimiser is its n-gram with the
smallest hash. Identical windows have the same minimiser, so only windows with a repeated minimiser
are candidates. Consecutive windows usually share a minimiser and are shuffled as a single run.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from sitetally.llm.arrays import hash_ngrams, mix64, is_run_start
from sitetally.llm.corpus import DOC_KEY, Batches, text_slices
from sitetally.llm.parcels import (
    SHUFFLE_BLOCK_SCHEMA,
    RECORDS_PER_BATCH,
    RUN_DTYPE,
    SECTION_BITS,
    choose_bucket_count,
    document_partition_keys,
    map_buckets,
    create_records,
    group_runs_by_document,
    to_shuffle_blocks,
)

MAX_WIDTH = 2**16

_BLOCK_SIZE = 2**16
_POSITION_MASK = np.uint64(2**20 - 1)


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def compute_minimiser_runs(
    batch: pa.RecordBatch,
    values: np.ndarray,
    bounds: np.ndarray,
    width: int,
    ngram_size: int,
    offsets: Sequence[int],
) -> Iterator[np.ndarray]:
    """Yield a batch's runs of consecutive windows that share a minimiser.

    The n-gram at a position consists of the values at `offsets` from it. A run's `key` is its
    minimiser. Periodic text produces adjacent runs with the same minimiser; these are merged, and
    `hits` records how many there were.
    """
    breakpoints = np.concatenate([bounds, bounds - width + 1])
    for block_start in range(0, bounds[-1] - width + 1, _BLOCK_SIZE):
        num_windows = min(_BLOCK_SIZE, bounds[-1] - width + 1 - block_start)
        num_ngrams = num_windows + width - ngram_size
        hashes = hash_ngrams(
            values[block_start : block_start + num_ngrams + offsets[-1]], offsets
        )
        packed_hashes = hashes & ~_POSITION_MASK | np.arange(
            num_ngrams, dtype=np.uint64
        )
        window_minima = _sliding_min(packed_hashes, width - ngram_size + 1)

        is_start = is_run_start(window_minima)
        is_start[
            breakpoints[
                (breakpoints >= block_start) & (breakpoints < block_start + num_windows)
            ]
            - block_start
        ] = True
        starts = np.flatnonzero(is_start)
        lengths = np.diff(starts, append=num_windows)
        rows = np.searchsorted(bounds, starts + block_start, "right") - 1
        in_bounds = starts + block_start + width <= bounds[rows + 1]
        starts = starts[in_bounds]
        lengths = lengths[in_bounds]
        rows = rows[in_bounds]
        minimisers = hashes[window_minima[starts] & _POSITION_MASK]
        starts += block_start - bounds[rows]

        is_group_start = (
            is_run_start(minimisers)
            | is_run_start(rows)
            | is_run_start(starts >> SECTION_BITS)
        )
        group_starts = np.flatnonzero(is_group_start)
        yield create_records(
            RUN_DTYPE,
            batch,
            rows[group_starts],
            key=minimisers[group_starts],
            start=starts[group_starts],
            windows=np.add.reduceat(lengths, group_starts),
            hits=np.diff(group_starts, append=len(starts)),
        )


def _make_key_aggregator(
    runs: np.ndarray,
) -> Callable[[np.ufunc, np.ndarray], np.ndarray]:
    """Return a function that aggregates values by `key` and maps the result back to each run."""
    order = np.argsort(runs["key"])
    is_group_start = is_run_start(runs["key"][order])
    group_ids = np.empty(len(runs), np.int64)
    group_ids[order] = np.cumsum(is_group_start) - 1
    return lambda ufunc, values: ufunc.reduceat(
        values[order], np.flatnonzero(is_group_start)
    )[group_ids]


def _partition_by_minimiser(
    runs_of: Callable, few: int, buckets: int, batches: Batches
) -> Batches:
    """Partition runs by minimiser, salting hot keys to limit skew.

    A minimiser is hot if it has more than `few` hits within one batch. One of its runs stays
    unsalted to mark it as frequent in its bucket; the rest need no global count and are spread
    across buckets. Each bucket therefore receives only a few runs per minimiser from each batch.
    """

    def build_shuffle_batch(runs: np.ndarray) -> pa.RecordBatch:
        aggregate_by_key = _make_key_aggregator(runs)
        indices = np.arange(len(runs))
        is_hot_key = aggregate_by_key(np.add, runs["hits"]) > few
        runs["hits"][is_hot_key] = few + 1
        needs_salt = is_hot_key & (aggregate_by_key(np.minimum, indices) < indices)
        partition_keys = runs["key"] + np.where(needs_salt, indices, 0).astype(
            np.uint64
        )
        return pa.record_batch(to_shuffle_blocks(runs, partition_keys, buckets))

    buffer, num_buffered = [], 0
    for batch in text_slices(batches):
        for runs in runs_of(batch):
            buffer.append(runs)
            num_buffered += len(runs)
            if num_buffered >= RECORDS_PER_BATCH:
                yield build_shuffle_batch(np.concatenate(buffer))
                buffer, num_buffered = [], 0
    if num_buffered:
        yield build_shuffle_batch(np.concatenate(buffer))


def _emit_candidate_runs(few: int, buckets: int, runs: np.ndarray) -> dict:
    """Partition runs with repeated minimisers by document, setting `key` to their routing key."""
    aggregate_by_key = _make_key_aggregator(runs)
    total_hits = aggregate_by_key(np.add, runs["hits"].astype(np.int64))
    section_keys = mix64(document_partition_keys(runs)) + (
        runs["start"] >> SECTION_BITS
    ).astype(np.uint64)
    runs["key"] = np.where(
        total_hits <= few, aggregate_by_key(np.minimum, section_keys), runs["key"]
    )
    candidates = runs.take(np.flatnonzero(total_hits > 1))
    return to_shuffle_blocks(candidates, document_partition_keys(candidates), buckets)


def find_candidate_runs(
    texts: DataFrame,
    runs_of: Callable[[pa.RecordBatch], Iterator[np.ndarray]],
    few: int = 1,
) -> DataFrame:
    """Return each document's runs with a repeated minimiser in a `suspects` column.

    Each run has a `start`, a `windows` count and a routing `key` shared by identical windows.
    Documents without candidate runs are omitted.

    Args:
        runs_of: Function that yields the runs for a batch of texts (see `compute_minimiser_runs`).
        few: Frequency threshold for routing. A minimiser that occurs more often is its own routing
            key. Otherwise, the key identifies one of the text sections containing it. All
            minimisers of a passage pick the same section, so the passage is shuffled in one piece
            rather than as many overlapping fragments.
    """
    buckets = choose_bucket_count(texts)
    # A run's bucket depends on its batch, so task retries must see rows in the same order.
    sorted_df = texts.sortWithinPartitions(DOC_KEY)
    runs_df = sorted_df.mapInArrow(
        partial(_partition_by_minimiser, runs_of, few, buckets), SHUFFLE_BLOCK_SCHEMA
    )
    candidates_df = map_buckets(
        runs_df,
        RUN_DTYPE,
        partial(_emit_candidate_runs, few, buckets),
        SHUFFLE_BLOCK_SCHEMA,
    )
    return group_runs_by_document(candidates_df, "suspects")
