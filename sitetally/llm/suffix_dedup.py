"""Deduplicate long byte substrings using suffix arrays, keeping the first occurrence.

A suffix array and its Burrows-Wheeler transform (BWT) are built for each shard of candidate text.
The longest common prefix (LCP) array is computed by breadth-first backward extension of intervals
(Beller, Gog, Ohlebusch and Schnattinger, "Computing the longest common prefix array based on the
Burrows-Wheeler transform", 2013). LCP values are found in increasing order, so the search can stop
at the minimum match length: suffixes that still match at that depth are duplicates.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from sitetally.llm.arrays import (
    to_binary_column,
    lengths_to_bounds,
    take_columns,
    sliding_uint64,
    flatten_binary_column,
    is_run_start,
    concat_ranges,
    sort_windows,
)
from sitetally.llm.corpus import DOC_KEY, to_keyed_texts, map_batches, stored_steps
from sitetally.llm.minimisers import (
    MAX_WIDTH,
    find_candidate_runs,
    compute_minimiser_runs,
)
from sitetally.llm.parcels import choose_bucket_count
from sitetally.llm.repeats import (
    PIECE_SCHEMA,
    WindowComparison,
    find_retained_windows,
    flatten_runs,
    find_removed_spans,
    to_span_lists,
)
from sitetally.sources.scratch import materialize

_RESULT_SCHEMA = (
    "doc_id long, n_bytes long, n_removed long, "
    "spans array<struct<start: long, end: long>>, kept binary"
)
_FREQUENT_MINIMISER_THRESHOLD = 8


def compute_bounded_lcp(bwt: np.ndarray, max_lcp: int) -> np.ndarray:
    """Compute the LCP length of each suffix and its predecessor in sort order from a BWT.

    Lengths are capped at `max_lcp`, and the suffixes only need to be sorted to that depth.
    """
    num_suffixes = len(bwt)
    symbol_order = np.argsort(bwt, kind="stable")
    lf_mapping = np.empty(num_suffixes, np.int64)
    lf_mapping[symbol_order] = np.arange(num_suffixes)
    is_new_symbol = is_run_start(bwt[symbol_order])
    prev_occurrence = np.where(is_new_symbol, -1, np.roll(symbol_order, 1))[lf_mapping]
    next_occurrence = np.where(
        np.roll(is_new_symbol, -1), num_suffixes, np.roll(symbol_order, -1)
    )[lf_mapping]

    lcp = np.full(num_suffixes + 1, max_lcp)
    lcp[[0, num_suffixes]] = 0
    starts = np.array([0])
    ends = np.array([num_suffixes])
    for length in range(max_lcp):
        # LF-mapping each symbol's first and last row in an interval gives the bounds of the
        # interval extended by that symbol. Intervals for the same prefix length are disjoint,
        # so sorting starts and ends separately pairs them correctly.
        widths = ends - starts
        rows = concat_ranges(starts, widths)
        starts = np.sort(
            lf_mapping[rows[prev_occurrence[rows] < np.repeat(starts, widths)]]
        )
        ends = (
            np.sort(lf_mapping[rows[next_occurrence[rows] >= np.repeat(ends, widths)]])
            + 1
        )
        is_unvisited = lcp[ends] == max_lcp
        starts = starts[is_unvisited]
        ends = ends[is_unvisited]
        lcp[ends] = length
        if not len(ends):
            break
    return lcp[:num_suffixes]


def _find_first_occurrences(
    pieces: pa.Array, copies: np.ndarray, width: int
) -> np.ndarray:
    """Return the earliest position of each distinct window in a shard."""
    data, _ = flatten_binary_column(pieces)
    symbols = np.append(data.astype(np.uint16) + 2, np.uint16(1))
    suffix_array, _ = sort_windows(symbols, width)
    group_ids = np.cumsum(compute_bounded_lcp(symbols[suffix_array - 1], width) < width)
    is_full_window = np.append(copies > 0, False)[suffix_array]
    return np.minimum.reduceat(
        suffix_array[is_full_window],
        np.flatnonzero(is_run_start(group_ids[is_full_window])),
    )


def _byte_offsets(
    data: np.ndarray, _bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.arange(len(data)), np.arange(1, len(data) + 1)


def _emit_runs(width: int, batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    data, bounds = flatten_binary_column(batch["text"])
    if width < 8:
        return compute_minimiser_runs(batch, data, bounds, width, width, range(width))
    ngram_size = 8 * max(width // 16, 1)
    return compute_minimiser_runs(
        batch, sliding_uint64(data), bounds, width, ngram_size, range(0, ngram_size, 8)
    )


def _emit_pieces(width: int, batch: pa.RecordBatch) -> Iterator[dict]:
    data, bounds = flatten_binary_column(batch["text"])
    rows, starts, window_counts, routes = flatten_runs(batch["suspects"])
    text = data.tobytes()
    offsets = bounds[rows] + starts
    byte_ranges = zip(offsets.tolist(), (offsets + window_counts + width - 1).tolist())
    yield take_columns(batch, DOC_KEY, rows) | {
        "start": starts,
        "windows": window_counts,
        "route": routes,
        "text": [text[start:end] for start, end in byte_ranges],
    }


def _remove_duplicate_spans(width: int, batch: pa.RecordBatch) -> Iterator[dict]:
    data, bounds = flatten_binary_column(batch["text"])
    rows, starts, ends = find_removed_spans(batch, width)
    split_offsets = np.column_stack(
        [bounds[rows] + starts, bounds[rows] + ends]
    ).ravel()
    retained_bytes = np.concatenate(np.split(data, split_offsets)[::2])
    byte_counts = np.diff(bounds)
    removed_counts = np.bincount(rows, ends - starts, batch.num_rows).astype(np.int64)
    yield {
        "doc_id": batch["doc_id"],
        "n_bytes": byte_counts,
        "n_removed": removed_counts,
        "spans": to_span_lists(rows, starts, ends, batch.num_rows),
        "kept": to_binary_column(
            retained_bytes, lengths_to_bounds(byte_counts - removed_counts)
        ),
    }


def remove_repeated_bytes(
    docs: DataFrame,
    min_length: int = 100,
    max_route_pieces: int = 256,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove every substring of `min_length` UTF-8 bytes that also occurs earlier in the corpus.

    Occurrences are ordered by document ID, then by offset. Substrings may overlap but never cross
    document boundaries. Duplicates are detected on the original input, before any removal.

    Returns one row per input row: `doc_id`, `n_bytes`, `n_removed`, the maximal removed `spans`
    (zero-based and end-exclusive) and the `kept` bytes, which may begin or end mid-character.

    Null text is treated as empty, and texts are never truncated. Null IDs sort last. Rows that
    share an ID are ordered by a hash of their text, and identical rows count as one occurrence and
    get the same result. Other columns are ignored, and empty input produces empty output.

    Args:
        max_route_pieces: Skew threshold. A route with more distinct pieces than this has its
            windows distributed across all tasks. Does not affect the result.
    """
    if not 1 <= min_length <= MAX_WIDTH:
        raise ValueError(f"min_length must be from 1 to {MAX_WIDTH}")
    texts = to_keyed_texts(docs, id_col, text_col)
    comparison = WindowComparison(
        min_length, True, _find_first_occurrences, _byte_offsets
    )
    with stored_steps(docs.sparkSession) as intermediates:
        candidates = intermediates.store(
            find_candidate_runs(
                texts, partial(_emit_runs, min_length), _FREQUENT_MINIMISER_THRESHOLD
            )
        )
        pieces = map_batches(
            texts.join(candidates, DOC_KEY),
            partial(_emit_pieces, min_length),
            PIECE_SCHEMA,
        )
        retained = find_retained_windows(
            pieces,
            comparison,
            max_route_pieces,
            choose_bucket_count(texts),
            intermediates,
        )
        runs_by_doc = materialize(candidates.join(retained, DOC_KEY, "left"))
    return map_batches(
        texts.join(runs_by_doc, DOC_KEY, "left"),
        partial(_remove_duplicate_spans, min_length),
        _RESULT_SCHEMA,
    )
