"""Remove every passage that occurs more than once by counting sliding windows of words.

As in the k-mer counter of Deorowicz et al. ("KMC 2", 2015), consecutive windows that share a
minimiser are packed into one string, a super-k-mer, and shuffled to that minimiser's bucket. Each
bucket sorts its windows by their words and counts them. Windows whose minimiser occurs nowhere
else skip the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitetally.llm.arrays import (
    to_binary_column,
    lengths_to_bounds,
    take_columns,
    flatten_binary_column,
    non_whitespace_mask,
    concat_ranges,
    sort_windows,
    find_true_runs,
    hash_words,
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
    "doc_id long, n_words long, n_removed long, "
    "spans array<struct<start: long, end: long>>, kept binary"
)
_MINIMISER_WORDS = 7


def _words(batch: pa.RecordBatch) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of the batch's words and each document's bounds in that array."""
    data, bounds = flatten_binary_column(batch["text"])
    word_mask = non_whitespace_mask(data)
    starts, ends, word_bounds = find_true_runs(word_mask, bounds)
    return (
        to_binary_column(data[word_mask], lengths_to_bounds(ends - starts)),
        word_bounds,
    )


def _join_words(words: pa.Array, word_counts: np.ndarray) -> pa.Array:
    """Join consecutive words with single spaces, using `word_counts[i]` words for string `i`."""
    word_lists = pa.ListArray.from_arrays(
        lengths_to_bounds(word_counts).astype(np.int32), words
    )
    return pc.binary_join(word_lists, pa.scalar(b" "))


def _word_offsets(
    data: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return find_true_runs(non_whitespace_mask(data), bounds)[:2]


def _emit_runs(width: int, batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    data, bounds = flatten_binary_column(batch["text"])
    starts, ends, word_bounds = find_true_runs(non_whitespace_mask(data), bounds)
    ngram_size = min(_MINIMISER_WORDS, width)
    hashes = hash_words(data, starts, ends)
    return compute_minimiser_runs(
        batch, hashes, word_bounds, width, ngram_size, range(ngram_size)
    )


def _emit_super_kmers(width: int, batch: pa.RecordBatch) -> Iterator[dict]:
    words, bounds = _words(batch)
    rows, starts, window_counts, routes = flatten_runs(batch["suspects"])
    word_counts = window_counts + width - 1
    yield take_columns(batch, DOC_KEY, rows) | {
        "start": starts,
        "windows": window_counts,
        "route": routes,
        "text": _join_words(
            words.take(concat_ranges(bounds[rows] + starts, word_counts)), word_counts
        ),
    }


def _find_unique_windows(
    pieces: pa.Array, copies: np.ndarray, width: int
) -> np.ndarray:
    """Return the positions of windows that occur exactly once in a bucket."""
    word_ids = (
        pc.split_pattern(pieces, " ").flatten().dictionary_encode().indices.to_numpy()
    )
    order, ranks = sort_windows(word_ids + 1, width)
    copies = copies[order]
    return order[(copies == 1) & (np.bincount(ranks, copies)[ranks] == 1)]


def _remove_duplicate_spans(width: int, batch: pa.RecordBatch) -> Iterator[dict]:
    words, bounds = _words(batch)
    rows, starts, ends = find_removed_spans(batch, width)
    is_retained = np.ones(len(words), bool)
    is_retained[concat_ranges(bounds[rows] + starts, ends - starts)] = False
    word_counts = np.diff(bounds)
    removed_counts = np.bincount(rows, ends - starts, batch.num_rows).astype(np.int64)
    yield {
        "doc_id": batch["doc_id"],
        "n_words": word_counts,
        "n_removed": removed_counts,
        "spans": to_span_lists(rows, starts, ends, batch.num_rows),
        "kept": _join_words(words.filter(is_retained), word_counts - removed_counts),
    }


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 35,
    max_bucket_pieces: int = 256,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove every sequence of `window` consecutive words that occurs more than once in the corpus.

    Words are split on ASCII whitespace and are not normalised. All occurrences of a passage are
    removed, including the first. Duplicates are detected on the original input, before any removal.

    Returns one row per input row: `doc_id`, `n_words`, `n_removed`, the maximal removed `spans`
    (word offsets, zero-based and end-exclusive) and the `kept` words, joined by single spaces.

    Null text has no words, and texts are never truncated. IDs only label the results, so they may
    be null or duplicated; a duplicate row counts as another occurrence of its text. Other columns
    are ignored, and empty input produces empty output.

    Args:
        max_bucket_pieces: Skew threshold. A minimiser with more distinct super-k-mers than this has
            its windows distributed across all tasks. Does not affect the result.
    """
    if not 1 <= window <= MAX_WIDTH:
        raise ValueError(f"window must be from 1 to {MAX_WIDTH}")
    texts = to_keyed_texts(docs, id_col, text_col)
    comparison = WindowComparison(window, False, _find_unique_windows, _word_offsets)
    with stored_steps(docs.sparkSession) as intermediates:
        candidates = intermediates.store(
            find_candidate_runs(texts, partial(_emit_runs, window))
        )
        pieces = map_batches(
            texts.join(candidates, DOC_KEY),
            partial(_emit_super_kmers, window),
            PIECE_SCHEMA,
        )
        retained = find_retained_windows(
            pieces,
            comparison,
            max_bucket_pieces,
            choose_bucket_count(texts),
            intermediates,
        )
        runs_by_doc = materialize(candidates.join(retained, DOC_KEY, "left"))
    result = map_batches(
        texts.join(runs_by_doc, DOC_KEY, "left"),
        partial(_remove_duplicate_spans, window),
        _RESULT_SCHEMA,
    )
    return result.withColumn("kept", F.col("kept").cast("string"))
