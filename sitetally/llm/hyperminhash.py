"""HyperMinHash sketches of word shingles (Yu and Weber, "MinHash in LogLog space", 2020).

Each shingle is hashed into one of 256 buckets. A bucket stores its minimum hash as a 16-bit
register: the leading-zero count followed by a 10-bit mantissa. An empty bucket's register is 0.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa

from sitetally.llm.arrays import (
    lengths_to_bounds,
    flatten_binary_column,
    hash_ngrams,
    mix64,
    non_whitespace_mask,
    is_run_start,
    bounds_to_segment_ids,
    find_true_runs,
    hash_words,
)

_BUCKET_BITS = 8
_MANTISSA_BITS = 10
_VALUE_BITS = 52
NUM_BUCKETS = 2**_BUCKET_BITS


def build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text.

    A non-blank text with fewer than `width` words forms a single shingle.
    """
    data, bounds = flatten_binary_column(texts)
    data = np.frombuffer(data.tobytes().lower(), np.uint8)
    starts, ends, word_bounds = find_true_runs(non_whitespace_mask(data), bounds)
    word_hashes = hash_words(data, starts, ends)
    shingles = hash_ngrams(word_hashes, range(width))
    shingle_sets = []
    for start, end in pairwise(word_bounds.tolist()):
        if end - start >= width:
            doc_shingles = np.sort(shingles[start : end - width + 1])
        else:
            doc_shingles = hash_ngrams(
                word_hashes[start:end], range(max(end - start, 1))
            )
        shingle_sets.append(doc_shingles[is_run_start(doc_shingles)])
    return shingle_sets


def build_sketches(shingle_sets: list[np.ndarray]) -> np.ndarray:
    """Build one row of registers per sorted shingle set.

    The element-wise maximum of two rows is the sketch of their union.
    """
    hashes = np.concatenate(shingle_sets)
    buckets = (hashes >> np.uint64(64 - _BUCKET_BITS)).astype(np.int64)
    register_ids = (
        bounds_to_segment_ids(
            lengths_to_bounds([len(shingles) for shingles in shingle_sets])
        )
        * NUM_BUCKETS
        + buckets
    )
    is_bucket_min = is_run_start(register_ids)
    values = (
        hashes[is_bucket_min] << np.uint64(_BUCKET_BITS) >> np.uint64(64 - _VALUE_BITS)
    )
    fractions, exponents = np.frexp(np.maximum(values, 1).astype(np.float64))
    mantissas = ((2 * fractions - 1) * 2**_MANTISSA_BITS).astype(np.int64)
    ranks = _VALUE_BITS - exponents + 1
    registers = np.zeros(len(shingle_sets) * NUM_BUCKETS, np.uint16)
    registers[register_ids[is_bucket_min]] = ranks << _MANTISSA_BITS | (
        2**_MANTISSA_BITS - 1 - mantissas
    )
    return registers.reshape(-1, NUM_BUCKETS)


def decode_registers(column: pa.Array) -> np.ndarray:
    """Decode a binary column into one row of registers per sketch."""
    return flatten_binary_column(column)[0].view(np.uint16).reshape(-1, NUM_BUCKETS)


def estimate_jaccard(
    left: np.ndarray, right: np.ndarray, left_sizes: np.ndarray, right_sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the Jaccard estimate and occupied bucket count for each pair of non-empty sketches.

    Different minima can be truncated to the same register, so the collisions expected between
    disjoint sets of these sizes are subtracted. A register near x spans x / 2**10 / (2 ln 2) on
    average.
    """
    left_load = left_sizes / NUM_BUCKETS
    right_load = right_sizes / NUM_BUCKETS
    load = left_load + right_load
    collision_factor = (
        left_load * right_load / load**2 * (1 - np.exp(-load) * (1 + load))
    )
    expected_collisions = (
        NUM_BUCKETS * collision_factor / 2**_MANTISSA_BITS / (2 * np.log(2))
    )
    num_matches = np.count_nonzero((left == right) & (left > 0), axis=-1)
    num_occupied = np.count_nonzero(left | right, axis=-1)
    return (num_matches - expected_collisions) / num_occupied, num_occupied


def choose_band_width(similarity: float, miss_rate: float) -> int:
    """Return the largest LSH band width, in registers, that meets a false negative target.

    The chance of missing a pair at `similarity` must not exceed `miss_rate`. Falls back to 1.
    """
    widths = range(1, NUM_BUCKETS + 1)
    valid_widths = [
        width
        for width in widths
        if (1 - similarity**width) ** (NUM_BUCKETS // width) <= miss_rate
    ]
    return max(valid_widths, default=1)


def hash_bands(registers: np.ndarray, width: int) -> np.ndarray:
    """Return one row of LSH band hashes per sketch. Sketches must be non-empty.

    Each empty bucket is filled from the first non-empty bucket in its own probe order, so short
    texts match in a band as often as long ones (Shrivastava, "Optimal densification", 2017).
    """
    probe_order = np.argsort(
        mix64(np.arange(NUM_BUCKETS**2, dtype=np.uint64)).reshape(NUM_BUCKETS, -1),
        axis=0,
    )
    densified = registers.astype(np.uint64) * np.uint64(NUM_BUCKETS) + np.arange(
        NUM_BUCKETS, dtype=np.uint64
    )
    rows, buckets = np.nonzero(registers == 0)
    for probes in probe_order:
        sources = probes[buckets]
        is_occupied = registers[rows, sources] > 0
        densified[rows[is_occupied], buckets[is_occupied]] = densified[
            rows[is_occupied], sources[is_occupied]
        ]
        rows = rows[~is_occupied]
        buckets = buckets[~is_occupied]

    num_bands = NUM_BUCKETS // width
    band_hashes = np.tile(
        np.arange(1, num_bands + 1, dtype=np.uint64), (len(registers), 1)
    )
    for position in range(width):
        band_hashes = (
            mix64(band_hashes)
            ^ densified[:, position * num_bands : (position + 1) * num_bands]
        )
    return band_hashes.view(np.int64)
