"""Vectorised helpers for tasks, which see a batch of texts as one flat array.

Throughout, `bounds` holds where each text starts in such an array, followed by where the last ends.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)
_SHORT_WORD_BYTES = 32
_NON_ASCII_RUN = re.compile(rb"([\x80-\xff][\x80-\xff]*)")


def flatten_binary_column(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a binary column without nulls, uncopied, and their bounds."""
    _, offsets, data = values.buffers()
    width = np.dtype(np.int64 if pa.types.is_large_binary(values.type) else np.int32)
    bounds = np.frombuffer(
        offsets, width, len(values) + 1, values.offset * width.itemsize
    )
    content = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]]
    return content, bounds.astype(np.int64) - bounds[0]


def to_binary_column(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The inverse of `flat_bytes`, for items of any width."""
    offsets = pa.py_buffer((bounds * data.itemsize).astype(np.int32))
    content = pa.py_buffer(np.ascontiguousarray(data))
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, offsets, content])


def lengths_to_bounds(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """The bounds of stretches of these lengths, laid end to end."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def bounds_to_segment_ids(bounds: np.ndarray) -> np.ndarray:
    """For each position, the number of the stretch that it lies in."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All positions of several ranges, one range after the other."""
    bounds = lengths_to_bounds(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it."""
    opens = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=opens[1:])
    return opens


def find_true_runs(
    flags: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the runs of set flags within each text, and the texts' bounds in runs."""
    joined = np.zeros(len(flags) + 1, bool)
    joined[1:-1] = flags[1:] & flags[:-1]
    joined[bounds] = False
    starts = np.flatnonzero(flags & ~joined[:-1])
    return (
        starts,
        np.flatnonzero(flags & ~joined[1:]) + 1,
        np.searchsorted(starts, bounds),
    )


def split_batch_by_bytes(
    batch: pa.RecordBatch, column: str, size: int
) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of whole rows that have about so many bytes in a binary column."""
    _, bounds = flatten_binary_column(batch[column])
    cuts = np.flatnonzero(is_run_start(bounds[:-1] // size))
    for start, end in pairwise([*cuts, batch.num_rows]):
        yield batch.slice(start, end - start)


def take_columns(batch: pa.RecordBatch, names: Sequence[str], rows: np.ndarray) -> dict:
    """The named columns of a batch at some rows, which may repeat."""
    return {name: batch[name].take(rows) for name in names}


def fold_texts(texts: Iterable[bytes], fold: Callable[[str], str]) -> Iterator[bytes]:
    """UTF-8 texts with ASCII in lower case, and each run of other characters put through `fold`."""
    fold_run = cache(lambda run: fold(run.decode(errors="replace")).encode())
    for text in texts:
        parts = [text.lower()] if text.isascii() else _NON_ASCII_RUN.split(text.lower())
        parts[1::2] = map(fold_run, parts[1::2])
        yield b"".join(parts)


def non_whitespace_mask(data: np.ndarray) -> np.ndarray:
    """Which bytes are neither a space nor one of the controls from tab to carriage return."""
    return (data != 0x20) & ((data < 0x09) | (data > 0x0D))


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """At each position, the next eight bytes as one integer."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values, one to one."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_MULTIPLIER_1
    values = (values ^ (values >> np.uint64(27))) * _MIX_MULTIPLIER_2
    return values ^ (values >> np.uint64(31))


def hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of all the bytes of each word."""
    lengths = ends - starts
    chunks = sliding_uint64(data)
    hashes = lengths.astype(np.uint64) * _GOLDEN_GAMMA
    unfinished = np.arange(len(starts))
    for offset in range(0, _SHORT_WORD_BYTES, 8):
        left = lengths[unfinished] - offset
        chunk = (
            chunks[starts[unfinished] + offset] & _LOW_BYTE_MASKS[np.minimum(left, 8)]
        )
        hashes[unfinished] = mix64(hashes[unfinished] ^ chunk)
        unfinished = unfinished[left > 8]
    for word in unfinished:
        hashes[word] = xxhash.xxh3_64_intdigest(data[starts[word] : ends[word]])
    return hashes


def hash_ngrams(values: np.ndarray, offsets: Sequence[int]) -> np.ndarray:
    """At each position where all the ascending offsets fit, a hash of the values at them."""
    count = max(len(values) - offsets[-1], 0)
    hashes = np.zeros(count, np.uint64)
    for offset in offsets:
        hashes *= _GOLDEN_GAMMA
        hashes += values[offset : offset + count]
    return mix64(hashes)


def sort_windows(symbols: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort positions by the `width` symbols that start at them, by prefix doubling.

    Takes fewer than 2**21 positive symbols. Returns the sorted positions and beside them ranks
    from 1, which are equal for equal windows. A window that the end cuts short sorts first.
    """
    count = len(symbols)
    place_bits = count.bit_length()
    places = np.arange(count, dtype=np.uint64)
    ranks, depth = symbols.astype(np.uint64), 1
    while True:
        rank_bits = int(ranks.max()).bit_length()
        digits = (64 - place_bits) // rank_bits
        if digits < 2:
            raise ValueError(f"Cannot sort {count} windows at once")
        reach = min(depth * digits, width)
        keys = np.zeros(count, np.uint64)
        for offset in [*range(0, reach - depth, depth), reach - depth]:
            keys <<= np.uint64(rank_bits)
            keys[: max(count - offset, 0)] |= ranks[offset:]
        keys = np.sort(keys << np.uint64(place_bits) | places)
        order = (keys & np.uint64(2**place_bits - 1)).astype(np.int64)
        sorted_ranks = np.cumsum(is_run_start(keys >> np.uint64(place_bits)))
        if reach == width:
            return order, sorted_ranks
        ranks[order], depth = sorted_ranks, reach
