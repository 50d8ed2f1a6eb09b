"""Detects benchmark contamination in training documents, tolerating token substitutions.

A spaced seed is a mask over a few tokens that ignores some of their positions (Ma, Tromp and Li,
"PatternHunter", 2002). The masks are chosen so that at least one avoids all substitutions in a
window, wherever they occur. Documents and benchmark items are joined on their seed hashes, and each
hit is verified against the surrounding tokens. Those token hashes are stored in the seed's row, so
no text is shuffled.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitetally.llm.arrays import (
    take_columns,
    flatten_binary_column,
    fold_texts,
    hash_ngrams,
    mix64,
    find_true_runs,
    hash_words,
)
from sitetally.llm.corpus import (
    DOC_KEY,
    to_keyed_texts,
    to_keyed_rows,
    map_batches,
    stored_steps,
)
from sitetally.llm.expressions import bind_once
from sitetally.sources.scratch import materialize

_SEED_SCHEMA = "doc_id long, doc long, variant int, tokens long, seed long, first long, context array<long>"
_SEED_BATCH_SIZE = 2**16
_MAX_CONTEXT = 63
_SEPARATORS = regex.compile(r"[^\p{L}\p{M}\p{N}]")
_UNSPACED_SCRIPTS = regex.compile(r"[\p{Han}\p{Hiragana}\p{Katakana}]\p{M}*")

_BLOOM_NUM_HASHES = 3
_MAX_BLOOM_WORDS = 2**21


@dataclass(frozen=True)
class SpacedSeeds:
    """Defines an overlap as a `window` of aligned tokens with at most `substitutions` mismatches.

    In `masks`, 1 marks a hashed position. Mask sets that could miss an overlap raise `ValueError`.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("11101111", "111110011", "11010010111")

    def __post_init__(self) -> None:
        if not all(mask[:1] == mask[-1:] == "1" for mask in self.masks):
            raise ValueError("A mask must begin and end with 1")
        if self.lead + self.window > _MAX_CONTEXT:
            raise ValueError(
                f"The windows around a seed must span at most {_MAX_CONTEXT} tokens"
            )
        placements = [
            {shift + offset for offset in offsets}
            for offsets in self.offsets()
            for shift in range(self.window - offsets[-1])
        ]
        for substituted in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(substituted) for placement in placements):
                raise ValueError(f"No mask fits around substitutions at {substituted}")

    def offsets(self) -> list[list[int]]:
        return [[i for i, bit in enumerate(mask) if bit == "1"] for mask in self.masks]

    @property
    def lead(self) -> int:
        """Maximum number of tokens that can precede a seed within a window."""
        return self.window - min(map(len, self.masks))


def _normalize_unicode(run: str) -> str:
    casefolded = unicodedata.normalize(
        "NFKD", unicodedata.normalize("NFKD", run).casefold()
    )
    return _UNSPACED_SCRIPTS.sub(r" \g<0> ", _SEPARATORS.sub(" ", casefolded))


def _hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of the batch's token hashes and each text's bounds in that array."""
    data, bounds = flatten_binary_column(
        pa.array(list(fold_texts(texts.to_pylist(), _normalize_unicode)), pa.binary())
    )
    is_letter = (data >= ord("a")) & (data <= ord("z")) | (data >= 0x80)
    is_digit = (data >= ord("0")) & (data <= ord("9"))
    starts, ends, token_bounds = find_true_runs(is_letter | is_digit, bounds)
    return hash_words(data, starts, ends), token_bounds


def _bloom_probe(hashes: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each hash's Bloom filter word index and bitmask. `words` must be a power of two."""
    word_indices = (hashes & np.uint64(words - 1)).view(np.int64)
    return word_indices, np.uint64(1) << (hashes >> np.uint64(58))


def _emit_bloom_bits(words: int, batch: pa.RecordBatch) -> Iterator[dict]:
    hashes = batch["seed"].to_numpy().view(np.uint64)
    for _ in range(_BLOOM_NUM_HASHES):
        word_indices, bits = _bloom_probe(hashes, words)
        yield {"place": word_indices, "bits": bits.view(np.int64)}
        hashes = mix64(hashes)


def _build_bloom_filter(seeds: DataFrame, num_seeds: int) -> np.ndarray:
    """Build a Bloom filter of at most 16 MB over the seed hashes.

    A saturated filter lets more false positives into the join but never drops a matching seed.
    """
    words = min(2 ** num_seeds.bit_length(), _MAX_BLOOM_WORDS)
    bits_df = map_batches(
        seeds, partial(_emit_bloom_bits, words), "place long, bits long", iter
    )
    merged = bits_df.groupBy("place").agg(F.bit_or("bits").alias("bits")).toArrow()
    bloom = np.zeros(words, np.uint64)
    bloom[merged["place"].to_numpy()] = merged["bits"].to_numpy().view(np.uint64)
    return bloom


def _find_bloom_hits(bloom: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    positions = np.arange(len(hashes))
    for _ in range(_BLOOM_NUM_HASHES):
        word_indices, bits = _bloom_probe(hashes, len(bloom))
        hits = np.flatnonzero(bloom[word_indices] & bits)
        positions = positions[hits]
        hashes = mix64(hashes[hits])
    return positions


def _emit_seeds(
    seeds: SpacedSeeds, bloom: Broadcast | None, batch: pa.RecordBatch
) -> Iterator[dict]:
    """Yield batches of seed hashes with their context, prefiltered by `bloom` if given.

    `context` holds the token hashes starting at `first`, with nulls for positions outside the text.
    """
    tokens, bounds = _hash_tokens(batch["text"])
    context_offsets = np.arange(-seeds.lead, seeds.window)
    for offsets in seeds.offsets():
        for chunk_start in range(0, len(tokens), _SEED_BATCH_SIZE):
            hashes = hash_ngrams(
                tokens[chunk_start : chunk_start + _SEED_BATCH_SIZE + offsets[-1]],
                offsets,
            )
            starts = chunk_start + (
                _find_bloom_hits(bloom.value, hashes)
                if bloom
                else np.arange(len(hashes))
            )
            rows = np.searchsorted(bounds, starts, "right") - 1
            is_complete = starts + offsets[-1] < bounds[rows + 1]
            starts = starts[is_complete]
            rows = rows[is_complete]

            positions = starts[:, None] + context_offsets
            out_of_bounds = (positions < bounds[rows, None]) | (
                positions >= bounds[rows + 1, None]
            )
            context = tokens.view(np.int64).take(positions.ravel(), mode="clip")
            yield take_columns(batch, ["doc_id", *DOC_KEY], rows) | {
                "tokens": bounds[rows + 1] - bounds[rows],
                "first": starts - bounds[rows] - seeds.lead,
                "seed": hashes[starts - chunk_start].view(np.int64),
                "context": pa.ListArray.from_arrays(
                    np.arange(len(starts) + 1, dtype=np.int32) * len(context_offsets),
                    pa.array(context, mask=out_of_bounds.ravel()),
                ),
            }


def _matched_token_mask(seeds: SpacedSeeds) -> Column:
    """Return a bitmask of a seed hit's context tokens that match within a qualifying window."""
    doc_context = F.col("context")
    item_context = F.col("item_context")
    min_matches = F.col("needed")
    positions = range(seeds.lead + seeds.window)
    match_bits = sum(
        F.when(doc_context[i] == item_context[i], F.lit(2**i).cast("long")).otherwise(0)
        for i in positions
    )

    def keep_overlap_bits(bits: Column) -> Column:
        windows = (
            bits.bitwiseAND((2**seeds.window - 1) << i) for i in range(seeds.lead + 1)
        )
        overlaps = (
            F.when(F.bit_count(window) >= min_matches, window).otherwise(0)
            for window in windows
        )
        return reduce(lambda acc, x: acc.bitwiseOR(x), overlaps)

    return bind_once(match_bits, keep_overlap_bits)


def _compute_overlaps(
    texts: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds
) -> DataFrame:
    spark = texts.sparkSession
    min_matches = F.least(F.col("tokens"), F.lit(seeds.window - seeds.substitutions))
    items_df = to_keyed_texts(benchmark, "item_id", "text")
    with stored_steps(spark) as steps:
        item_seeds_df, num_seeds = steps.store_and_measure(
            map_batches(items_df, partial(_emit_seeds, seeds, None), _SEED_SCHEMA)
            .groupBy(
                "seed",
                F.col("context").alias("item_context"),
                min_matches.alias("needed"),
            )
            .agg(F.min("doc_id").alias("item_id")),
            F.count("*"),
        )
        bloom = spark.sparkContext.broadcast(
            _build_bloom_filter(item_seeds_df.select("seed"), num_seeds)
        )
        hits_df = map_batches(
            texts, partial(_emit_seeds, seeds, bloom), _SEED_SCHEMA
        ).join(item_seeds_df, "seed")
        offsets = F.sequence(F.lit(0), F.lit(seeds.lead + seeds.window - 1))
        matched_offsets = bind_once(
            _matched_token_mask(seeds),
            lambda bits: F.filter(offsets, lambda i: F.getbit(bits, i) == 1),
        )
        token_index = F.col("first") + F.col("offset")
        return materialize(
            hits_df.withColumn("offset", F.explode(matched_offsets))
            .groupBy("doc_id", *DOC_KEY, "item_id")
            .agg(F.sort_array(F.collect_set(token_index)).alias("matched_tokens"))
        )


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    seeds: SpacedSeeds = SpacedSeeds(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return overlapping (`doc_id`, `item_id`) pairs with their `matched_tokens`.

    `matched_tokens` holds zero-based token positions in the document. `benchmark` must have
    `item_id` and `text` columns. Tokens are runs of letters and digits, or single Chinese or
    Japanese characters; case and punctuation are ignored. By default, two texts overlap where 11 of
    13 aligned tokens match. Shorter items must match in full, and items shorter than every mask
    (8 tokens) are too short to indicate contamination and never match.

    Null texts have no tokens, and long texts are never truncated. A passage shared by several items
    is attributed to the smallest item ID. IDs only label the results, so they may be null or
    duplicated; identical rows are reported once. Other columns are ignored. The result is empty if
    either input is empty.
    """
    return _compute_overlaps(
        to_keyed_texts(docs, id_col, text_col), benchmark, seeds
    ).drop(*DOC_KEY)


def build_contamination_report(
    docs: DataFrame,
    benchmark: DataFrame,
    seeds: SpacedSeeds = SpacedSeeds(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return `doc_id`, a `contaminated` flag and `n_matched_tokens` for each input row.

    See `find_overlaps` for the matching rules.
    """
    texts_df = to_keyed_texts(docs, id_col, text_col)
    match_counts_df = (
        _compute_overlaps(texts_df, benchmark, seeds)
        .select(*DOC_KEY, F.explode("matched_tokens").alias("token"))
        .groupBy(*DOC_KEY)
        .agg(F.count_distinct("token").alias("matched"))
    )
    return texts_df.join(match_counts_df, DOC_KEY, "left").select(
        "doc_id",
        F.col("matched").isNotNull().alias("contaminated"),
        F.coalesce("matched", F.lit(0)).alias("n_matched_tokens"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    seeds: SpacedSeeds = SpacedSeeds(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Drop rows that overlap the benchmark (see `find_overlaps`), preserving all columns."""
    contaminated_df = _compute_overlaps(
        to_keyed_texts(docs, id_col, text_col), benchmark, seeds
    ).select(*DOC_KEY)
    return (
        to_keyed_rows(docs, id_col, text_col)
        .join(contaminated_df, DOC_KEY, "left_anti")
        .select("row.*")
    )
