"""Bottom-k document sketches, implemented using only built-in Spark functions.

A sketch is the sorted array of the k smallest distinct hashes of a text's word shingles (Broder,
"On the resemblance and containment of documents", 1997). It is a uniform sample of the shingles,
drawn consistently across texts. Sketches must have the same k to be compared or merged. Estimates
are exact for texts with fewer than k shingles; otherwise the error is at most about 1 / sqrt(k).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitetally.llm.expressions import bind_once

SKETCH_SIZE = 64

_WORD = r"[^\x20\x09-\x0D]+"
_SHINGLES_PER_CHUNK = 4096
_HASH_DIGITS = 16
_MAX_HASH = 2**63 - 1


def _empty_sketch() -> Column:
    return F.array().cast("array<long>")


def union_sketches(left: Column, right: Column, k: int = SKETCH_SIZE) -> Column:
    """Return the sketch of the union of two shingle sets. This is commutative and associative."""
    return F.slice(F.sort_array(F.array_distinct(F.concat(left, right))), 1, k)


def build_sketch(text: Column, k: int = SKETCH_SIZE, shingle_words: int = 5) -> Column:
    """Build the bottom-k sketch of a text, splitting words on ASCII whitespace.

    A text with fewer than `shingle_words` words forms one shingle. Null or blank text gives an
    empty sketch. Long texts are sketched in chunks and merged to avoid sorting a large array.
    """

    def sketch_words(words: Column) -> Column:
        last_start = F.greatest(F.size(words) - shingle_words + 1, F.lit(1))

        def merge_chunk(acc: Column, chunk_start: Column) -> Column:
            starts = F.sequence(
                chunk_start, F.least(chunk_start + _SHINGLES_PER_CHUNK - 1, last_start)
            )
            hashes = F.transform(
                starts, lambda i: F.xxhash64(F.slice(words, i, shingle_words))
            )
            return union_sketches(acc, hashes, k)

        chunk_starts = F.sequence(F.lit(1), last_start, F.lit(_SHINGLES_PER_CHUNK))
        return F.when(
            F.size(words) > 0, F.reduce(chunk_starts, _empty_sketch(), merge_chunk)
        ).otherwise(_empty_sketch())

    return bind_once(F.regexp_extract_all(text, F.lit(_WORD), 0), sketch_words)


def _sketch_threshold(hashes: Column, k: int) -> Column:
    """Return the inclusive threshold up to which the sketch contains every hash of its text."""
    return F.coalesce(F.get(hashes, k - 1), F.lit(_MAX_HASH))


def _count_up_to(hashes: Column, threshold: Column) -> Column:
    return bind_once(
        threshold,
        lambda max_hash: F.size(F.filter(hashes, lambda value: value <= max_hash)),
    )


def estimate_jaccard(left: Column, right: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate Jaccard similarity from two sketches. The result is 1 if both are empty."""
    threshold = F.least(_sketch_threshold(left, k), _sketch_threshold(right, k))
    sample_size = _count_up_to(F.array_union(left, right), threshold)
    return F.when(left == right, 1.0).otherwise(
        F.size(F.array_intersect(left, right)) / sample_size
    )


def estimate_containment(
    query: Column, reference: Column, k: int = SKETCH_SIZE
) -> Column:
    """Estimate the fraction of the query's shingles that also occur in the reference.

    The result is 1 for an empty query. It is null if the reference text is so much larger that all
    query hashes exceed its sketch threshold.
    """
    sample_size = _count_up_to(query, _sketch_threshold(reference, k))
    intersection_size = F.size(F.array_intersect(query, reference))
    return F.when(F.size(query) == 0, 1.0).otherwise(
        F.try_divide(intersection_size, sample_size)
    )


def estimate_distinct_shingles(hashes: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the number of distinct shingles from the k-th smallest hash."""
    normalized_kth_hash = F.get(hashes, k - 1).cast("double") / 2.0**64 + 0.5
    return F.coalesce(
        F.try_divide(F.lit(k - 1), normalized_kth_hash), F.size(hashes).cast("double")
    )


def to_fingerprint(hashes: Column) -> Column:
    """Encode a sketch as a string with 16 hexadecimal digits per hash."""
    return F.array_join(
        F.transform(hashes, lambda x: F.lpad(F.hex(x), _HASH_DIGITS, "0")), ""
    )


def from_fingerprint(fingerprint: Column) -> Column:
    """Decode a string produced by `to_fingerprint` back into a sketch."""
    hex_hashes = F.regexp_extract_all(fingerprint, F.lit(f".{{{_HASH_DIGITS}}}"), 0)
    return F.transform(hex_hashes, lambda x: F.conv(x, 16, -10).cast("long"))


def fingerprint_documents(
    docs: DataFrame,
    k: int = SKETCH_SIZE,
    shingle_words: int = 5,
    text_col: str = "text",
    sketch_col: str = "sketch",
) -> DataFrame:
    """Add `sketch_col` with the sketch of each row's full text, without a shuffle.

    Rows are processed independently: identical texts get identical sketches, and null or empty
    texts get an empty sketch. An existing `sketch_col` is replaced. Empty input gives empty output.
    """
    return docs.withColumn(
        sketch_col, build_sketch(F.col(text_col).cast("string"), k, shingle_words)
    )


def merge_sketches(
    sketches: DataFrame,
    keys: Sequence[str],
    k: int = SKETCH_SIZE,
    sketch_col: str = "sketch",
) -> DataFrame:
    """Merge sketches grouped by `keys`, such as the pages of a site or the chapters of a book.

    Spark keeps only each task's k smallest hashes per group before the shuffle, so groups can be
    arbitrarily large. Null keys form their own group, and null sketches are treated as empty.
    """
    rank = F.dense_rank().over(
        Window.partitionBy("key").orderBy(F.asc_nulls_last("hash"))
    )
    return (
        sketches.select(
            F.struct(*keys).alias("key"), F.explode_outer(sketch_col).alias("hash")
        )
        .distinct()
        .withColumn("rank", rank)
        .filter(F.col("rank") <= k)
        .groupBy("key")
        .agg(F.sort_array(F.collect_list("hash")).alias("hashes"))
        .select("key.*", F.col("hashes").alias(sketch_col))
    )
