"""Groups near-duplicate documents using LSH banding over HyperMinHash sketches.

Documents with identical shingle sets are first collapsed into one node. Nodes with the same band
hash share a bucket. Candidate pairs are generated without an all-pairs comparison of any bucket:

1. Each member is compared only with its bucket's hub, and is labeled with the most central hub
   that it matches. This resolves most duplicate groups.
2. In small buckets, members with different labels are compared pairwise.
3. Members of oversized buckets go through an exact prefix filter instead.

Candidate pairs are prefiltered by their sketches, and become edges only after verification against
their full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitetally.llm.arrays import (
    to_binary_column,
    lengths_to_bounds,
    take_columns,
    bounds_to_segment_ids,
)
from sitetally.llm.corpus import (
    DOC_KEY,
    Batches,
    to_keyed_texts,
    to_keyed_rows,
    map_batches,
    stored_steps,
    text_slices,
)
from sitetally.llm.hyperminhash import (
    NUM_BUCKETS,
    hash_bands,
    choose_band_width,
    estimate_jaccard,
    decode_registers,
    build_shingle_sets,
    build_sketches,
)
from sitetally.operators.components import find_connected_components
from sitetally.operators.joins import (
    repartition_like,
    skew_aware_join,
    get_shuffle_partitions,
)
from sitetally.sources.scratch import IntermediateTables, materialize

_SKETCH_SCHEMA = (
    "doc_id long, doc long, variant int, size long, digest binary, registers binary"
)
_NODE_KEY = ["node", "variant"]
_NODE_SIZE_COLUMNS = [*_NODE_KEY, "size"]
_ESTIMATE_DEVIATIONS = 5.5
_SKETCH_BATCH_SIZE = 2048


@dataclass(frozen=True)
class SimilarityConfig:
    """Criteria for treating two documents as near duplicates.

    Attributes:
        similarity: Minimum exact Jaccard similarity of their shingle sets.
        shingle_words: Number of words per shingle.
        miss_rate: Maximum probability that a pair exactly at the threshold shares no band. The
            probability drops sharply for more similar pairs.
    """

    similarity: float = 0.8
    shingle_words: int = 5
    miss_rate: float = 1e-5

    def __post_init__(self) -> None:
        if not 0 < self.similarity <= 1 or self.shingle_words < 1:
            raise ValueError(
                "similarity must be above 0 and at most 1, and shingles need words"
            )

    def reached(self, intersection: Column | int, union: Column | int) -> Column | bool:
        threshold = Fraction(self.similarity).limit_denominator(10**6)
        return intersection * threshold.denominator >= union * threshold.numerator


def _emit_sketches(likeness: SimilarityConfig, batch: pa.RecordBatch) -> Iterator[dict]:
    shingle_sets = build_shingle_sets(batch["text"], likeness.shingle_words)
    bounds = np.arange(len(shingle_sets) + 1) * NUM_BUCKETS
    yield {name: batch[name] for name in ("doc_id", *DOC_KEY)} | {
        "size": [len(hashes) for hashes in shingle_sets],
        "digest": [xxhash.xxh3_128_digest(hashes) for hashes in shingle_sets],
        "registers": to_binary_column(build_sketches(shingle_sets), bounds),
    }


def _split_sketch_batches(batches: Batches) -> Batches:
    for batch in batches:
        for start in range(0, batch.num_rows, _SKETCH_BATCH_SIZE):
            yield batch.slice(start, _SKETCH_BATCH_SIZE)


def _emit_bands(likeness: SimilarityConfig, batch: pa.RecordBatch) -> Iterator[dict]:
    band_width = choose_band_width(likeness.similarity, likeness.miss_rate)
    keys = hash_bands(decode_registers(batch["registers"]), band_width)
    yield {
        "band": keys.ravel(),
        "node": np.repeat(batch["node"].to_numpy(), keys.shape[1]),
    }


class _Candidate:
    """A task-local node whose full shingle set is built lazily, when a comparison needs it."""

    def __init__(self, row: dict, likeness: SimilarityConfig) -> None:
        self.label = row["label"]
        self.meetings = row["meetings"]
        self._text = row["text"]
        self._sketch = np.frombuffer(row["registers"], np.uint16)
        self._size = row["size"]
        self._likeness = likeness

    @cached_property
    def _shingles(self) -> set[tuple[bytes, ...]]:
        words = self._text.lower().split()
        return set(
            zip(
                *(
                    words[i:]
                    for i in range(min(self._likeness.shingle_words, len(words)))
                )
            )
        )

    def resembles(self, other: _Candidate) -> bool:
        threshold = self._likeness.similarity
        estimate, buckets = estimate_jaccard(
            self._sketch, other._sketch, self._size, other._size
        )
        margin = (
            _ESTIMATE_DEVIATIONS * np.sqrt(threshold * (1 - threshold) / buckets)
            + 1 / buckets
        )
        if estimate + margin < threshold:
            return False
        overlap = len(self._shingles & other._shingles)
        return self._likeness.reached(
            overlap, len(self._shingles) + len(other._shingles) - overlap
        )


def _compare_candidates(likeness: SimilarityConfig, batches: Batches) -> Batches:
    """Compare each probe row with the reference row of its `venue` group, which must sort first."""
    current_group, references = None, []
    for batch in text_slices(batches):
        matches = []
        for row in batch.to_pylist():
            if row["venue"] != current_group:
                current_group, references = row["venue"], []
            node = _Candidate(row, likeness)
            if row["visits"]:
                matches += [(node, ref) for ref in references if node.resembles(ref)]
            else:
                references.append(node)
        edges = np.array(
            [(node.label, ref.label, ref.meetings) for node, ref in matches], np.int64
        )
        yield pa.record_batch(
            list(edges.reshape(-1, 3).T), ["node", "other", "meetings"]
        )


def _emit_shingles(likeness: SimilarityConfig, batch: pa.RecordBatch) -> Iterator[dict]:
    shingle_sets = build_shingle_sets(batch["text"], likeness.shingle_words)
    row_indices = bounds_to_segment_ids(
        lengths_to_bounds([len(hashes) for hashes in shingle_sets])
    )
    yield take_columns(batch, _NODE_SIZE_COLUMNS, row_indices) | {
        "shingle": np.concatenate(shingle_sets).view(np.int64)
    }


def _verify_pairs(
    pairs: DataFrame, nodes: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return the labels of each near-duplicate pair and the centrality (`meetings`) of `other`.

    Each `node` (the probe) is grouped with its `other` (the reference) under a salted key, `venue`.
    There are as many salt values as shuffle partitions, which spreads out the probes of a hot
    reference. The reference text is replicated only to the salted keys that are in use.
    """
    salted_key = F.xxhash64(
        "other", F.pmod(F.hash("node"), F.lit(get_shuffle_partitions(pairs)))
    )
    pair_sides = F.posexplode(F.array("other", "node")).alias("visits", "node")
    return (
        pairs.select(salted_key.alias("venue"), pair_sides)
        .distinct()
        .join(
            nodes.select("node", "label", "meetings", "size", "registers", "text"),
            "node",
        )
        .repartition("venue")
        .sortWithinPartitions("venue", "visits")
        .mapInArrow(
            partial(_compare_candidates, likeness),
            "node long, other long, meetings long",
        )
    )


def _deduplicate_by_key(df: DataFrame, keys: list[str]) -> DataFrame:
    numbered = df.withColumn(
        "repeat", F.row_number().over(Window.partitionBy(keys).orderBy(keys))
    )
    return numbered.filter("repeat = 1").drop("repeat")


def _build_candidate_nodes(
    unique_sets: DataFrame,
    texts: DataFrame,
    likeness: SimilarityConfig,
    tables: IntermediateTables,
) -> tuple[DataFrame, int]:
    """Return the nodes that share a band with another node, and the size of the largest bucket.

    Each node has its `text`, its shared `bands` and `meetings`, the total size of those buckets.
    """
    # Skip sets so small that one extra shingle fails the threshold; they match only themselves.
    eligible = unique_sets.filter(likeness.reached(F.col("size"), F.col("size") + 1))
    sketches = eligible.select("node", "registers")
    bands = map_batches(
        sketches,
        partial(_emit_bands, likeness),
        "band long, node long",
        _split_sketch_batches,
    )
    bands = tables.store(bands)
    shared_bands = (
        bands.groupBy("band").agg(F.count("*").alias("members")).filter("members > 1")
    )
    node_stats = (
        skew_aware_join(bands, shared_bands, ["band"], spread_by=["node"])
        .groupBy("node")
        .agg(
            F.collect_list(F.struct("band", "members")).alias("bands"),
            F.sum("members").alias("meetings"),
        )
    )
    node_texts = texts.select(*DOC_KEY, "text").toDF(*_NODE_KEY, "text")
    nodes = _deduplicate_by_key(
        node_stats.join(unique_sets.drop("digest"), "node").join(node_texts, _NODE_KEY),
        _NODE_KEY,
    )
    max_members = F.max(F.array_max("bands.members"))
    nodes, largest_bucket = tables.store_and_measure(
        repartition_like(nodes, unique_sets), max_members
    )
    tables.release(bands)
    return nodes, largest_bucket or 0


def _find_hub_edges(nodes: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Return an edge from each `node` to every hub it matches, with the most central as `label`.

    A bucket's hub is the member with the highest centrality (`meetings`), which tends to be the
    least edited copy.
    """
    members = nodes.select("node", "meetings", F.inline("bands"))
    most_central = F.max(F.struct("meetings", "node"))["node"]
    hubs = members.groupBy("band").agg(most_central.alias("other"))
    pairs = skew_aware_join(members, hubs, ["band"], spread_by=["node"]).filter(
        "node != other"
    )
    label = F.max(F.struct("meetings", "other")).over(Window.partitionBy("node"))[
        "other"
    ]
    edges = _verify_pairs(pairs, nodes.withColumn("label", F.col("node")), likeness)
    return edges.select("node", "other", label.alias("label"))


def _with_labels(df: DataFrame, hub_edges: DataFrame) -> DataFrame:
    """Add each node's `label`, defaulting to its own id if it matches no hub."""
    labels = hub_edges.filter("other = label").select("node", "label")
    return df.join(labels, "node", "left").withColumn(
        "label", F.coalesce("label", "node")
    )


def _find_prefix_pairs(
    nodes: DataFrame,
    hub_edges: DataFrame,
    likeness: SimilarityConfig,
    tables: IntermediateTables,
) -> DataFrame:
    """Return candidate pairs that cover every match between differently labeled `nodes`.

    Implements the prefix and positional filters of Xiao et al. ("Efficient similarity joins for
    near duplicate detection", 2008). Shingles that occur in the same nodes form a group (`lot`),
    and groups are ordered from rare to common. The overlap of two texts is bounded by the number
    of shingles each has from their first common group onward (`rest`). Within a group, only nodes
    outside its most frequent label (`main`) probe for matches.
    """
    schema = "node long, variant int, size long, shingle long"
    shingles = tables.store(
        map_batches(nodes, partial(_emit_shingles, likeness), schema)
    )
    shared_shingles = (
        shingles.groupBy("shingle")
        .agg(
            F.count("*").alias("holders"),
            F.bit_xor(F.xxhash64(*_NODE_KEY)).alias("lot"),
        )
        .filter("holders > 1")
    )
    frequency_window = Window.partitionBy(_NODE_KEY).orderBy(F.desc("holders"), "lot")
    prefixes = (
        skew_aware_join(shingles, shared_shingles, ["shingle"], spread_by=["node"])
        .withColumn("rest", F.row_number().over(frequency_window).cast("long"))
        .withColumn("next_lot", F.lead("lot").over(frequency_window))
        .filter(~F.col("lot").eqNullSafe(F.col("next_lot")))
        .filter(likeness.reached(F.col("rest"), F.col("size")))
        .select("lot", "node", "size", "rest")
    )
    prefixes = tables.store(
        repartition_like(_with_labels(prefixes, hub_edges), shingles)
    )
    group_stats = (
        prefixes.groupBy("lot", "label")
        .agg(F.count("*").alias("holders"), F.min("size").alias("size"))
        .groupBy("lot")
        .agg(
            F.max(F.struct("holders", "label"))["label"].alias("main"),
            F.min("size").alias("least_size"),
            F.count("*").alias("labels"),
        )
        .filter("labels > 1")
    )

    def can_meet_threshold(max_overlap: Column, other_size_col: str) -> Column:
        return likeness.reached(
            max_overlap, F.col("size") + F.col(other_size_col) - max_overlap
        )

    entries = skew_aware_join(prefixes, group_stats, ["lot"], spread_by=["node"])
    entries = entries.filter(can_meet_threshold(F.col("rest"), "least_size"))
    entries = tables.store(repartition_like(entries, prefixes))
    other_entries = entries.select("lot", "node", "label", "size", "rest").toDF(
        "lot", "other", "other_label", "other_size", "other_rest"
    )
    return (
        entries.filter("label != main")
        .join(other_entries, "lot")
        .filter("other_label = main OR other_label < label")
        .filter(can_meet_threshold(F.least("rest", "other_rest"), "other_size"))
        .select(
            F.greatest("node", "other").alias("node"),
            F.least("node", "other").alias("other"),
        )
    )


def _build_similarity_edges(
    unique_sets: DataFrame,
    texts: DataFrame,
    likeness: SimilarityConfig,
    max_bucket: int,
    tables: IntermediateTables,
) -> DataFrame:
    """Return enough edges to preserve the connected components of the full similarity graph."""
    nodes, largest_bucket = _build_candidate_nodes(unique_sets, texts, likeness, tables)
    hub_edges = tables.store(
        repartition_like(_find_hub_edges(nodes, likeness), nodes.select("node"))
    )

    labeled_nodes = _with_labels(nodes, hub_edges)
    members = labeled_nodes.select("node", "label", F.inline("bands"))
    small_buckets = members.filter(F.col("members").between(3, max_bucket)).drop(
        "members"
    )
    bucket_pairs = small_buckets.join(
        small_buckets.toDF("other", "other_label", "band"), "band"
    )
    pairs = bucket_pairs.filter("other_label < label").select("node", "other")
    if largest_bucket > max_bucket:
        large_bucket_nodes = nodes.filter(
            F.array_max("bands.members") > max_bucket
        ).select(*_NODE_SIZE_COLUMNS, "text")
        pairs = pairs.union(
            _find_prefix_pairs(large_bucket_nodes, hub_edges, likeness, tables)
        )

    cross_label_edges = _verify_pairs(pairs, labeled_nodes, likeness).select(
        "node", "other"
    )
    cross_label_edges = tables.store(repartition_like(cross_label_edges, hub_edges))
    return hub_edges.select("label", F.explode(F.array("node", "other"))).union(
        cross_label_edges
    )


def _assign_components(
    texts: DataFrame, likeness: SimilarityConfig, max_bucket: int
) -> DataFrame:
    """Return `doc_id`, the `DOC_KEY` columns, `n_shingles` and `component_id` for each row."""
    with stored_steps(texts.sparkSession) as tables:
        sketches = tables.store(
            map_batches(texts, partial(_emit_sketches, likeness), _SKETCH_SCHEMA)
        )
        unique_sets = (
            sketches.filter("size > 0")
            .groupBy("digest")
            .agg(F.min(F.struct(*DOC_KEY, "size", "registers")).alias("first"))
            .select("digest", "first.*")
            .withColumnRenamed("doc", "node")
        )
        unique_sets = tables.store(repartition_like(unique_sets, sketches))
        edges = _build_similarity_edges(
            unique_sets, texts, likeness, max_bucket, tables
        )
        roots = find_connected_components(edges, tables.store)

        root = F.coalesce("root", "node").alias("root")
        groups = unique_sets.join(roots, "node", "left").select("digest", root)
        components = skew_aware_join(
            sketches, groups, ["digest"], "left", spread_by=["doc"]
        ).select(
            "doc_id",
            *DOC_KEY,
            F.col("size").alias("n_shingles"),
            F.coalesce("root", "doc").alias("component_id"),
        )
        return materialize(repartition_like(components, sketches))


def find_near_duplicate_groups(
    docs: DataFrame,
    likeness: SimilarityConfig = SimilarityConfig(),
    max_bucket: int = 8,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and a `kept` flag for each row.

    Text is split into words on ASCII whitespace, and only A-Z are lowercased. A document is
    represented by its distinct shingles, or by one shingle of all its words if it is too short.
    `component_id` is the smallest id in its connected component; the document with that id is kept.

    Null or blank texts match nothing, and long texts are never truncated. Rows with a null id use
    a large surrogate id derived from their text. Rows with the same id share their edges, but each
    produces an output row. Other columns are ignored, and empty input returns an empty result.

    Args:
        max_bucket: Buckets larger than this go through the prefix filter, which misses no matches.
    """
    return _assign_components(
        to_keyed_texts(docs, id_col, text_col), likeness, max_bucket
    ).select(
        "doc_id",
        "n_shingles",
        "component_id",
        F.expr("doc = component_id").alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    likeness: SimilarityConfig = SimilarityConfig(),
    max_bucket: int = 8,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that `find_near_duplicate_groups` marks as `kept`, with all their columns.

    Rows with the same id and text are deduplicated to a single row.
    """
    components = _assign_components(
        to_keyed_texts(docs, id_col, text_col), likeness, max_bucket
    )
    canonical_keys = components.filter("doc = component_id").select(*DOC_KEY).distinct()
    unique_rows = _deduplicate_by_key(to_keyed_rows(docs, id_col, text_col), DOC_KEY)
    return unique_rows.join(canonical_keys, DOC_KEY, "left_semi").select("row.*")
