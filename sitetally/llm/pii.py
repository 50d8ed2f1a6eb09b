"""Detects and redacts PII, learning context patterns from the corpus to find more of it.

Emails, IP addresses, card numbers and phone numbers in known formats are the seeds. The words
around each mention form patterns, and patterns and distinct identifiers form a bipartite graph.
The two are scored alternately: a pattern by the identifiers it matches, and an identifier by its
best pattern (based on Agichtein and Gravano, "Snowball", 2000). For example, if `call me on` nearly
always precedes a phone number, a number in a local format is detected there too, and then
everywhere else it occurs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitetally.llm.arrays import take_columns
from sitetally.llm.corpus import (
    DOC_KEY,
    to_keyed_texts,
    to_keyed_rows,
    map_batches,
    stored_steps,
)
from sitetally.llm.mentions import PII_KINDS, find_mentions, extract_context_patterns
from sitetally.operators.joins import repartition_like, skew_aware_join
from sitetally.sources.scratch import IntermediateTables, materialize

_MENTION_SCHEMA = (
    "doc long, variant int, start int, end int, "
    "kind string, instance binary, patterns array<string>"
)
_PRIOR_NEGATIVES = 2


@dataclass(frozen=True)
class BootstrapConfig:
    """Criteria for trusting a context pattern during bootstrapping.

    Attributes:
        min_confidence: Minimum fraction of a pattern's distinct identifiers that are of one kind.
            Each is weighted by its confidence, and two negative pseudocounts are added.
        min_instances: Minimum number of distinct identifiers a pattern must match.
        generations: Maximum number of pattern hops from a seed to a discovered identifier.
            Confidence decays with each hop to account for semantic drift.
    """

    min_confidence: float = 0.7
    min_instances: int = 5
    generations: int = 3


def _emit_mentions(batch: pa.RecordBatch) -> Iterator[dict]:
    """Yield a batch's mentions, hashing identifiers to keep them out of intermediate tables."""
    texts = [text.decode(errors="replace") for text in batch["text"].to_pylist()]
    mentions = [
        (row, *mention)
        for row, text in enumerate(texts)
        for mention in find_mentions(text)
    ]
    if mentions:
        row_indices, starts, ends, kinds = zip(*mentions)
        values = (texts[row][start:end].lower() for row, start, end, _ in mentions)
        yield take_columns(batch, DOC_KEY, np.array(row_indices)) | {
            "start": starts,
            "end": ends,
            "kind": kinds,
            "instance": [xxhash.xxh3_128_digest(value.encode()) for value in values],
            "patterns": [
                extract_context_patterns(texts[row], start, end)
                for row, start, end, _ in mentions
            ],
        }


def _select_most_confident(scores: DataFrame) -> DataFrame:
    best = F.max(F.struct("confidence", "kind")).alias("best")
    return scores.groupBy("instance").agg(best).select("instance", "best.*")


def _bootstrap(
    mentions: DataFrame, config: BootstrapConfig, tables: IntermediateTables
) -> DataFrame:
    """Return each seed or discovered `instance` with its `kind` and `confidence`."""

    def store_and_count(df: DataFrame) -> tuple[DataFrame, int]:
        return tables.store_and_measure(repartition_like(df, mentions), F.count("*"))

    edges, _ = store_and_count(
        mentions.select("instance", F.explode("patterns").alias("pattern")).distinct()
    )
    pattern_counts = edges.groupBy("pattern").agg(F.count("*").alias("instances"))
    frequent_patterns = pattern_counts.filter(
        F.col("instances") >= config.min_instances
    )
    graph, _ = store_and_count(
        skew_aware_join(edges, frequent_patterns, ["pattern"], spread_by=["instance"])
    )

    seeds = mentions.filter("kind IS NOT NULL").withColumn(
        "confidence", F.lit(1).cast("decimal(7,6)")
    )
    labeled, labeled_count = store_and_count(_select_most_confident(seeds))
    confidence = (F.sum("confidence") / (F.col("instances") + _PRIOR_NEGATIVES)).cast(
        "decimal(7,6)"
    )
    for _ in range(config.generations):
        trusted_patterns, trusted_count = store_and_count(
            skew_aware_join(graph, labeled, ["instance"], spread_by=["pattern"])
            .groupBy("pattern", "instances", "kind")
            .agg(confidence.alias("confidence"))
            .filter(F.col("confidence") >= config.min_confidence)
            .drop("instances")
        )
        if not trusted_count:
            break
        extracted = skew_aware_join(
            graph, trusted_patterns, ["pattern"], spread_by=["instance"]
        )
        previous, previous_count = labeled, labeled_count
        labeled, labeled_count = store_and_count(
            _select_most_confident(previous.union(extracted.select(previous.columns)))
        )
        tables.release(previous, trusted_patterns)
        if labeled_count == previous_count:
            break
    return labeled


def _find_spans_by_document(texts: DataFrame, config: BootstrapConfig) -> DataFrame:
    with stored_steps(texts.sparkSession) as tables:
        candidate_texts = texts.filter(F.col("text").cast("string").rlike("[0-9@]"))
        mentions = tables.store(
            map_batches(candidate_texts, _emit_mentions, _MENTION_SCHEMA)
        )
        position_cols = [*DOC_KEY, "start", "end"]
        unlabeled = mentions.filter("kind IS NULL").select(*position_cols, "instance")
        discovered = skew_aware_join(
            unlabeled,
            _bootstrap(mentions, config, tables),
            ["instance"],
            spread_by=DOC_KEY,
        )
        spans = (
            mentions.filter("kind IS NOT NULL")
            .select(*position_cols, "kind", F.lit(False).alias("discovered"))
            .union(discovered.select(*position_cols, "kind", F.lit(True)))
        )
        kind_rank = F.array_position(F.lit(list(PII_KINDS)), F.col("kind")).alias(
            "rank"
        )
        sorted_spans = F.sort_array(
            F.collect_set(F.struct("start", kind_rank, "end", "kind", "discovered"))
        )
        output_spans = F.transform(sorted_spans, lambda span: span.dropFields("rank"))
        return materialize(
            repartition_like(
                spans.groupBy(*DOC_KEY).agg(output_spans.alias("spans")), mentions
            )
        )


def find_personal_data(
    docs: DataFrame,
    config: BootstrapConfig = BootstrapConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's `doc_id` and `spans`, with spans sorted by start, then `PII_KINDS` order.

    A span has a `start` and an exclusive `end` in code points, a `kind`, and a `discovered` flag
    that is set if it was detected from context. Spans of different kinds may overlap. If an
    identifier scores equally for two kinds, the alphabetically last one is used.

    A null text has no spans, and long texts are never truncated. Ids only label the results, so
    they may be null or duplicated. Duplicate texts do not increase a pattern's confidence. Other
    columns are ignored, and empty input returns an empty result.
    """
    texts = to_keyed_texts(docs, id_col, text_col)
    spans = texts.join(_find_spans_by_document(texts, config), DOC_KEY, "left")
    return spans.select("doc_id", F.coalesce("spans", F.array()).alias("spans"))


def _mask_spans(text: Column, spans: Column) -> Column:
    def mask_text(content: bytes | None, doc_spans: list[dict] | None) -> str | None:
        if content is None:
            return None
        decoded = content.decode(errors="replace")
        parts = []
        position = 0
        for span in doc_spans:
            if span["start"] >= position:
                parts += [
                    decoded[position : span["start"]],
                    f"[{span['kind'].upper()}]",
                ]
            position = max(position, span["end"])
        return "".join(parts) + decoded[position:]

    def mask_batch(contents: pa.Array, span_lists: pa.Array) -> pa.Array:
        return pa.array(
            map(mask_text, contents.to_pylist(), span_lists.to_pylist()), pa.string()
        )

    text_to_mask = F.when(spans.isNotNull(), text.cast("binary"))
    return F.coalesce(F.arrow_udf(mask_batch, "string")(text_to_mask, spans), text)


def redact_personal_data(
    docs: DataFrame,
    config: BootstrapConfig = BootstrapConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Replace each span from `find_personal_data` with a placeholder such as `[EMAIL]`.

    All rows and columns are preserved. Overlapping spans are merged and use the first span's
    placeholder. A null text stays null.
    """
    spans = _find_spans_by_document(to_keyed_texts(docs, id_col, text_col), config)
    redacted_text = _mask_spans(F.col("row")[text_col].cast("string"), F.col("spans"))
    return (
        to_keyed_rows(docs, id_col, text_col)
        .join(spans, DOC_KEY, "left")
        .select(F.col("row").withField(text_col, redacted_text).alias("row"))
        .select("row.*")
    )
