"""Runs each corpus operator on the tables in a directory, replacing long outputs with digests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitetally.llm.corpus import read_table
from sitetally.llm.decontamination import build_contamination_report
from sitetally.llm.language import train_language_model
from sitetally.llm.mentions import PII_KINDS
from sitetally.llm.near_dedup import SimilarityConfig, find_near_duplicate_groups
from sitetally.llm.packing import pack_pieces
from sitetally.llm.pii import find_personal_data
from sitetally.llm.substring_dedup import remove_repeated_passages
from sitetally.llm.suffix_dedup import remove_repeated_bytes
from sitetally.llm.tokens import tokenize_into_pieces
from sitetally.llm.warc import read_warc, write_warc
from sitetally.sources.scratch import create_scratch_folder

SEQUENCE_TOKENS = 4096


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document removals when each 100-byte substring keeps only its first occurrence."""
    return remove_repeated_bytes(
        read_table(spark, data_dir, "documents"), min_length=100
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document removals when all repeated 35-word passages are dropped."""
    return remove_repeated_passages(
        read_table(spark, data_dir, "documents"), window=35
    ).select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark passage, and how many tokens match."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return build_contamination_report(docs, benchmark)


def minhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using a Jaccard threshold of 0.85 on 5-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    return find_near_duplicate_groups(
        docs, SimilarityConfig(similarity=0.85, shingle_words=5)
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the 25% `held_out` split from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    prediction = train_language_model(docs.filter(~held_out)).detect("text")
    return docs.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("verdict")
    ).select("doc_id", "held_out", "verdict.lang_pred", "verdict.score")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans as `kind:start:end`, with counts and a digest of the seeds.

    Spans discovered from context have `_like` appended to their kind.
    """

    def format_spans(spans: Column) -> Column:
        def format_span(span: Column) -> Column:
            kind = F.concat(
                span["kind"], F.when(span["discovered"], "_like").otherwise("")
            )
            return F.concat_ws(":", kind, span["start"], span["end"])

        return F.array_join(F.transform(spans, format_span), ",")

    def count_seeds(kind: str) -> Column:
        return F.size(F.filter(seed_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    seed_spans = F.filter("spans", lambda span: ~span["discovered"])
    return find_personal_data(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(count_seeds(kind).alias(f"n_{kind}") for kind in PII_KINDS),
        F.sha2(format_spans(seed_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def build_packing_plan(docs: DataFrame) -> DataFrame:
    """Return each document piece's placement in 4096-token sequences and its token ids' CRC-32."""
    pieces = tokenize_into_pieces(docs, max_length=SEQUENCE_TOKENS)
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `build_packing_plan` on all documents."""
    return build_packing_plan(read_table(spark, data_dir, "documents"))


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC archives, then read back each page's record."""
    archive_dir = f"{create_scratch_folder(spark, 'warc')}/archives"
    write_warc(
        read_table(spark, data_dir, "pages"), archive_dir, min_revisit_bytes=1000
    )
    return read_warc(spark, archive_dir).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
