"""Five-stage pipeline that turns raw documents into a sequence packing plan for training.

Each stage takes the Spark session, the output of the previous stage and the input table directory.
All stages but the last preserve their input columns, regardless of name, and return an empty result
for empty input. Texts are never truncated. See the operators in `sitetally.llm` for how nulls, ties
and duplicate rows are handled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitetally.llm.corpus import read_table
from sitetally.llm.decontamination import drop_contaminated
from sitetally.llm.language import filter_by_language_score, train_language_model
from sitetally.llm.near_dedup import SimilarityConfig, drop_near_duplicates
from sitetally.llm.pii import redact_personal_data
from sitetally.llm.queries import build_packing_plan
from sitetally.sources.scratch import IntermediateTables


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents written mostly in one of the languages found in the `lang` column.

    Scoring uses only the text, so `lang` may be null. Texts with no letters are dropped.
    """
    return filter_by_language_score(docs, train_language_model(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id document in each near-duplicate cluster and deduplicate identical rows.

    Rows with an id take precedence over rows without one. Texts with no words never match.
    """
    return drop_near_duplicates(docs, SimilarityConfig(similarity=0.8, shingle_words=5))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a passage from the `benchmark` table. Null texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute `n_chars`, preserving all rows and nulls."""
    return redact_personal_data(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a sequence. Null text yields only the EOS token."""
    return build_packing_plan(docs)


STAGES = [
    ("language_id", identify_languages),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("pii", redact),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each stage's output as Parquet."""
    intermediates = IntermediateTables()
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        stage_input = docs
        docs = intermediates.store(stage(spark, docs, sf_dir))
        intermediates.release(stage_input)
    return docs
