"""Tests for bottom-k sketch estimates against exact shingle set statistics."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from sitetally.llm import fingerprints
from sitetally.llm.fingerprints import (
    fingerprint_documents,
    merge_sketches,
    build_sketch,
)
from tests.llm.corpora import make_documents_df, make_edge_case_documents, generate_text


def estimate_similarities(spark, pairs):
    left, right = F.col("one"), F.col("other")
    return (
        spark.createDataFrame(pairs, "one string, other string")
        .select(build_sketch(left).alias("one"), build_sketch(right).alias("other"))
        .select(
            fingerprints.estimate_jaccard(left, right),
            fingerprints.estimate_containment(left, right),
            fingerprints.estimate_distinct_shingles(left),
        )
        .collect()
    )


def make_overlapping_texts(seed, left_only, shared, right_only):
    """Return two texts with the given numbers of left-only, shared and right-only shingles."""
    words = generate_text(seed, left_only + shared + right_only + 4).split()
    return " ".join(words[: left_only + shared + 4]), " ".join(words[left_only:])


def test_estimates_are_exact_for_small_sets(spark):
    pairs = [
        make_overlapping_texts(0, 10, 30, 20),
        ("a b", "a\tb "),
        (None, " "),
        ("", "a"),
        ("a", None),
    ]
    assert estimate_similarities(spark, pairs) == [
        (0.5, 0.75, 40),
        (1, 1, 1),
        (1, 1, 0),
        (0, 1, 0),
        (0, 0, 1),
    ]


def test_estimates_are_unbiased_for_large_sets(spark):
    estimates = np.array(
        estimate_similarities(
            spark, [make_overlapping_texts(seed, 300, 900, 600) for seed in range(150)]
        )
    )
    assert estimates.mean(axis=0) == pytest.approx([0.5, 0.75, 1200], rel=0.03)
    assert (estimates.std(axis=0) < [0.08, 0.09, 200]).all()


def test_merged_chunk_sketches_equal_full_document_sketch(spark):
    words = generate_text("book", 10_000).split()
    chunks = [(None, " ".join(words[i : i + 104])) for i in range(0, len(words), 100)]
    docs_df = make_documents_df(
        spark, [*chunks, *chunks, (None, None), (1, " ".join(words)), (2, "")]
    )
    merged = dict(merge_sketches(fingerprint_documents(docs_df), ["doc_id"]).collect())
    assert merged[None] == merged[1] and len(merged[1]) == 64 and merged[2] == []


def test_fingerprints_are_deterministic_and_round_trip(spark):
    docs_df = make_documents_df(
        spark, make_edge_case_documents(0) + make_edge_case_documents(0)
    ).withColumn("sketch", F.lit("old"))
    fingerprint = fingerprints.to_fingerprint(F.col("sketch"))
    sketched_df = fingerprint_documents(docs_df)
    decoded_sketch = fingerprints.from_fingerprint(fingerprint)
    rows = sketched_df.select("doc_id", fingerprint, "sketch", decoded_sketch).collect()
    assert sketched_df.columns == docs_df.columns
    assert len({row[:2] for row in rows}) == len(rows) / 2
    assert all(row[2] == row[3] for row in rows)


def test_sketch_plan_has_no_python_udf_or_shuffle(spark, capsys):
    sketched_df = fingerprint_documents(spark.range(0).selectExpr("string(id) AS text"))
    sketched_df.explain()
    plan = capsys.readouterr().out
    assert not any(name in plan for name in ("Python", "Arrow", "Exchange"))
    assert sketched_df.collect() == []
