"""Tests for each corpus pipeline stage. The email address and phone number are synthetic."""

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import STAGES, run
from sitetally.llm import queries
from sitetally.plain_sql import PlainSql
from tests.compare import assert_matches_sql
from tests.llm.corpora import make_documents_df, replace_words, generate_text

LABELLED_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_benchmark(spark, output_dir, rows):
    benchmark_df = spark.createDataFrame(rows, "item_id long, text string")
    benchmark_df.write.parquet(f"{output_dir}/benchmark.parquet")


def test_each_stage_takes_effect_and_keeps_clean_documents(spark, tmp_path):
    page = generate_text("page", 300)
    question = generate_text("question", 30)
    long_text = generate_text("long", 20_000)
    texts = [
        (1, page),
        (1, page),
        (2, replace_words(page, 50, 150)),
        (3, f"{generate_text(3, 80)} {replace_words(question, 7, 20)}"),
        (4, f"{generate_text(4, 40)} ann@example.org or +1 555 010 0199"),
        (5, "1234 5678"),
        (6, None),
        (7, ""),
        (8, long_text),
        (None, generate_text("nameless", 40)),
        (None, page),
    ]
    rows = [
        (doc_id, text, "xx" if doc_id != 4 else None, None, None)
        for doc_id, text in texts
    ]
    docs_df = make_documents_df(spark, rows, LABELLED_SCHEMA)
    stage_outputs = []
    expected_dtypes = docs_df.dtypes
    write_benchmark(spark, tmp_path, [(1, question)])
    for name, stage in STAGES:
        assert docs_df.dtypes == expected_dtypes
        stage(spark, docs_df, str(tmp_path)).write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
        stage_outputs.append(sorted(docs_df.collect(), key=lambda row: row.doc_id or 0))

    *doc_ids_by_stage, piece_doc_ids = (
        [row.doc_id for row in output] for output in stage_outputs
    )
    assert doc_ids_by_stage == [
        [None, None, 1, 1, 2, 3, 4, 8],
        [None, 1, 3, 4, 8],
        *2 * [[None, 1, 4, 8]],
    ]
    redacted_text = f"{generate_text(4, 40)} [EMAIL] or [PHONE]"
    assert [row.text for row in stage_outputs[3][1:]] == [
        page,
        redacted_text,
        long_text,
    ]
    assert all(row.n_chars == len(row.text) for row in stage_outputs[3])
    assert set(piece_doc_ids) == {None, 1, 4, 8} and piece_doc_ids.count(8) > 5
    assert docs_df.agg(F.max(F.col("offset") + F.col("length"))).first()[0] == 4096


def test_empty_corpus_produces_no_pieces(spark, tmp_path):
    make_documents_df(spark, [], LABELLED_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    write_benchmark(spark, tmp_path, [])
    pieces_df = run(spark, str(tmp_path))
    assert (
        pieces_df.columns[-3:] == ["ids_crc32", "sequence_id", "offset"]
        and pieces_df.count() == 0
    )


@pytest.mark.parametrize("query", [queries.substring_dedup, queries.warc_round_trip])
def test_queries_match_reference_sql_on_sample_data(spark, data_dir, query):
    statement = PlainSql().statement(query.__name__)
    assert assert_matches_sql(query(spark, data_dir), statement, data_dir) > 0
