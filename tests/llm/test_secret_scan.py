"""Tests for secret scanning. All credentials are random strings created for these tests."""

import random
import string

import pytest

from sitetally.llm.secret_scan import (
    build_dictionary,
    find_candidates,
    scan_secrets,
    train_secret_filter,
)
from tests.llm.corpora import make_documents_df, make_edge_case_documents, generate_text

SOURCES_SCHEMA = "doc_id long, text string, source string"
FINDINGS_SCHEMA = (
    "value string, path string, before string, after string, is_secret boolean"
)
VOCABULARY = [
    word for word in generate_text("vocabulary", 300).split() if len(word) > 3
]


def generate_findings(seed, count):
    """Yield labelled secrets and three kinds of false positive, each differing in one feature."""
    rng = random.Random(seed)
    for _ in range(count):
        words = rng.sample(VOCABULARY, 3)
        random_words = "_".join(
            "".join(rng.choices(string.ascii_lowercase, k=6)) for _ in words
        )
        random_token = "".join(rng.choices(string.ascii_letters + string.digits, k=24))
        value = rng.choice([random_words, random_token])
        name = rng.choice(["apiKey", "db_password"])
        yield rng.choice(
            2 * [(value, "app/main.py", f"{name} = ", "", True)]
            + [
                ("_".join(words), "app/main.py", f"{name} = ", "", False),
                (value, "app/main.py", "commit: ", None, False),
                (value, "tests/main.py", f"{name} = ", "", False),
            ]
        )


@pytest.fixture(scope="module")
def dictionary(spark):
    texts = [" ".join(VOCABULARY)] * 3 + ["seldom seldom seldom", None]
    return build_dictionary(make_documents_df(spark, enumerate(texts)))


@pytest.fixture(scope="module")
def secret_filter(spark, dictionary):
    labelled_df = spark.createDataFrame(
        [*generate_findings(0, 1500), (None,) * 5], FINDINGS_SCHEMA
    )
    return train_secret_filter(labelled_df, dictionary, max_training_rows=1000)


def test_dictionary_contains_distinct_words_seen_in_multiple_documents(dictionary):
    words = [row.word for row in dictionary.collect()]
    assert (
        len(words) == len(set(words))
        and set(VOCABULARY) < set(words)
        and "seldom" not in words
    )


def test_classifies_held_out_findings_without_python_udfs(spark, secret_filter, capsys):
    scored_df = secret_filter.score(
        spark.createDataFrame(generate_findings(1, 500), FINDINGS_SCHEMA)
    )
    rows = scored_df.collect()
    assert (
        len(rows) == 500
        and sum((row.score >= 0.5) == row.is_secret for row in rows) >= 490
    )
    scored_df.explain()
    assert "EvalPython" not in capsys.readouterr().out


def test_scan_locates_and_classifies_candidates(spark, secret_filter):
    token = "q7GfX2mLp9ZrT4vBn8KdW1yH"
    text = (
        f'🙂 api_key = "{token}" then commit: {token[::-1]} at http://example.org/page'
    )
    long_text = f"{generate_text('long', 50_000)} password={token}"
    rows = [
        (1, text, "app.py"),
        (1, text, "app.py"),
        (None, long_text, None),
        (2, text, "tests/app.py"),
    ]
    rows += [
        (doc_id, edge_case_text, "")
        for doc_id, edge_case_text in make_edge_case_documents(100)
    ]
    findings = scan_secrets(
        make_documents_df(spark, rows, SOURCES_SCHEMA), secret_filter
    ).collect()
    assert len(findings) == 5
    assert {
        (row.doc_id, row.start, row.end, row.value, row.is_secret) for row in findings
    } == {
        (1, 13, 37, token, True),
        (1, 52, 76, token[::-1], False),
        (2, 13, 37, token, False),
        (2, 52, 76, token[::-1], False),
        (None, len(long_text) - 24, len(long_text), token, True),
    }


def test_filter_trained_without_labels_flags_every_candidate(spark, dictionary):
    unlabelled_df = spark.createDataFrame([(None,) * 5], FINDINGS_SCHEMA)
    assert (
        train_secret_filter(unlabelled_df, dictionary)
        .score(unlabelled_df)
        .first()
        .score
        == 1
    )


def test_empty_input_returns_no_candidates(spark):
    assert find_candidates(make_documents_df(spark, [], SOURCES_SCHEMA)).collect() == []
