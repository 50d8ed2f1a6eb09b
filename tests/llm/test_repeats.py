"""Tests for byte-level and word-level exact substring deduplication against brute force."""

import os.path
import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sitetally.llm.arrays import sort_windows
from sitetally.llm.substring_dedup import remove_repeated_passages
from sitetally.llm.suffix_dedup import compute_bounded_lcp, remove_repeated_bytes
from tests.llm.corpora import (
    make_documents_df,
    replace_words,
    make_edge_case_documents,
    generate_text,
)


def build_corpus():
    rng = random.Random(1)
    passage = generate_text("passage", 45)
    page = generate_text("page", 900)
    texts = [
        page,
        page,
        replace_words(page, 100, 500),
        page[:2000],
        f"{passage}\n\t{passage}",
    ]
    texts += [
        f"{generate_text(i, 30)} {passage} {generate_text(-i - 1, 30)}"
        for i in range(25)
    ]
    texts += [" ".join(rng.choices("ab", k=300)) for _ in range(6)]
    text_to_split = generate_text("halves", 50)
    texts += [
        text_to_split[:90],
        text_to_split[90:180],
        text_to_split,
        "x" * 99,
        "x" * 100,
        "x" * 101,
    ]
    rng.shuffle(texts)
    return [
        (7 * i - 50, text) for i, text in enumerate(texts)
    ] + make_edge_case_documents(1000)


def remove_windows(symbols, starts, width):
    """Remove windows at `starts`; return input size, removed count, spans and remaining symbols."""
    removed_mask = [False] * len(symbols)
    for start in starts:
        removed_mask[start : start + width] = [True] * width
    runs = [
        list(run)
        for is_removed, run in groupby(
            range(len(removed_mask)), removed_mask.__getitem__
        )
        if is_removed
    ]
    remaining = [
        symbol for symbol, is_removed in zip(symbols, removed_mask) if not is_removed
    ]
    return (
        len(symbols),
        sum(removed_mask),
        [(run[0], run[-1] + 1) for run in runs],
        remaining,
    )


def without_later_bytes(rows, width):
    first_seen, results = {}, []
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        duplicate_starts = [
            start
            for start in range(len(data) - width + 1)
            if first_seen.setdefault(data[start : start + width], (doc_id, start))
            != (doc_id, start)
        ]
        *stats, remaining = remove_windows(data, duplicate_starts, width)
        results.append((doc_id, *stats, bytes(remaining)))
    return results


def remove_repeated_words(rows, width):
    tokenized_docs = [
        (doc_id, tuple((text or "").encode().split())) for doc_id, text in sorted(rows)
    ]
    ngram_counts = Counter(
        words[i : i + width]
        for _, words in tokenized_docs
        for i in range(len(words) - width + 1)
    )
    results = []
    for doc_id, words in tokenized_docs:
        duplicate_starts = [
            start
            for start in range(len(words))
            if ngram_counts[words[start : start + width]] > 1
        ]
        *stats, remaining = remove_windows(words, duplicate_starts, width)
        results.append((doc_id, *stats, b" ".join(remaining).decode()))
    return results


@settings(deadline=None, database=None)
@given(st.lists(st.integers(2, 4), max_size=80), st.integers(1, 30))
def test_bounded_lcp_matches_brute_force(text, limit):
    text = [*text, 1]
    symbols = np.array(text, np.uint16)
    suffix_array, _ = sort_windows(symbols, limit)
    prefixes = [text[start : start + limit] for start in suffix_array]
    assert prefixes == sorted(prefixes)
    expected = [0] + [
        len(os.path.commonprefix(pair)) for pair in zip(prefixes, prefixes[1:])
    ]
    assert compute_bounded_lcp(symbols[suffix_array - 1], limit).tolist() == expected


@pytest.mark.parametrize(("width", "limit"), [(100, 256), (100, 2), (7, 8)])
def test_removes_later_duplicate_bytes_regardless_of_route_limit(
    spark, no_broadcast, width, limit
):
    result = remove_repeated_bytes(
        make_documents_df(spark, build_corpus()), width, limit
    ).collect()
    assert sorted(result) == without_later_bytes(build_corpus(), width)


@pytest.mark.parametrize(("width", "limit"), [(35, 256), (35, 2), (9, 8)])
def test_removes_duplicate_passages_regardless_of_bucket_limit(
    spark, no_broadcast, width, limit
):
    result = remove_repeated_passages(
        make_documents_df(spark, build_corpus()), width, limit
    ).collect()
    assert sorted(result) == remove_repeated_words(build_corpus(), width)


def test_handles_null_and_duplicate_doc_ids(spark):
    first, second, third = (generate_text(seed, 60) for seed in range(3))
    docs_df = make_documents_df(
        spark, [(1, first), (1, first), (1, second), (None, second), (None, third)]
    )

    actual = Counter(
        (row.doc_id, row.kept.decode())
        for row in remove_repeated_bytes(docs_df).collect()
    )
    assert actual == {(1, first): 2, (1, second): 1, (None, ""): 1, (None, third): 1}

    actual = Counter(
        (row.doc_id, row.kept) for row in remove_repeated_passages(docs_df).collect()
    )
    assert actual == {(1, ""): 3, (None, ""): 1, (None, third): 1}


@pytest.mark.parametrize("remove", [remove_repeated_bytes, remove_repeated_passages])
def test_empty_input_returns_no_rows(spark, remove):
    assert remove(make_documents_df(spark, [])).collect() == []


@pytest.mark.parametrize("remove", [remove_repeated_bytes, remove_repeated_passages])
def test_rejects_zero_window_width(spark, remove):
    with pytest.raises(ValueError, match="must be from 1"):
        remove(make_documents_df(spark, []), 0)
