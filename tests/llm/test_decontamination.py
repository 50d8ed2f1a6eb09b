"""Tests for benchmark decontamination against a brute-force search of all alignments."""

import random
from itertools import combinations

import pytest

from sitetally.llm.decontamination import (
    SpacedSeeds,
    build_contamination_report,
    find_overlaps,
)
from tests.compare import collect_multiset
from tests.llm.corpora import (
    make_documents_df,
    replace_words,
    make_edge_case_documents,
    generate_text,
)


def make_benchmark_df(spark, rows):
    return make_documents_df(spark, rows, "item_id long, text string")


def find_matched_tokens(doc_text, item_text):
    doc_words = doc_text.split()
    item_words = dict(enumerate(item_text.split()))
    matched_positions = set()
    for shift in range(-len(doc_words), len(item_words)):
        matches = [
            i for i, word in enumerate(doc_words) if item_words.get(i + shift) == word
        ]
        for start in matches:
            window = [i for i in matches if start <= i < start + 13]
            matched_positions.update(window if len(window) >= 11 else [])
    return sorted(matched_positions)


def test_overlaps_match_brute_force_for_all_substitution_positions(spark, no_broadcast):
    rng = random.Random(0)
    items = [
        generate_text("short", 13),
        generate_text("long", 40),
        " ".join(rng.choices("ab", k=30)),
    ]
    texts = [
        replace_words(items[0], *positions)
        for n in (2, 3)
        for positions in combinations(range(13), n)
    ]
    for i in range(40):
        perturbed_item = replace_words(items[1], *rng.sample(range(40), i // 2))
        texts.append(
            f"{generate_text(i, i % 7)} {perturbed_item} {generate_text(-i, i % 3)}"
        )
    texts += [" ".join(rng.choices("ab", k=20)) for _ in range(20)]

    docs_df = make_documents_df(spark, enumerate(texts))
    benchmark_df = make_benchmark_df(spark, enumerate(items))
    assert sorted(find_overlaps(docs_df, benchmark_df).collect()) == [
        (doc_id, item_id, positions)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if (positions := find_matched_tokens(text, item))
    ]


def test_report_handles_case_punctuation_short_items_and_edge_cases(spark):
    passage = f"{generate_text(1, 15)} straße café"
    short_item = generate_text(2, 9)
    too_short_item = generate_text(3, 7)
    chinese = "床前明月光，疑是地上霜。举头望明月"
    items = [
        (1, passage),
        (1, passage),
        (2, short_item),
        (3, too_short_item),
        (None, chinese),
        (5, None),
        (6, ""),
    ]
    cases = [
        (1, "«" + passage.upper().replace(" ", "!!\n") + "»", 17),
        (2, f"{generate_text(4, 70_000)} {short_item}", 9),
        (3, replace_words(short_item, 8), 0),
        (4, too_short_item, 0),
        (None, "他说" + chinese.replace("，", ""), 15),
        *2 * [(6, passage, 17)],
        (6, "the same id with another text", 0),
        (7, " ".join(passage.split()[:9]), 0),
        (8, " ".join(passage.split()[9:]), 0),
        *((doc_id, text, 0) for doc_id, text in make_edge_case_documents(100)),
    ]
    docs_df = make_documents_df(spark, [case[:2] for case in cases])
    report = collect_multiset(
        build_contamination_report(docs_df, make_benchmark_df(spark, items))
    )
    expected = [
        (doc_id, token_count > 0, token_count) for doc_id, _, token_count in cases
    ]
    assert report == {row: expected.count(row) for row in expected}


def test_empty_benchmark_reports_no_contamination(spark):
    docs_df = make_documents_df(spark, [(1, generate_text(1, 50))])
    assert build_contamination_report(
        docs_df, make_benchmark_df(spark, [])
    ).collect() == [(1, False, 0)]


def test_rejects_masks_that_could_miss_overlaps():
    with pytest.raises(ValueError, match="No mask fits"):
        SpacedSeeds(masks=("1111111",))
    assert SpacedSeeds(masks=("1111",)).lead == 9
