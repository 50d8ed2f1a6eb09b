"""Tests for near-duplicate grouping against brute force, and for HyperMinHash sketches."""

import random
from itertools import combinations

import numpy as np
import pytest

from sitetally.llm.hyperminhash import (
    hash_bands,
    choose_band_width,
    estimate_jaccard,
    build_sketches,
)
from sitetally.llm.near_dedup import SimilarityConfig, find_near_duplicate_groups
from tests.llm.corpora import (
    make_documents_df,
    replace_words,
    make_edge_case_documents,
    generate_text,
)


def get_shingles(text):
    words = tuple((text or "").encode().lower().split())
    return {words[i : i + 5] for i in range(max(len(words) - 4, 1))} if words else set()


def brute_force_near_dedup(rows):
    shingles = {doc_id: get_shingles(text) for doc_id, text in rows}
    roots = {doc_id: doc_id for doc_id in shingles}
    for left_id, right_id in combinations(shingles, 2):
        intersection_size = len(shingles[left_id] & shingles[right_id])
        union_size = len(shingles[left_id] | shingles[right_id])
        if union_size and 100 * intersection_size >= 85 * union_size:
            min_root, max_root = sorted([roots[left_id], roots[right_id]])
            roots = {
                doc_id: min_root if root == max_root else root
                for doc_id, root in roots.items()
            }
    return [
        (doc_id, len(shingles[doc_id]), root, root == doc_id)
        for doc_id, root in roots.items()
    ]


def build_corpus():
    rng = random.Random(0)
    page = generate_text("page", 200)
    boilerplate = generate_text("notice", 80)
    story_words = generate_text("story", 400).split()
    texts = [page, page.upper(), page.replace(" ", "\n\t")]
    texts += [
        replace_words(page, *rng.sample(range(0, 200, 8), 1 + i % 5)) for i in range(60)
    ]
    texts += [f"{boilerplate} {generate_text(i, i % 20)}" for i in range(40)]
    texts += [" ".join(story_words[start : start + 104]) for start in range(0, 56, 8)]
    for seed, sizes in (("at the threshold", (21, 24)), ("just below", (20, 23))):
        texts += [" ".join(generate_text(seed, 24).split()[:size]) for size in sizes]
    texts += ["two words", "TWO words", "two words more", "É", "é"]
    rng.shuffle(texts)
    return (
        list(enumerate(texts, -20))
        + make_edge_case_documents(1000)
        + make_edge_case_documents(2000)
    )


def test_groups_match_brute_force_connected_components(spark):
    unique_text = generate_text("lone", 30)
    duplicate_text = generate_text("repeated", 30)
    edge_case_rows = [
        (5000, duplicate_text),
        (5000, duplicate_text),
        (None, duplicate_text),
        (None, unique_text),
    ]
    docs_df = make_documents_df(spark, build_corpus() + edge_case_rows)
    rows = find_near_duplicate_groups(
        docs_df, SimilarityConfig(0.85), max_bucket=4
    ).collect()

    expected = brute_force_near_dedup(build_corpus()) + 2 * [(5000, 26, 5000, True)]
    assert sorted(row for row in rows if row.doc_id is not None) == sorted(expected)
    duplicate, unique = sorted(row[2:] for row in rows if row.doc_id is None)
    assert duplicate == (5000, False) and unique[1]


def test_groups_transitive_duplicates_without_oversized_buckets(spark):
    story_words = generate_text("story", 200).split()
    texts = [" ".join(story_words[start : start + 104]) for start in range(0, 48, 8)]
    rows = list(enumerate([*texts, generate_text("unrelated", 104)]))
    groups_df = find_near_duplicate_groups(
        make_documents_df(spark, rows), SimilarityConfig(0.85), max_bucket=len(rows)
    )
    assert sorted(groups_df.collect()) == sorted(brute_force_near_dedup(rows))


def make_overlapping_hash_sets(rng, num_shared, num_exclusive):
    hashes = rng.integers(2**64, size=num_shared + 2 * num_exclusive, dtype=np.uint64)
    return np.sort(hashes[: num_shared + num_exclusive]), np.sort(
        hashes[num_exclusive:]
    )


@pytest.mark.parametrize(
    ("shared", "own"), [(8, 1), (160, 20), (8000, 1000), (0, 5000)]
)
def test_corrected_jaccard_estimate_is_unbiased(shared, own):
    rng = np.random.default_rng(0)
    left, right = zip(
        *(make_overlapping_hash_sets(rng, shared, own) for _ in range(600))
    )
    sizes = np.full(len(left), shared + own)
    estimates, _ = estimate_jaccard(
        build_sketches(left), build_sketches(right), sizes, sizes
    )
    assert estimates.mean() == pytest.approx(
        shared / (shared + 2 * own), abs=1e-4, rel=0.005
    )


def test_union_sketch_equals_elementwise_maximum():
    left, right = make_overlapping_hash_sets(np.random.default_rng(0), 300, 500)
    sketches = build_sketches([left, right, np.union1d(left, right)])
    assert (np.maximum(sketches[0], sketches[1]) == sketches[2]).all()


@pytest.mark.parametrize(("shared", "own"), [(8, 1), (800, 100)])
def test_lsh_bands_collide_at_threshold_but_not_for_unrelated_pairs(shared, own):
    rng = np.random.default_rng(0)
    band_width = choose_band_width(0.8, 1e-5)
    pairs = zip(*(make_overlapping_hash_sets(rng, shared, own) for _ in range(1000)))
    left, right = (
        hash_bands(build_sketches(hash_sets), band_width) for hash_sets in pairs
    )
    assert (left == right).any(axis=1).all()
    assert not (left[1:] == right[:-1]).any()


def test_rejects_out_of_range_similarity_threshold():
    with pytest.raises(ValueError, match="similarity"):
        SimilarityConfig(85)
