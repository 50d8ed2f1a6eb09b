"""Tests for tokenization against the reference tokenizer, and for sequence packing."""

import os
import random
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from sitetally.llm.packing import (
    GeneticSearchConfig,
    Island,
    assemble_sequences,
    pack_pieces,
)
from sitetally.llm.tokens import DEFAULT_TOKENIZER, tokenize_into_pieces
from tests.llm.corpora import make_documents_df, make_edge_case_documents, generate_text

FRAGMENTS = [
    *"aZÉßİΣ字🙂19.,!'|<_ \t\n\x0b\x00\x1c\x85\xa0\u0301\u030c\u2028",
    *(
        "word",
        "Word",
        "J",
        "'s",
        "'LL",
        " ",
        " ",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
        "</w>",
    ),
]


def expected_pieces(rows, tokenizer_file, max_length):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for piece_index, start in enumerate(range(0, len(token_ids), max_length)):
            piece_tokens = np.array(token_ids[start : start + max_length], "<u4")
            yield doc_id, piece_index, start, len(piece_tokens), piece_tokens.tobytes()


def collect_validated_sequences(rows, capacity):
    """Group rows by sequence ID, asserting that pieces are contiguous and fit within capacity."""
    sequences = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row.offset, row.length or 0)):
        assert row.offset == sum(
            previous.length or 0 for previous in sequences[row.sequence_id]
        )
        assert row.offset + (row.length or 0) <= capacity
        sequences[row.sequence_id].append(row)
    return sequences


def make_triplet_lengths(num_bins):
    """Generate lengths that exactly fill bins of 1000 in triplets, a packing best-fit misses."""
    rng = random.Random(0)
    pairs = [(rng.randint(380, 490), rng.randint(251, 259)) for _ in range(num_bins)]
    return [
        length
        for first, second in pairs
        for length in (first, second, 1000 - first - second)
    ]


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER, "byte_bpe_50k.json"])
def test_piece_token_ids_match_reference_tokenizer(spark, name):
    rng = random.Random(0)
    tokenizer_file = str(Path(os.environ["TOKENIZER_DIR"], name))
    rows = [(i, "".join(rng.choices(FRAGMENTS, k=i % 25))) for i in range(3000)]
    rows += [
        *make_edge_case_documents(5000),
        (None, "a " * 511),
        (7, "a " * 512),
        (7, "a " * 512),
    ]
    pieces = tokenize_into_pieces(
        make_documents_df(spark, rows), tokenizer_file, max_length=512
    ).collect()
    assert Counter(map(tuple, pieces)) == Counter(
        expected_pieces(rows, tokenizer_file, 512)
    )


def test_packs_each_piece_once_with_little_unused_capacity(spark):
    rng = random.Random(0)
    rows = [(i, generate_text(i, int(rng.expovariate(1 / 30)))) for i in range(600)]
    pieces_df = tokenize_into_pieces(make_documents_df(spark, rows), max_length=256)
    packed_df = pack_pieces(pieces_df, 256, GeneticSearchConfig(shard_pieces=250))
    packed_rows = packed_df.collect()
    assert sorted(row[:5] for row in packed_rows) == sorted(pieces_df.collect())

    sequences = collect_validated_sequences(packed_rows, 256)
    assert len(sequences) <= sum(row.length for row in packed_rows) / 256 + 4
    assert {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    } == {
        sequence_id: b"".join(row.ids for row in pieces)
        for sequence_id, pieces in sequences.items()
    }


def test_genetic_search_beats_best_fit_decreasing_and_is_deterministic(spark):
    lengths = np.array(make_triplet_lengths(40))
    island = Island(lengths, 1000, np.random.default_rng(0))
    greedy_bin_count, _ = island.cost(island.best_fit(np.full(len(lengths), -1), 0))

    rows = [(length, "x", "y", "z") for length in [*lengths.tolist(), None, 0]]
    clashing_schema = "length int, row string, number string, offset string"
    packed_df = pack_pieces(spark.createDataFrame(rows, clashing_schema), 1000)
    packed_rows = packed_df.collect()
    assert packed_df.columns == ["length", "row", "number", "offset", "sequence_id"]
    assert (
        len(packed_rows) == len(rows)
        and 40 <= len(collect_validated_sequences(packed_rows, 1000)) < greedy_bin_count
    )
    assert Counter(packed_rows) == Counter(packed_df.select("*").collect())


def test_crossover_produces_complete_packing_with_donor_bins():
    lengths = np.array(make_triplet_lengths(60))
    rng = np.random.default_rng(0)
    island = Island(lengths, 1000, rng)
    optimal_packing = np.arange(len(lengths)) // 3
    child = island.cross(island.best_fit(np.full(len(lengths), -1), 0), optimal_packing)
    assert child.min() == 0 and np.bincount(child, lengths).max() == 1000
    assert any(len(set(bins)) == 1 for bins in child.reshape(-1, 3).tolist())


def test_rejects_piece_exceeding_sequence_capacity(spark):
    with pytest.raises(ValueError, match="1 pieces"):
        pack_pieces(spark.range(12).toDF("length"), 10)
