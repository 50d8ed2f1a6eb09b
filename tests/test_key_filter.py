"""Check that the key Bloom filter splits rows without false negatives."""

import pytest

from sitetally.operators.key_filter import KeyBloomFilter
from sitetally.sources.scratch import IntermediateTables
from tests.compare import collect_multiset


@pytest.mark.parametrize("max_blocks, most_candidates", [(2**20, 1300), (1, 10_000)])
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, no_broadcast, monkeypatch, max_blocks, most_candidates
):
    monkeypatch.setattr("sitetally.operators.key_filter._MAX_BLOCKS", max_blocks)
    df = spark.range(10_000).selectExpr("nullif(id, 0) AS key")
    keys_df = spark.range(0, 10_000, 10).selectExpr("int(nullif(id, 0)) AS key")
    with IntermediateTables() as intermediates:
        bloom_filter = KeyBloomFilter(keys_df, ["key"], intermediates)
        candidates = collect_multiset(bloom_filter.candidates(df))
        non_candidates = collect_multiset(bloom_filter.others(df))
    assert (
        collect_multiset(keys_df) <= candidates and len(candidates) <= most_candidates
    )
    assert candidates + non_candidates == collect_multiset(df)
