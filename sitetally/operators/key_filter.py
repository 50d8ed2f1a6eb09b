"""Bloom filter pre-filtering for joins between tables that are too large to broadcast."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitetally.operators.joins import fits_broadcast
from sitetally.sources.scratch import IntermediateTables

# Each key sets one bit in each of its block's eight words, at positions derived from its tag.
_BIT_MASK_EXPRS = {
    f"_word_{word}": f"shiftleft(1L, int(shiftright(xxhash64(_tag), {6 * word}) & 63))"
    for word in range(8)
}
# Gives a false positive rate of about 1%.
_KEYS_PER_BLOCK = 48
# Caps the filter at 64 MB. Beyond 50 million keys, the false positive rate increases.
_MAX_BLOCKS = 2**20


class KeyBloomFilter:
    """A Bloom filter over a table's keys, used to split other DataFrames without a shuffle.

    Every row with a matching key (null-safe) is a candidate. False positives are possible, so an
    exact join must follow. No filter is built for a table within the broadcast threshold, since
    that join needs no shuffle. In that case all rows are candidates.

    Args:
        intermediates: Storage for the filter. Results are readable until these tables are released.
    """

    def __init__(
        self, df: DataFrame, keys: Sequence[str], intermediates: IntermediateTables
    ) -> None:
        # Hashes are type-dependent, so cast the keys to the same types on both sides.
        self._hash = F.xxhash64(
            *(F.col(key).try_cast(df.schema[key].dataType) for key in keys)
        )
        self._words = None
        if not fits_broadcast(df):
            self._blocks = min(df.count() // _KEYS_PER_BLOCK + 1, _MAX_BLOCKS)
            # Rebalance by block first, or each task would shuffle a nearly empty copy of every block.
            tags = self._placed(df).select("_block", "_tag").hint("rebalance", "_block")
            words = (
                F.expr(f"bit_or({mask})").alias(word)
                for word, mask in _BIT_MASK_EXPRS.items()
            )
            self._words = intermediates.store(
                tags.groupBy(F.col("_block").alias("_filled")).agg(*words)
            )

    def candidates(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key may be in the filter."""
        return df if self._words is None else self._tested(df, "left_semi")

    def others(self, df: DataFrame) -> DataFrame:
        """Return the non-candidate rows, whose key is definitely not in the filter."""
        return df.limit(0) if self._words is None else self._tested(df, "left_anti")

    def _placed(self, df: DataFrame) -> DataFrame:
        block = F.pmod(self._hash, F.lit(self._blocks))
        tag = F.shiftrightunsigned(self._hash, 48)
        return df.withColumns({"_block": block, "_tag": tag})

    def _tested(self, df: DataFrame, how: str) -> DataFrame:
        all_bits_set = " AND ".join(
            f"({word} & {mask}) != 0" for word, mask in _BIT_MASK_EXPRS.items()
        )
        condition = F.expr(f"_block = _filled AND {all_bits_set}")
        return (
            self._placed(df)
            .join(F.broadcast(self._words), condition, how)
            .drop("_block", "_tag")
        )
