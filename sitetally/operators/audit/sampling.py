"""Sample payments for audit."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitetally.functions.payments import is_paid

_HASH_RANGE = 2**53


def audit_sample_by_value(
    invoices: DataFrame, certainty_threshold: int = 100_000_000, seed: int = 0
) -> DataFrame:
    """Sample distinct paid invoices with probability proportional to their amount.

    Payments of `certainty_threshold` rupees or more are always included. Sampling uses a hash of
    the row and the seed, so it is deterministic regardless of row order or retries. Duplicate rows
    get the same hash, so only the sampled rows need to be deduplicated.
    """
    amount = F.col("invoice_amount")
    probability = F.least(amount.cast("double") / certainty_threshold, F.lit(1.0))
    hash_fraction = (
        F.pmod(F.xxhash64(F.lit(seed), *invoices.columns), F.lit(_HASH_RANGE))
        / _HASH_RANGE
    )
    sampled_df = invoices.filter(
        is_paid() & (amount > 0) & (hash_fraction < probability)
    )
    return sampled_df.distinct().withColumn("inclusion_probability", probability)
