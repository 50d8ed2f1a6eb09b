"""Validate primary keys and reject rows with null or duplicate keys."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitetally.ledgers import LedgerSpec
from sitetally.operators.joins import skew_aware_join

NULL_KEY = "null_key"
DUPLICATE_KEY = "repeated_key"


def _has_null_key(spec: LedgerSpec) -> Column:
    return reduce(or_, (F.isnull(name) for name in spec.key))


def find_key_violations(df: DataFrame, spec: LedgerSpec) -> DataFrame:
    """Return each key that contains a null or is duplicated, with its `row_count` and `problem`."""
    violation_type = F.when(_has_null_key(spec), NULL_KEY).when(
        F.col("row_count") > 1, DUPLICATE_KEY
    )
    return (
        df.groupBy(*spec.key)
        .agg(F.count("*").alias("row_count"))
        .withColumn("problem", violation_type)
        .filter(F.isnotnull("problem"))
    )


def with_rejection_reason(
    df: DataFrame, violations: DataFrame, spec: LedgerSpec
) -> DataFrame:
    """Add a `refusal_reason` column, which is null for valid rows.

    All rows with a duplicate key are rejected, because there is no way to tell which is correct.
    """
    reasons = violations.select(*spec.key, F.col("problem").alias("refusal_reason"))
    return skew_aware_join(
        df, reasons, spec.key, "left", [spec.control_amount], nulls_match=True
    )


def filter_accepted(validated_df: DataFrame) -> DataFrame:
    """Return the rows with no rejection reason."""
    return validated_df.filter(F.isnull("refusal_reason")).drop("refusal_reason")
