"""Control totals for verifying that a stored or published table is complete."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitetally.functions.money import sum_or_zero
from sitetally.ledgers import ALL_LEDGERS
from sitetally.operators.joins import union_by_name
from sitetally.plans.validate import SUMMARY_TABLE
from sitetally.sources.warehouse import Warehouse


def control_total(df: DataFrame, amount_col: str, **labels: str) -> DataFrame:
    """Return a single row with the given labels, the row count and the sum of `amount_col`."""
    return df.agg(
        *(F.lit(label).alias(name) for name, label in labels.items()),
        F.count("*").alias("row_count"),
        sum_or_zero(amount_col).alias("control_total"),
    )


def run_control_totals(warehouse: Warehouse) -> DataFrame:
    """Return the control totals of the six staging tables and the exception summary."""
    snapshot = warehouse.snapshot()
    control_columns = {spec.table: spec.control_amount for spec in ALL_LEDGERS}
    control_columns[SUMMARY_TABLE] = "exposure_cr_inr"
    return union_by_name(
        control_total(snapshot.read(name), amount_col, table_name=name)
        for name, amount_col in control_columns.items()
    )
