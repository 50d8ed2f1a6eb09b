"""Cleansing steps and data quality reports over a directory of `raw_*` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitetally.ledgers import (
    ALL_LEDGERS,
    CONTRACTS,
    DATE,
    INVOICES,
    KEYED_LEDGERS,
    TEXT,
)
from sitetally.operators.cleansing import cells, keys
from sitetally.operators.joins import union_by_name
from sitetally.sources.tables import read_raw_ledgers


def normalize_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace all missing-value markers in the accruals export with null."""
    return cells.normalize_nulls(read_raw_ledgers(spark, data_dir).accruals)


def trim_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim whitespace from the identifiers in the purchase order export."""
    return cells.trim_keys(read_raw_ledgers(spark, data_dir).orders)


def coerce_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and parsed values of each date column in the invoice export."""
    date_cols = [
        name for name, data_type in INVOICES.columns.items() if data_type == DATE
    ]
    export_df = read_raw_ledgers(spark, data_dir).invoices
    with_raw_dates = export_df.withColumns(
        {f"{name}_text": F.col(name) for name in date_cols}
    )
    output_cols = [column for name in date_cols for column in (f"{name}_text", name)]
    return cells.coerce_dates(with_raw_dates, INVOICES).select(
        "invoice_number", *output_cols
    )


def coerce_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parsed money and integer columns of the contract export."""
    numeric_cols = [
        name
        for name, data_type in CONTRACTS.columns.items()
        if data_type not in (TEXT, DATE)
    ]
    export_df = read_raw_ledgers(spark, data_dir).contracts
    return cells.coerce_numbers(export_df, CONTRACTS).select(
        "contract_id", *numeric_cols
    )


def invalid_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and unparseable values in each column of the six exports."""
    exports = read_raw_ledgers(spark, data_dir)
    return union_by_name(
        cells.count_invalid_values(exports[spec], spec) for spec in ALL_LEDGERS
    )


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the null and duplicate primary keys whose rows a load would reject."""
    exports = read_raw_ledgers(spark, data_dir)
    reports = []
    for spec in KEYED_LEDGERS:
        cleansed_df = cells.trim_keys(
            cells.normalize_nulls(exports[spec].select(*spec.key))
        )
        violations = keys.find_key_violations(cleansed_df, spec).withColumnRenamed(
            spec.key[0], "record_id"
        )
        reports.append(violations.withColumn("dataset", F.lit(spec.name)))
    return union_by_name(reports).select(
        "dataset", "record_id", "cost_code", "row_count", "problem"
    )
