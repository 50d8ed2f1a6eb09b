"""Value-level cleansing of exports. Every step is a projection: no row is dropped or shuffled."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitetally.functions.parsing import parse_date, parse_integer, parse_money
from sitetally.functions.text import null_if_missing, strip
from sitetally.ledgers import DATE, MONEY, TEXT, LedgerSpec
from sitetally.sources.exports import require_columns, build_string_schema

# Name suffixes of identifier columns.
KEY_SUFFIXES = ("_id", "_number", "_code")


def _texts(export_df: DataFrame) -> list[str]:
    return [field.name for field in export_df.schema if field.dataType == TEXT]


def _parsed_date_columns(spec: LedgerSpec) -> dict[str, Column]:
    return {
        name: parse_date(F.col(name))
        for name, data_type in spec.columns.items()
        if data_type == DATE
    }


def _parsed_number_columns(spec: LedgerSpec) -> dict[str, Column]:
    parsed_cols = {}
    for name, data_type in spec.columns.items():
        if data_type == MONEY:
            parsed_cols[name] = parse_money(F.col(name))
        elif data_type not in (TEXT, DATE):
            parsed_cols[name] = parse_integer(F.col(name), data_type.simpleString())
    return parsed_cols


def normalize_nulls(export_df: DataFrame) -> DataFrame:
    """Replace empty strings and missing-value markers such as `N/A` with null."""
    return export_df.withColumns(
        {name: null_if_missing(F.col(name)) for name in _texts(export_df)}
    )


def trim_keys(export_df: DataFrame) -> DataFrame:
    """Trim whitespace from identifiers, leaving names, statuses and free text unchanged."""
    key_cols = [name for name in _texts(export_df) if name.endswith(KEY_SUFFIXES)]
    return export_df.withColumns({name: strip(F.col(name)) for name in key_cols})


def coerce_dates(export_df: DataFrame, spec: LedgerSpec) -> DataFrame:
    """Parse the ledger's date columns; invalid dates become null."""
    return export_df.withColumns(_parsed_date_columns(spec))


def coerce_numbers(export_df: DataFrame, spec: LedgerSpec) -> DataFrame:
    """Parse the ledger's money and integer columns; invalid numbers become null."""
    return export_df.withColumns(_parsed_number_columns(spec))


def conform_schema(export_df: DataFrame, spec: LedgerSpec) -> DataFrame:
    """Validate an export's columns and cleanse it to match the staging schema's order and types."""
    require_columns(export_df.columns, spec)
    # The parsers handle whitespace and null markers, so only string columns need those steps.
    typed_df = coerce_numbers(
        coerce_dates(export_df.to(build_string_schema(spec.columns)), spec), spec
    )
    return trim_keys(normalize_nulls(typed_df))


def count_invalid_values(export_df: DataFrame, spec: LedgerSpec) -> DataFrame:
    """Count missing and unparseable values separately for each column in a single pass."""
    parsed_cols = _parsed_date_columns(spec) | _parsed_number_columns(spec)
    row_count = F.count("*")
    profiles = []
    for name in spec.columns:
        non_null_count = F.count(name)
        profiles.append(
            F.struct(
                F.lit(name).alias("column_name"),
                row_count.alias("total_rows"),
                (row_count - non_null_count).alias("missing_cells"),
                (non_null_count - F.count(parsed_cols.get(name, name))).alias(
                    "invalid_cells"
                ),
            )
        )
    counts_df = normalize_nulls(export_df).agg(F.array(*profiles).alias("profiles"))
    return counts_df.select(F.lit(spec.name).alias("dataset"), F.inline("profiles"))
