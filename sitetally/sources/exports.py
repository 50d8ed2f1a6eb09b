"""Discover, validate and read CSV exports of the ledgers.

An export directory stores each dataset as `<dataset>.csv`, as `<dataset>.csv.gz`, or as any number
of files in a `<dataset>` subdirectory. Spark maps CSV columns by position, so files are grouped by
header and each group is read with its own schema.
"""

from __future__ import annotations

import csv
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from sitetally.ledgers import TEXT, Ledgers, LedgerSpec
from sitetally.sources.csv_files import CORRUPT_RECORD_COLUMN, CsvLayout, read_csv
from sitetally.sources.files import DataFile, Location

_HEADER_READER_THREADS = 16
_HEADER_BYTES = 2**14
_BYTE_ORDER_MARK = "\ufeff"


class HeaderError(ValueError):
    """Raised when an export's columns do not match its ledger schema."""


@dataclass(frozen=True)
class Export:
    """The files of one dataset, grouped by validated header."""

    spec: LedgerSpec
    layouts: dict[CsvLayout, list[DataFile]]


def build_string_schema(columns: Iterable[str]) -> StructType:
    """Build a schema in which every column is a string."""
    return StructType([StructField(name, TEXT) for name in columns])


def describe_header_errors(columns: Sequence[str], spec: LedgerSpec) -> str:
    """Describe all missing, unknown and duplicate columns (case-sensitive); empty if none."""
    columns_by_error = {
        "missing": [
            name for name in spec.columns if name not in (*columns, *spec.optional)
        ],
        "unknown": [name for name in columns if name not in spec.columns],
        "repeated": [name for name, count in Counter(columns).items() if count > 1],
    }
    return " and ".join(
        f"{kind} columns {names}" for kind, names in columns_by_error.items() if names
    )


def require_columns(
    columns: Sequence[str], spec: LedgerSpec, source: str = "the export"
) -> None:
    """Raise a single `HeaderError` listing any errors found by `describe_header_errors`."""
    if header_errors := describe_header_errors(columns, spec):
        raise HeaderError(f"{spec.name}: {source} has {header_errors}")


def _list_files(export_dir: Location, spec: LedgerSpec) -> list[DataFile]:
    for name in (f"{spec.name}.csv", f"{spec.name}.csv.gz", spec.name):
        if (export_dir / name).exists() and (files := (export_dir / name).data_files()):
            return files
    raise FileNotFoundError(f"{spec.name}: no export at {export_dir}/{spec.name}.csv")


def _read_layout(file: Location) -> CsvLayout:
    leading_text = file.read_text(_HEADER_BYTES).removeprefix(_BYTE_ORDER_MARK)
    header, line_end = re.match(r"([^\r\n]*)(\r\n|\r|\n|)", leading_text).groups()
    return CsvLayout(tuple(next(csv.reader([header]))), line_end or "\n")


def group_by_layout(
    spark: SparkSession, files: Sequence[DataFile]
) -> dict[CsvLayout, list[DataFile]]:
    """Group files by header and line separator. All files must be on the same file system."""
    files_by_layout = defaultdict(list)
    base_path = Location(spark, files[0].path)
    with ThreadPoolExecutor(_HEADER_READER_THREADS) as pool:
        layouts = pool.map(_read_layout, (base_path.at(file.path) for file in files))
        for file, layout in zip(files, layouts):
            files_by_layout[layout].append(file)
    return dict(files_by_layout)


def find_export(spark: SparkSession, export_dir: str, spec: LedgerSpec) -> Export:
    """List a dataset's files and validate their headers without reading any records."""
    files_by_layout = group_by_layout(
        spark, _list_files(Location(spark, export_dir), spec)
    )
    for layout, files in files_by_layout.items():
        require_columns(layout.columns, spec, source=files[0].path)
    return Export(spec, files_by_layout)


def read_export(spark: SparkSession, export: Export) -> DataFrame:
    """Read an export as strings in the ledger's column order, followed by `CORRUPT_RECORD_COLUMN`.

    Empty fields are null. In a record with too many fields, values may be in the wrong columns.
    """
    target_schema = build_string_schema([*export.spec.columns, CORRUPT_RECORD_COLUMN])
    layout_dfs = [
        read_csv(spark, files, layout) for layout, files in export.layouts.items()
    ]
    return reduce(DataFrame.union, (df.to(target_schema) for df in layout_dfs))


def filter_well_formed_records(records_df: DataFrame) -> DataFrame:
    """Return the data columns of `read_export` records with no more fields than their header."""
    return records_df.filter(F.isnull(CORRUPT_RECORD_COLUMN)).drop(
        CORRUPT_RECORD_COLUMN
    )


def filter_corrupt_records(records_df: DataFrame) -> DataFrame:
    """Return the raw text of `read_export` records with more fields than their header."""
    return records_df.select(CORRUPT_RECORD_COLUMN).dropna()


def read_ledger(spark: SparkSession, export_dir: str, spec: LedgerSpec) -> DataFrame:
    """Find a dataset in an export directory, validate its headers and read it as strings.

    This reader has nowhere to quarantine a record with too many fields, so one fails the read.
    """
    records_df = read_export(spark, find_export(spark, export_dir, spec))
    error_message = F.concat(
        F.lit(f"{spec.name}: a record has too many cells: "), CORRUPT_RECORD_COLUMN
    )
    return records_df.filter(
        F.assert_true(F.isnull(CORRUPT_RECORD_COLUMN), error_message).isNull()
    ).drop(CORRUPT_RECORD_COLUMN)


def read_exported_ledgers(spark: SparkSession, export_dir: str) -> Ledgers:
    """Read all exported datasets as strings, excluding the corrupt records that a load rejects."""
    return Ledgers(
        lambda spec: filter_well_formed_records(
            read_export(spark, find_export(spark, export_dir, spec))
        )
    )
