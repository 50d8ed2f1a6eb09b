"""Read and write CSV files with Spark's built-in parser, including multiline quoted fields."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitetally.sources.files import DataFile, literal_path

# Set to true to declare that no field contains a line break. Only then can Spark split a file
# across tasks, because a parser starting mid-file cannot tell whether it is inside a quoted field.
ONE_LINE_RECORDS_CONF_KEY = "spark.sitetally.csv.oneLineRecords"

# Holds the raw text of records with more fields than the header; null for all other records.
CORRUPT_RECORD_COLUMN = "record_text"

# Quotes are escaped by doubling, backslashes are literal, and surrounding whitespace is preserved.
CSV_DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
CSV_WRITE_OPTIONS = {**CSV_DIALECT, "emptyValue": ""}
# Disable column pruning: Spark only detects a wrong field count when it parses every field.
_CSV_READ_OPTIONS = {
    **CSV_DIALECT,
    "columnNameOfCorruptRecord": CORRUPT_RECORD_COLUMN,
    "columnPruning": "false",
}

_QUOTED_CELL_PATTERN = r'(?<![^,])(?:"[^"]*+")++'
_GZIP_RATIO = 5


class CsvLayout(NamedTuple):
    """The column names and line separator detected from a file's header line."""

    columns: tuple[str, ...]
    line_end: str


def _repartition_large_files(
    df: DataFrame, unsplittable_files: Sequence[DataFile]
) -> DataFrame:
    """Repartition if any unsplittable file is large, so the task reading it only has to parse."""
    max_partition_bytes = (
        df.sparkSession._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    sizes = [
        file.size * (_GZIP_RATIO if file.path.endswith(".gz") else 1)
        for file in unsplittable_files
    ]
    if max(sizes, default=0) <= max_partition_bytes:
        return df
    return df.repartition(sum(sizes) // max_partition_bytes + 1)


def read_csv(
    spark: SparkSession, files: Sequence[DataFile], layout: CsvLayout
) -> DataFrame:
    """Read files that share a layout as string columns, followed by `CORRUPT_RECORD_COLUMN`.

    Empty and space-only lines are skipped, and records with too few fields are padded with nulls.
    """
    is_single_line = (
        spark.conf.get(ONE_LINE_RECORDS_CONF_KEY, "false").lower() == "true"
    )
    raw_df = spark.read.options(**_CSV_READ_OPTIONS).csv(
        [literal_path(file.path) for file in files],
        ", ".join(
            f"{name} string" for name in (*layout.columns, CORRUPT_RECORD_COLUMN)
        ),
        multiLine=not is_single_line,
        lineSep=layout.line_end,
    )
    # Spark captures every record with a wrong field count, including any preceding empty lines.
    malformed_text = F.btrim(CORRUPT_RECORD_COLUMN, F.lit("\r\n"))
    delimiter_count = F.regexp_count(
        F.regexp_replace(malformed_text, _QUOTED_CELL_PATTERN, ""), F.lit(",")
    )
    is_blank = malformed_text.isNotNull() & (
        F.trim(F.concat_ws("", malformed_text, layout.columns[0])) == ""
    )
    corrupt_record = F.when(delimiter_count >= len(layout.columns), malformed_text)
    records_df = raw_df.filter(~is_blank).withColumn(
        CORRUPT_RECORD_COLUMN, corrupt_record
    )
    return _repartition_large_files(
        records_df,
        [file for file in files if not is_single_line or file.path.endswith(".gz")],
    )


def write_csv(df: DataFrame, output_dir: str) -> None:
    """Write a DataFrame to a new directory as CSV files with headers."""
    df.write.options(**CSV_WRITE_OPTIONS).csv(output_dir)
