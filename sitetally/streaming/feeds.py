"""Streaming file sources for ledger landing directories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from sitetally.ledgers import LedgerSpec


def _create_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    # By default, Spark ignores files modified more than a week before the newest file.
    reader = spark.readStream.options(recursiveFileLookup=True, maxFileAge="36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def read_table_stream(
    spark: SparkSession,
    landing_dir: str,
    spec: LedgerSpec,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream typed ledger rows from Parquet files arriving anywhere under `landing_dir`."""
    return (
        _create_stream_reader(spark, files_per_batch)
        .schema(spec.schema)
        .parquet(landing_dir)
    )


def read_file_stream(
    spark: SparkSession, landing_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream metadata (`path`, `size`, `modified`) for files arriving anywhere under `landing_dir`.

    A stream has a fixed schema but CSV layouts vary by file, so the job reads the contents itself.
    """
    binary_file_schema = (
        "path string, modificationTime timestamp, length long, content binary"
    )
    files_df = _create_stream_reader(spark, files_per_batch).load(
        landing_dir, "binaryFile", binary_file_schema
    )
    return files_df.selectExpr(
        "path", "length AS size", "unix_millis(modificationTime) AS modified"
    )
