"""Read ledgers stored in a single directory as Parquet tables named `<table>.parquet`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sitetally.ledgers import ALL_LEDGERS, Ledgers, LedgerSpec
from sitetally.sources.exports import build_string_schema
from sitetally.sources.files import Location, literal_path
from sitetally.sources.scratch import create_scratch_folder
from sitetally.sources.warehouse import Snapshot, Table, Warehouse

# Schemas of the site-reported tables of planned and completed work. These have no CSV export.
SITE_TABLES = {
    "line_baselines": (
        "project_id string, cost_code string, baseline_start date, baseline_finish date"
    ),
    "line_progress": (
        "progress_id bigint, project_id string, cost_code string, progress_month date, "
        "percent_complete decimal(5,2)"
    ),
}


def _read_staging_snapshot(spark: SparkSession, data_dir: str) -> Snapshot:
    snapshot = Warehouse(spark, data_dir).snapshot()
    if snapshot.tables:
        return snapshot
    parquet_tables = {
        spec.table: Table(spec.schema.jsonValue(), {"all": f"{spec.table}.parquet"})
        for spec in ALL_LEDGERS
    }
    return Snapshot(snapshot.warehouse, snapshot.version, parquet_tables)


def read_staged_ledgers(spark: SparkSession, data_dir: str) -> Ledgers:
    """Read the typed `stg_*` tables from a plain directory or a load job's output directory."""
    return _read_staging_snapshot(spark, data_dir).ledgers()


def get_staged_size_bytes(spark: SparkSession, data_dir: str) -> int:
    """Return the total storage size in bytes of the `stg_*` tables present in a directory."""
    snapshot = _read_staging_snapshot(spark, data_dir)
    table_names = [spec.table for spec in ALL_LEDGERS if spec.table in snapshot.tables]
    return sum(
        Location(spark, path).size()
        for name in table_names
        for path in snapshot.folders(name)
    )


def create_staged_warehouse(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> Warehouse:
    """Create a warehouse initialized with the `stg_*` tables in `data_dir`.

    No job modifies a table in place, so the source files are referenced rather than copied. If
    `output_dir` is omitted, the warehouse is deleted on application exit.
    """
    source_snapshot = _read_staging_snapshot(spark, data_dir)
    warehouse = Warehouse(
        spark, output_dir or create_scratch_folder(spark, "warehouse")
    )
    warehouse.snapshot().commit(
        {
            spec.table: source_snapshot.warehouse.locate(
                source_snapshot.tables[spec.table]
            )
            for spec in ALL_LEDGERS
        }
    )
    return warehouse


def read_raw_ledgers(spark: SparkSession, data_dir: str) -> Ledgers:
    """Read the `raw_*` tables, which hold an export as it was landed, with all-string columns."""

    def read_raw_table(spec: LedgerSpec) -> DataFrame:
        path = literal_path(f"{data_dir}/raw_{spec.name}.parquet")
        return spark.read.schema(build_string_schema(spec.columns)).parquet(path)

    return Ledgers(read_raw_table)


def read_site_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the `SITE_TABLES` from a directory."""
    return spark.read.schema(SITE_TABLES[name]).parquet(
        literal_path(f"{data_dir}/{name}.parquet")
    )
