"""Materialize intermediate results to shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from sitetally.sources.files import TemporaryFolder, literal_path

SHARED_FOLDER_CONF_KEY = "spark.checkpoint.dir"


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get(SHARED_FOLDER_CONF_KEY, None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {SHARED_FOLDER_CONF_KEY} to a folder that all executors share"
        )
    return tempfile.gettempdir()


def _create_temp_folder(spark: SparkSession, purpose: str) -> TemporaryFolder:
    return TemporaryFolder(spark, _shared_folder(spark), f"sitetally-{purpose}")


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty directory on shared storage that is deleted on application exit."""
    return str(_create_temp_folder(spark, purpose))


class IntermediateTables:
    """The intermediate tables of one computation. As a context manager, deletes them on exit.

    Unlike a checkpoint, a table provides size statistics for planning downstream joins and supports
    column pruning.

    Args:
        compression: The Parquet compression codec. Defaults to the session's codec.
    """

    def __init__(self, compression: str | None = None) -> None:
        self._options = {"compression": compression} if compression else {}
        self._stored: dict[DataFrame, TemporaryFolder] = {}

    def __enter__(self) -> IntermediateTables:
        return self

    def __exit__(self, *_exc_info: object) -> None:
        self.release(*self._stored)

    def store(self, rows: DataFrame) -> DataFrame:
        """Materialize a DataFrame to Parquet and read it back, truncating its lineage."""
        spark = rows.sparkSession
        temp_dir = _create_temp_folder(spark, "step")
        rows.write.mode("append").options(**self._options).parquet(str(temp_dir))
        materialized_df = spark.read.schema(rows.schema).parquet(
            literal_path(str(temp_dir))
        )
        self._stored[materialized_df] = temp_dir
        return materialized_df

    def store_and_measure(
        self, rows: DataFrame, *aggregates: Column
    ) -> tuple[Any, ...]:
        """Materialize a DataFrame and compute aggregates in one pass, returning `(df, *values)`."""
        observation = Observation()
        metric_exprs = {f"value_{index}": expr for index, expr in enumerate(aggregates)}
        materialized_df = self.store(
            rows.observe(
                observation, *(metric_exprs[name].alias(name) for name in metric_exprs)
            )
        )
        metrics = observation.get
        return materialized_df, *(metrics[name] for name in metric_exprs)

    def release(self, *dfs: DataFrame) -> None:
        """Delete tables that are no longer needed, ignoring any not stored by this instance."""
        for df in dfs:
            if df in self._stored:
                self._stored.pop(df).remove()


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame for the lifetime of the application."""
    return IntermediateTables().store(rows)


def materialize_and_measure(rows: DataFrame, *aggregates: Column) -> tuple[Any, ...]:
    """Materialize a DataFrame and compute aggregates in one pass, returning `(df, *values)`."""
    return IntermediateTables().store_and_measure(rows, *aggregates)
