"""Base classes for streaming jobs that write each micro-batch exactly once."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from contextlib import ExitStack
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from sitetally.session import SHUFFLE_PARTITIONS, session_settings
from sitetally.sources.warehouse import Table, Warehouse

RESULT_TABLE = "result"

# State grows with the ledger, so keep it on disk in RocksDB. Row count tracking is disabled because
# it costs an extra read per write.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# Long-running jobs use changelog checkpointing, and Spark snapshots the state in the background.
# `availableNow` runs would have to replay the changelog on every start, so they write snapshots.
_CHANGELOG_CHECKPOINTING_CONF_KEY = (
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"
)


class StreamJob(ABC):
    """A resumable streaming job that stores its checkpoint and output in a shared directory.

    Attributes:
        state_partitions: The number of state store partitions, fixed permanently by the first run.
            Defaults to the session's number of shuffle partitions.
    """

    state_partitions: int | None = None

    def __init__(self, stream_df: DataFrame, folder: str) -> None:
        self.spark = stream_df.sparkSession
        self.stream = stream_df
        self.folder = folder

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result as of the last completed batch."""

    @abstractmethod
    def _writer(self) -> DataStreamWriter:
        """Return a stream writer configured with this job's sink."""

    def start(self, every: str = "1 minute") -> StreamingQuery:
        """Process new data at the given trigger interval until the returned query is stopped."""
        return self._start(
            {_CHANGELOG_CHECKPOINTING_CONF_KEY: "true"}, processingTime=every
        )

    def catch_up(self) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self._start(
            {_CHANGELOG_CHECKPOINTING_CONF_KEY: "false"}, availableNow=True
        ).awaitTermination()

    def _start(
        self, default_conf: dict[str, str], **trigger_options: str | bool
    ) -> StreamingQuery:
        writer = self._writer().option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        default_conf = _STATE_STORE_DEFAULTS | default_conf
        conf = {
            key: self.spark.conf.get(key, value) for key, value in default_conf.items()
        }
        if self.state_partitions:
            conf[SHUFFLE_PARTITIONS] = str(self.state_partitions)
        with session_settings(self.spark, conf):
            return writer.trigger(**trigger_options).start()


class IncrementalTableJob(StreamJob):
    """A job that appends one part to its result table per micro-batch, in a single commit.

    Compaction is tiered: once a tier has `max_parts` parts, they are merged into one part in the
    next tier. Both the part count and write amplification therefore grow only logarithmically with
    the number of batches.
    """

    max_parts = 8
    _output_mode = "update"

    def __init__(self, stream_df: DataFrame, folder: str) -> None:
        super().__init__(stream_df, folder)
        self.warehouse = Warehouse(self.spark, f"{folder}/tables")
        self._batch_scope = ExitStack()

    def _additions(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Return the rows to append for a batch."""
        return batch_df

    def _merged(self, parts_df: DataFrame) -> DataFrame:
        """Merge consecutive parts. Override if later rows replace or add to earlier ones."""
        return parts_df

    def result(self) -> DataFrame:
        snapshot = self.warehouse.snapshot()
        if RESULT_TABLE in snapshot.tables:
            return self._merged(snapshot.read(RESULT_TABLE))
        empty_df = self.warehouse.open(Table.empty(self.stream.schema))
        with self._batch_scope:
            return self._merged(self._additions(empty_df, 0))

    def _reused(self, df: DataFrame) -> DataFrame:
        """Cache a DataFrame until the end of the current batch."""
        self._batch_scope.callback(df.unpersist)
        return df.persist()

    def _writer(self) -> DataStreamWriter:
        return self.stream.writeStream.outputMode(self._output_mode).foreachBatch(
            self._store_batch
        )

    def _store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        snapshot = self.warehouse.snapshot()
        batch_name = f"batch-{batch_id}"
        existing_table = snapshot.tables.get(RESULT_TABLE)
        if existing_table and any(
            label.endswith(batch_name) for label in existing_table.parts
        ):
            # Spark replays any batch it did not record as complete. The output is already
            # committed, but the batch must still be executed for Spark to save its state.
            batch_df.write.format("noop").mode("append").save()
            return
        with self._batch_scope:
            new_part = self.warehouse.write(
                RESULT_TABLE,
                self._additions(batch_df, batch_id),
                f"tier-0-{batch_name}",
            )
        snapshot.commit(
            {RESULT_TABLE: self._folded(new_part.added_to(existing_table), batch_name)}
        )

    def _folded(self, table: Table, batch_name: str) -> Table:
        for tier in count():
            tier_labels = {
                label for label in table.parts if label.startswith(f"tier-{tier}-")
            }
            if len(tier_labels) < max(self.max_parts, 2):
                break
            merged_df = self._merged(self.warehouse.open(table.only(tier_labels)))
            compacted_part = self.warehouse.write(
                RESULT_TABLE, merged_df, f"tier-{tier + 1}-{batch_name}"
            )
            table = compacted_part.added_to(
                table.only(table.parts.keys() - tier_labels)
            )
        return table


class UpsertJob(IncrementalTableJob):
    """A job that upserts each micro-batch into its result, keeping the latest row per key."""

    key: Sequence[str]

    def _upserts(self, batch_df: DataFrame) -> DataFrame:
        """Return the rows to upsert for a batch, one per key."""
        return batch_df

    def result(self) -> DataFrame:
        return super().result().drop("batch_id")

    def _additions(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        return self._upserts(batch_df).withColumn(
            "batch_id", F.lit(batch_id).cast("bigint")
        )

    def _merged(self, parts_df: DataFrame) -> DataFrame:
        value_struct = F.struct(
            *(name for name in parts_df.columns if name not in self.key)
        )
        latest_df = parts_df.groupBy(*self.key).agg(
            F.max_by(value_struct, "batch_id").alias("latest")
        )
        return latest_df.select(*self.key, "latest.*")
