"""Streaming ingestion of invoice CSV exports with columns in any order."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from sitetally.ledgers import INVOICES
from sitetally.operators.cleansing.cells import conform_schema
from sitetally.session import create_literal_df
from sitetally.sources.csv_files import CORRUPT_RECORD_COLUMN
from sitetally.sources.exports import (
    Export,
    filter_well_formed_records,
    group_by_layout,
    describe_header_errors,
    filter_corrupt_records,
    read_export,
)
from sitetally.sources.files import DataFile, Location, TemporaryFolder, literal_path
from sitetally.streaming.jobs import StreamJob

log = logging.getLogger(__name__)

_REJECTED_FILES_TABLE = "refused_files"
_REJECTED_RECORDS_TABLE = "refused_records"
_TABLE_SCHEMAS = {
    INVOICES.table: INVOICES.schema,
    _REJECTED_FILES_TABLE: "path string, refusal_reason string",
    _REJECTED_RECORDS_TABLE: f"{CORRUPT_RECORD_COLUMN} string",
}


class InvoiceLoad(StreamJob):
    """Cleanses CSV files from `read_file_stream` and appends them to a typed table exactly once.

    Files are parsed the same way as in the batch load. Files with invalid headers and records with
    too many fields are quarantined without stopping the stream. Each batch is published to
    `table_path` with a single directory rename, so downstream streams can read from the table.
    """

    def __init__(self, files_df: DataFrame, folder: str) -> None:
        super().__init__(files_df, folder)
        self.table_path = f"{folder}/{INVOICES.table}"

    def result(self) -> DataFrame:
        return self._read(INVOICES.table)

    def refused_files(self) -> DataFrame:
        """Return each rejected file's `path` and a `refusal_reason` listing its header errors."""
        return self._read(_REJECTED_FILES_TABLE)

    def refused_records(self) -> DataFrame:
        """Return the `record_text` of each record with more fields than its header."""
        return self._read(_REJECTED_RECORDS_TABLE)

    def _table(self, table_name: str) -> Location:
        table_dir = Location(self.spark, f"{self.folder}/{table_name}")
        table_dir.make_folder()
        return table_dir

    def _read(self, table_name: str) -> DataFrame:
        reader = self.spark.read.schema(_TABLE_SCHEMAS[table_name]).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(literal_path(str(self._table(table_name))))

    def _append(self, table_name: str, df: DataFrame, batch_id: int) -> None:
        """Append a batch idempotently, skipping it if an interrupted run already wrote it."""
        batch_dir = self._table(table_name) / f"batch-{batch_id}"
        if not batch_dir.exists():
            temp_dir = TemporaryFolder(self.spark, f"{self.folder}/drafts", table_name)
            df.write.parquet(str(temp_dir), "append")
            temp_dir.move_to(batch_dir)
            temp_dir.keep()

    def _writer(self) -> DataStreamWriter:
        return self.stream.writeStream.foreachBatch(self._load_batch)

    def _load_batch(self, files_df: DataFrame, batch_id: int) -> None:
        files = [DataFile(*row) for row in files_df.collect()]
        valid_layouts, rejected_files = {}, []
        for layout, layout_files in (
            group_by_layout(self.spark, files) if files else {}
        ).items():
            if header_errors := describe_header_errors(layout.columns, INVOICES):
                log.warning(
                    "%d files such as %s have %s",
                    len(layout_files),
                    layout_files[0].path,
                    header_errors,
                )
                rejected_files += [(file.path, header_errors) for file in layout_files]
            else:
                valid_layouts[layout] = layout_files
        if rejected_files:
            rejected_files_df = create_literal_df(
                self.spark, rejected_files, _TABLE_SCHEMAS[_REJECTED_FILES_TABLE]
            )
            self._append(_REJECTED_FILES_TABLE, rejected_files_df, batch_id)
        if valid_layouts:
            records_df = read_export(
                self.spark, Export(INVOICES, valid_layouts)
            ).persist()
            try:
                typed_df = conform_schema(
                    filter_well_formed_records(records_df), INVOICES
                )
                self._append(INVOICES.table, typed_df, batch_id)
                if not filter_corrupt_records(records_df).isEmpty():
                    self._append(
                        _REJECTED_RECORDS_TABLE,
                        filter_corrupt_records(records_df),
                        batch_id,
                    )
            finally:
                records_df.unpersist()
