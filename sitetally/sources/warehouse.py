"""Job output storage: versioned Parquet tables with atomic multi-table commits.

Overwriting Parquet in place deletes a table before its replacement exists. Instead, each write goes
to a new directory, and a numbered manifest in `_commits` then lists the current directories of all
tables. A job that fails before committing changes nothing, and a job can read a table it replaces.
Committed directories are never deleted. A warehouse should have only one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Collection, Mapping
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sitetally.ledgers import Ledgers, LedgerSpec
from sitetally.sources.files import (
    COMPACT_CODEC,
    Location,
    TemporaryFolder,
    literal_path,
)


class MissingTable(LookupError):
    """Raised when reading a table that has not been committed yet."""


@dataclass(frozen=True)
class Table:
    """Metadata describing a table's schema and data locations.

    Attributes:
        schema: The table's schema as JSON.
        parts: Parquet directories by label, as warehouse-relative paths or fully qualified URIs.
        version: The commit that last changed the table; 0 until it is committed.
    """

    schema: dict
    parts: dict[str, str]
    version: int = 0

    @classmethod
    def empty(cls, schema: StructType) -> Table:
        return cls(schema.jsonValue(), {})

    def added_to(self, base_table: Table | None) -> Table:
        """Merge this table's parts with those of `base_table`, replacing matching labels."""
        return replace(
            self, parts={**(base_table.parts if base_table else {}), **self.parts}
        )

    def only(self, labels: Collection[str]) -> Table:
        """Return a copy containing only the parts with the given labels."""
        return replace(
            self,
            parts={
                label: path for label, path in self.parts.items() if label in labels
            },
        )

    def labelled(self, label: str) -> Table:
        """Return a copy of a single-part table with its part relabelled."""
        return replace(self, parts={label: path for path in self.parts.values()})


@dataclass(frozen=True)
class Snapshot:
    """A view of all tables as of one commit, isolated from later commits."""

    warehouse: Warehouse
    version: int
    tables: dict[str, Table]

    def read(self, name: str) -> DataFrame:
        if name not in self.tables:
            raise MissingTable(f"No table {name} in {self.warehouse.root}")
        return self.warehouse.open(self.tables[name])

    def folders(self, name: str) -> list[str]:
        """Return a table's Parquet directories, for tools that read them directly."""
        return list(self.warehouse.locate(self.tables[name]).parts.values())

    def ledgers(self) -> Ledgers:
        return Ledgers(lambda spec: self.read(spec.table))

    def ledger_or_empty(self, spec: LedgerSpec) -> DataFrame:
        """Read a staging table, or return an empty DataFrame if it has not been loaded yet."""
        return self.warehouse.open(
            self.tables.get(spec.table, Table.empty(spec.schema))
        )

    def commit(self, tables: Mapping[str, Table]) -> Snapshot:
        """Atomically replace the given tables. Fails if this snapshot is no longer the latest."""
        version = self.version + 1
        updated_tables = {
            name: replace(table, version=version) for name, table in tables.items()
        }
        new_snapshot = Snapshot(self.warehouse, version, self.tables | updated_tables)
        self.warehouse.record(new_snapshot)
        return new_snapshot


class Warehouse:
    """A directory of named, versioned tables."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = Location(spark, root)
        self._listeners: list[Callable[[Snapshot], None]] = []

    def write(self, name: str, rows: DataFrame, label: str = "all") -> Table:
        """Write rows as a new table part, which is not visible to readers until committed."""
        relative_path = f"{name}/{label}-{uuid.uuid4().hex}"
        rows.write.option("compression", COMPACT_CODEC).parquet(
            f"{self.root}/{relative_path}"
        )
        return Table(rows.schema.jsonValue(), {label: relative_path})

    def locate(self, table: Table) -> Table:
        """Return a copy of the table with each part resolved to a fully qualified URI."""
        parts = table.parts.items()
        resolved_parts = {
            label: path if ":/" in path else f"{self.root}/{path}"
            for label, path in parts
        }
        return replace(table, parts=resolved_parts)

    def open(self, table: Table) -> DataFrame:
        """Read a table, whether or not it has been committed."""
        schema = StructType.fromJson(table.schema).toNullable()
        if not table.parts:
            return self.spark.range(0).select().to(schema)
        paths = map(literal_path, self.locate(table).parts.values())
        return self.spark.read.schema(schema).parquet(*paths)

    def read(self, name: str) -> DataFrame:
        """Read the latest committed version of a table."""
        return self.snapshot().read(name)

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return the snapshot at the given version, or the latest one by default."""
        version = self._latest_version() if version is None else version
        manifest = json.loads(self._commit_file(version).read_text()) if version else {}
        return Snapshot(
            self, version, {name: Table(**entry) for name, entry in manifest.items()}
        )

    def record(self, snapshot: Snapshot) -> None:
        """Write a snapshot's manifest, making it the current version."""
        manifest = {name: asdict(table) for name, table in snapshot.tables.items()}
        try:
            self._commit_file(snapshot.version).create(json.dumps(manifest))
        except FileExistsError:
            message = f"Another job has changed {self.root} since this one began; run it again"
            raise FileExistsError(message) from None
        for listener in self._listeners:
            listener(snapshot)

    def on_commit(self, listener: Callable[[Snapshot], None]) -> None:
        """Register a listener to be called after each commit made through this instance."""
        self._listeners.append(listener)

    def _commit_file(self, version: int) -> Location:
        return self.root / f"_commits/{version:010d}.json"

    def _latest_version(self) -> int:
        """Find the latest version by exponential search.

        Versions are contiguous, so there is no need to list the commit directory.
        """

        def is_unused(version: int) -> bool:
            return not self._commit_file(version).exists()

        upper_bound = 1
        while not is_unused(upper_bound):
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound), True, lo=upper_bound // 2, key=is_unused
        )


class DraftTable:
    """Uncommitted data written to a warehouse, to be kept as a table or discarded later.

    Args:
        partition_cols: String columns to partition by. Their values are stored in subdirectory
            names rather than in the data files.
    """

    def __init__(
        self, warehouse: Warehouse, name: str, rows: DataFrame, *partition_cols: str
    ) -> None:
        self._folder = TemporaryFolder(
            warehouse.spark, f"{warehouse.root}/{name}", "all"
        )
        self._relative = str(self._folder).removeprefix(f"{warehouse.root}/")
        self._schema = rows.drop(*partition_cols).schema
        writer = rows.write.option("compression", COMPACT_CODEC)
        writer.parquet(str(self._folder), "append", list(partition_cols))
        reader = warehouse.spark.read.schema(rows.schema)
        self.rows = reader.parquet(literal_path(str(self._folder)))

    def adopt(self, **partition_values: str) -> Table:
        """Retain all files and return the partition with the given values as a table."""
        self._folder.keep()
        partition_path = "".join(
            f"/{name}={value}" for name, value in partition_values.items()
        )
        if not self._folder.at(f"{self._folder}{partition_path}").exists():
            return Table.empty(self._schema)
        return Table(self._schema.jsonValue(), {"all": self._relative + partition_path})

    def discard(self) -> None:
        self._folder.remove()
