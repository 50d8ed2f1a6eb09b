"""Load CSV exports into the typed staging tables."""

from __future__ import annotations

import hashlib
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict, astuple, dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from sitetally.functions.money import sum_where
from sitetally.ledgers import ALL_LEDGERS, TEXT, LedgerSpec
from sitetally.operators.cleansing import keys
from sitetally.operators.cleansing.cells import conform_schema, count_invalid_values
from sitetally.operators.joins import union_by_name
from sitetally.session import run_concurrently, create_literal_df
from sitetally.sources.csv_files import CORRUPT_RECORD_COLUMN
from sitetally.sources.exports import (
    Export,
    read_exported_ledgers,
    find_export,
    filter_well_formed_records,
    filter_corrupt_records,
    read_export,
)
from sitetally.sources.scratch import IntermediateTables
from sitetally.sources.warehouse import DraftTable, Snapshot, Table, Warehouse

log = logging.getLogger(__name__)

TOO_MANY_CELLS = "too_many_cells"

_ACCEPTED = "none"
_LOAD_REPORT_SCHEMA = (
    "dataset string, staging_table string, rows_read bigint, rows_refused bigint, "
    "rows_loaded bigint, control_total decimal(38,2)"
)
_ITEMISED_REPORT_SCHEMA = (
    "dataset string, rows_read bigint, rows_too_long bigint, rows_bad_key bigint, "
    "rows_loaded bigint, control_total decimal(38,2), null_cells bigint"
)
_STRICT_REPORT_SCHEMA = (
    "dataset string, rows_read bigint, null_key_rows bigint, repeated_key_rows bigint, "
    "verdict string, rows_staged bigint"
)


@dataclass(frozen=True)
class CleansedExport:
    """An export's typed rows, load metrics (`totals`), corrupt record count and key violations."""

    export: Export
    typed: DraftTable
    totals: dict
    rows_too_long: int
    violations: DataFrame | None = None
    null_key_rows: int = 0
    repeated_key_rows: int = 0

    @property
    def rows_read(self) -> int:
        return self.totals["rows_loaded"] + self.rows_too_long

    @property
    def rows_bad_key(self) -> int:
        return self.null_key_rows + self.repeated_key_rows


@dataclass(frozen=True)
class LoadResult:
    """The uncommitted tables written for one export, with their load metrics."""

    tables: dict[str, Table]
    rows_read: int
    rows_too_long: int
    rows_bad_key: int
    rows_loaded: int
    control_total: Decimal
    null_cells: int

    def to_json(self) -> str:
        return json.dumps(asdict(self), default=str)

    @classmethod
    def from_json(cls, text: str) -> LoadResult:
        values = json.loads(text)
        values["tables"] = {
            name: Table(**table) for name, table in values["tables"].items()
        }
        values["control_total"] = Decimal(values["control_total"])
        return cls(**values)


def rejected_table_name(spec: LedgerSpec) -> str:
    """Return the name of the table holding the rows rejected by the latest load.

    Each row has a `refusal_reason`. Records with too many fields are stored only as `record_text`.
    """
    return f"refused_{spec.name}"


def profile_exports(spark: SparkSession, export_dir: str) -> DataFrame:
    """Count the missing and unparseable values in each column of the six exports."""
    exports = read_exported_ledgers(spark, export_dir)
    return union_by_name(
        count_invalid_values(exports[spec], spec) for spec in ALL_LEDGERS
    )


def _load_metrics(spec: LedgerSpec, is_loaded: Column) -> list[Column]:
    null_count = sum(F.count_if(is_loaded & F.isnull(name)) for name in spec.columns)
    return [
        F.count_if(is_loaded).alias("rows_loaded"),
        sum_where(is_loaded, spec.control_amount).alias("control_total"),
        null_count.alias("null_cells"),
    ]


def cleanse(
    warehouse: Warehouse, export: Export, intermediates: IntermediateTables
) -> CleansedExport:
    """Cast an export to its ledger schema, write it to a draft table and validate its keys."""
    spec = export.spec
    read_observation = Observation()
    write_observation = Observation()
    raw_df = read_export(warehouse.spark, export).observe(
        read_observation, F.count(CORRUPT_RECORD_COLUMN).alias("long")
    )
    typed_df = conform_schema(filter_well_formed_records(raw_df), spec)
    draft = DraftTable(
        warehouse,
        spec.table,
        typed_df.observe(write_observation, *_load_metrics(spec, F.lit(True))),
    )
    common_fields = (export, draft, write_observation.get, read_observation.get["long"])
    if not spec.key:
        return CleansedExport(*common_fields)
    violation_metrics = [
        F.sum(F.when(F.col("problem") == violation_type, F.col("row_count")))
        for violation_type in (keys.NULL_KEY, keys.DUPLICATE_KEY)
    ]
    violations_df, *counts = intermediates.store_and_measure(
        keys.find_key_violations(draft.rows, spec), *violation_metrics
    )
    return CleansedExport(
        *common_fields, violations_df, *(count or 0 for count in counts)
    )


def write_cleansed(warehouse: Warehouse, cleansed: CleansedExport) -> LoadResult:
    """Write an export's accepted and rejected rows to separate tables without committing them.

    If all keys are valid, the draft table is promoted as is. Otherwise a second pass partitions it
    by rejection reason.
    """
    spec = cleansed.export.spec
    rejection_reason = F.col("refusal_reason")
    metrics, rejected_dfs = cleansed.totals, []
    if cleansed.rows_bad_key:
        flagged_df = keys.with_rejection_reason(
            cleansed.typed.rows, cleansed.violations, spec
        )
        write_observation = Observation()
        flagged_df = flagged_df.observe(
            write_observation, *_load_metrics(spec, rejection_reason.isNull())
        )
        flagged_df = flagged_df.fillna(_ACCEPTED, "refusal_reason")
        partitioned_draft = DraftTable(
            warehouse, spec.table, flagged_df, "refusal_reason"
        )
        cleansed.typed.discard()
        ledger_table = partitioned_draft.adopt(refusal_reason=_ACCEPTED)
        metrics = write_observation.get
        rejected_dfs.append(
            partitioned_draft.rows.filter(rejection_reason != _ACCEPTED)
        )
    else:
        ledger_table = cleansed.typed.adopt()
    if cleansed.rows_too_long:
        corrupt_df = filter_corrupt_records(
            read_export(warehouse.spark, cleansed.export)
        )
        rejected_dfs.append(
            corrupt_df.withColumn("refusal_reason", F.lit(TOO_MANY_CELLS))
        )

    rejected_name = rejected_table_name(spec)
    rejected_schema = spec.schema.add("refusal_reason", TEXT).add(
        CORRUPT_RECORD_COLUMN, TEXT
    )
    rejected_table = (
        warehouse.write(rejected_name, union_by_name(rejected_dfs).to(rejected_schema))
        if rejected_dfs
        else Table.empty(rejected_schema)
    )
    counts = (cleansed.rows_read, cleansed.rows_too_long, cleansed.rows_bad_key)
    log.info(
        "%s: %d records read, %d too long, %d with a faulty key", spec.name, *counts
    )
    return LoadResult(
        {spec.table: ledger_table, rejected_name: rejected_table}, *counts, **metrics
    )


def _write_or_resume(snapshot: Snapshot, export: Export) -> LoadResult:
    """Write an export, unless an interrupted run wrote the same files since the last commit."""
    warehouse = snapshot.warehouse
    fingerprint = hashlib.sha256(repr(export.layouts).encode()).hexdigest()
    checkpoint_path = (
        warehouse.root
        / f"_receipts/{snapshot.version}-{export.spec.name}-{fingerprint}.json"
    )
    if checkpoint_path.exists():
        log.info("%s: already written by a stopped run", export.spec.name)
        return LoadResult.from_json(checkpoint_path.read_text())
    with IntermediateTables() as intermediates:
        result = write_cleansed(warehouse, cleanse(warehouse, export, intermediates))
    checkpoint_path.create(result.to_json())
    return result


def _commit(snapshot: Snapshot, results: Sequence[LoadResult]) -> None:
    snapshot.commit(
        {name: table for result in results for name, table in result.tables.items()}
    )


def _load(
    warehouse: Warehouse,
    export_dir: str,
    specs: Sequence[LedgerSpec],
    on_start: Callable[[LedgerSpec], None] | None = None,
) -> dict[LedgerSpec, LoadResult]:
    spark = warehouse.spark
    snapshot = warehouse.snapshot()

    def load_export(export: Export) -> LoadResult:
        if on_start:
            on_start(export.spec)
        return _write_or_resume(snapshot, export)

    results = run_concurrently(
        spark, load_export, [find_export(spark, export_dir, spec) for spec in specs]
    )
    _commit(snapshot, results)
    return dict(zip(specs, results))


def load_ledgers(
    warehouse: Warehouse,
    export_dir: str,
    specs: Sequence[LedgerSpec] = ALL_LEDGERS,
    on_start: Callable[[LedgerSpec], None] | None = None,
) -> DataFrame:
    """Overwrite the staging tables with an export and return load metrics for each table.

    All file headers are validated before anything is written. Blank lines are skipped and short
    records are padded. Records with too many fields, or a null or duplicate primary key, are
    quarantined with a rejection reason. The tables are committed atomically at the end; after an
    interruption, repeating the call resumes with the ledgers that were not yet written.

    Args:
        specs: The ledgers to overwrite.
        on_start: Callback invoked before each ledger is loaded. It can cancel the load by raising.
    """
    report_rows = [
        (
            spec.name,
            spec.table,
            result.rows_read,
            result.rows_read - result.rows_loaded,
            result.rows_loaded,
            result.control_total,
        )
        for spec, result in _load(warehouse, export_dir, specs, on_start).items()
    ]
    return create_literal_df(warehouse.spark, report_rows, _LOAD_REPORT_SCHEMA)


def load_and_itemise(warehouse: Warehouse, export_dir: str) -> DataFrame:
    """Load like `load_ledgers`, reporting rejected rows by reason and the count of loaded nulls."""
    results = _load(warehouse, export_dir, ALL_LEDGERS)
    report_rows = [
        (spec.name, *astuple(result)[1:]) for spec, result in results.items()
    ]
    return create_literal_df(warehouse.spark, report_rows, _ITEMISED_REPORT_SCHEMA)


def write_staging(warehouse: Warehouse, export_dir: str, spec: LedgerSpec) -> int:
    """Overwrite one staging table with its export and return the number of rows loaded."""
    return _load(warehouse, export_dir, [spec])[spec].rows_loaded


def strict_load(warehouse: Warehouse, export_dir: str) -> DataFrame:
    """Load all six ledgers, or none of them if any record would be rejected.

    Returns one row per dataset, with a `verdict` of `LOADED` or `REFUSED`.
    """
    spark = warehouse.spark
    snapshot = warehouse.snapshot()
    exports = [find_export(spark, export_dir, spec) for spec in ALL_LEDGERS]
    with IntermediateTables() as intermediates:
        cleansed_exports = run_concurrently(
            spark, lambda export: cleanse(warehouse, export, intermediates), exports
        )

    def reject_export(cleansed: CleansedExport) -> int:
        cleansed.typed.discard()
        if cleansed.rows_too_long:
            log.error(
                "%s: %d records too long",
                cleansed.export.spec.name,
                cleansed.rows_too_long,
            )
        return snapshot.ledger_or_empty(cleansed.export.spec).count()

    if any(
        cleansed.rows_bad_key or cleansed.rows_too_long for cleansed in cleansed_exports
    ):
        status, staged_counts = "REFUSED", run_concurrently(
            spark, reject_export, cleansed_exports
        )
    else:
        results = [write_cleansed(warehouse, cleansed) for cleansed in cleansed_exports]
        _commit(snapshot, results)
        status, staged_counts = "LOADED", [result.rows_loaded for result in results]
    report_rows = [
        (
            spec.name,
            cleansed.rows_read,
            cleansed.null_key_rows,
            cleansed.repeated_key_rows,
            status,
            count,
        )
        for spec, cleansed, count in zip(ALL_LEDGERS, cleansed_exports, staged_counts)
    ]
    return create_literal_df(spark, report_rows, _STRICT_REPORT_SCHEMA)
