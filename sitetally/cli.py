"""Command-line interface with one subcommand per job."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields, replace
from datetime import date
from decimal import Decimal, InvalidOperation

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from sitetally.ledgers import INVOICES, ORDERS
from sitetally.operators.audit import queries as audit
from sitetally.operators.models import queries as models
from sitetally.operators.reports import queries as reports
from sitetally.operators.rules import queries as rules
from sitetally.operators.rules.commercial import commercial_rules
from sitetally.operators.rules.optional import optional_rules
from sitetally.operators.views import queries as views
from sitetally.plans.catalog import Catalog
from sitetally.plans.close import PeriodClosed, close_month, read_close
from sitetally.plans.cost_model import refresh_unified_cost
from sitetally.plans.dashboards import refresh_dashboards
from sitetally.plans.full_run import run_cost_control
from sitetally.plans.load import (
    load_and_itemise,
    load_ledgers,
    profile_exports,
    strict_load,
)
from sitetally.plans.preview import preview_changes, preview_exceptions, preview_risk
from sitetally.plans.update import incremental_load, merge_invoices
from sitetally.plans.validate import log_exceptions, validate
from sitetally.session import session_builder, size_shuffles
from sitetally.settings import Settings
from sitetally.sources.csv_files import ONE_LINE_RECORDS_CONF_KEY, write_csv
from sitetally.sources.exports import HeaderError, read_exported_ledgers
from sitetally.sources.files import Location
from sitetally.sources.tables import get_staged_size_bytes, read_staged_ledgers
from sitetally.sources.warehouse import MissingTable, Warehouse
from sitetally.streaming.alerts import EarlyInvoiceAlerts, OverInvoicedAlerts
from sitetally.streaming.feeds import read_file_stream, read_table_stream
from sitetally.streaming.invoices import InvoiceDedup, InvoiceTotals, MonthlySpend
from sitetally.streaming.jobs import StreamJob
from sitetally.streaming.load import InvoiceLoad

log = logging.getLogger(__name__)

Command = Callable[[SparkSession, Namespace], DataFrame]

REPORTS = {
    name: query
    for module in (views, rules, reports, audit, models)
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}
PREVIEWS = {"risk": preview_risk, "exceptions": preview_exceptions}
STREAMS = ("load", "dedup", "totals", "monthly-spend", "over-invoiced", "before-order")
THRESHOLDS = [
    setting.name for setting in fields(Settings) if isinstance(setting.default, Decimal)
]
_MAX_COLUMN_WIDTH = 200
_INPUT_ERRORS = (
    FileExistsError,
    FileNotFoundError,
    HeaderError,
    MissingTable,
    PeriodClosed,
)


class CommandError(Exception):
    """Raised when a command cannot be completed."""


def _settings(options: Namespace) -> Settings:
    overrides = {
        setting.name: getattr(options, setting.name) for setting in fields(Settings)
    }
    return Settings(
        **{name: value for name, value in overrides.items() if value is not None}
    )


def _run(spark: SparkSession, options: Namespace) -> DataFrame:
    """Load the exports, apply the commercial rules and store their summary."""
    return run_cost_control(
        spark, options.exports, options.warehouse, _settings(options)
    )


def _close(spark: SparkSession, options: Namespace) -> DataFrame:
    """Apply a month's export, validate and report, and publish it all as one dated close."""
    return close_month(spark, options.exports, options.warehouse, _settings(options))


def _profile(spark: SparkSession, options: Namespace) -> DataFrame:
    """Count the missing and unreadable cells of the exports, without loading them."""
    return profile_exports(spark, options.exports)


def _load(spark: SparkSession, options: Namespace) -> DataFrame:
    """Replace the staging tables with the exports."""
    warehouse = Warehouse(spark, options.warehouse)
    if not options.strict:
        return (load_and_itemise if options.itemise else load_ledgers)(
            warehouse, options.exports
        )
    report = strict_load(warehouse, options.exports)
    if report.first().verdict == "REFUSED":
        report.show(truncate=False)
        raise CommandError("The export has faulty keys or records; nothing was loaded")
    return report


def _preview(spark: SparkSession, options: Namespace) -> DataFrame:
    """Show how a later export would move risks or violations, without applying it."""
    after = _settings(options)
    before = replace(after, as_of=options.since or after.as_of)
    staged = read_staged_ledgers(spark, options.warehouse)
    return PREVIEWS[options.topic](
        staged, read_exported_ledgers(spark, options.exports), before, after
    )


def _audit_trail(spark: SparkSession, options: Namespace) -> DataFrame:
    """List every value that a later export would overwrite, without applying it."""
    staged = read_staged_ledgers(spark, options.warehouse)
    return preview_changes(staged, read_exported_ledgers(spark, options.exports))


def _upsert(spark: SparkSession, options: Namespace) -> DataFrame:
    """Upsert a later export into the five keyed ledgers."""
    return incremental_load(Warehouse(spark, options.warehouse), options.exports)


def _merge_invoices(spark: SparkSession, options: Namespace) -> DataFrame:
    """Merge a later invoice export into the staged invoices."""
    return merge_invoices(Warehouse(spark, options.warehouse), options.exports)


def _refresh_cost(spark: SparkSession, options: Namespace) -> DataFrame:
    """Apply a later export to all six ledgers and to the stored cost model."""
    return refresh_unified_cost(Warehouse(spark, options.warehouse), options.exports)


def _validate(spark: SparkSession, options: Namespace) -> DataFrame:
    """Apply the rules to the staged ledgers and store their summary."""
    warehouse = Warehouse(spark, options.warehouse)
    settings = _settings(options)
    active_rules = commercial_rules(settings) + (
        optional_rules(settings) if options.all_rules else []
    )
    if options.log:
        log_exceptions(warehouse, settings, active_rules)
    return validate(warehouse, settings, active_rules)


def _dashboards(spark: SparkSession, options: Namespace) -> DataFrame:
    """Replace the nine dashboard datasets."""
    return refresh_dashboards(Warehouse(spark, options.warehouse), _settings(options))


def _sql(spark: SparkSession, options: Namespace) -> DataFrame:
    """Answer a query over the stored tables and the nine views."""
    return Catalog(Warehouse(spark, options.warehouse), _settings(options)).sql(
        options.query
    )


def _tables(spark: SparkSession, options: Namespace) -> DataFrame:
    """List the Parquet folders that each stored table consists of, now or in a close."""
    warehouse = Warehouse(spark, options.warehouse)
    snapshot = (
        read_close(warehouse, options.close) if options.close else warehouse.snapshot()
    )
    rows = [
        (name, folder)
        for name in sorted(snapshot.tables)
        for folder in snapshot.folders(name)
    ]
    return spark.createDataFrame(rows, "table string, folder string")


def _report(spark: SparkSession, options: Namespace) -> DataFrame:
    """Compute one view, rule, report, audit listing or model from the staged ledgers."""
    query = REPORTS[options.name]
    if "settings" in inspect.signature(query).parameters:
        return query(spark, options.warehouse, settings=_settings(options))
    return query(spark, options.warehouse)


def _create_stream_job(spark: SparkSession, options: Namespace) -> StreamJob:
    files_per_batch = options.files_per_batch
    if options.job == "load":
        return InvoiceLoad(
            read_file_stream(spark, options.inbox, files_per_batch), options.folder
        )
    invoices = read_table_stream(spark, options.inbox, INVOICES, files_per_batch)
    if options.job == "dedup":
        return InvoiceDedup(invoices, options.folder)
    if options.job == "totals":
        return InvoiceTotals(invoices, options.folder)
    if options.against is None:
        raise CommandError(f"The {options.job} stream needs --against")
    if options.job == "before-order":
        orders = read_table_stream(spark, options.against, ORDERS, files_per_batch)
        return EarlyInvoiceAlerts(invoices, orders, options.folder)
    ledgers = read_staged_ledgers(spark, options.against)
    if options.job == "monthly-spend":
        return MonthlySpend(invoices, ledgers.budget, options.folder)
    return OverInvoicedAlerts(invoices, ledgers.orders, options.folder)


def _stream(spark: SparkSession, options: Namespace) -> DataFrame:
    """Process the invoice files that have arrived since the last run."""
    job = _create_stream_job(spark, options)
    job.state_partitions = options.state_partitions
    if options.every:
        job.start(options.every).awaitTermination()
    else:
        job.catch_up()
    return job.result()


def _decimal(text: str) -> Decimal:
    try:
        return Decimal(text)
    except InvalidOperation:
        raise ArgumentTypeError(f"{text!r} is not a number") from None


def _build_parser() -> ArgumentParser:
    csv_format, warehouse, settings, output = (
        ArgumentParser(add_help=False) for _ in range(4)
    )
    one_line_help = "no cell holds a line break, so many tasks can read one file"
    csv_format.add_argument(
        "--one-line-records", action="store_true", help=one_line_help
    )
    exports = ArgumentParser(add_help=False, parents=[csv_format])
    exports.add_argument("exports", help="the folder with the CSV exports")
    warehouse.add_argument("warehouse", help="the folder with the stored tables")
    settings.add_argument(
        "--as-of", type=date.fromisoformat, help="the run date; today by default"
    )
    settings.add_argument(
        "--overdue-cutoff", type=date.fromisoformat, help="the run date by default"
    )
    settings.add_argument(
        "--material-codes", nargs="+", metavar="CODE", help="or how they begin"
    )
    for name in THRESHOLDS:
        help_text = f"{getattr(Settings, name)} by default"
        settings.add_argument(
            f"--{name.replace('_', '-')}", type=_decimal, metavar="N", help=help_text
        )
    output.add_argument(
        "--csv", metavar="FOLDER", help="write the whole result to a new folder"
    )
    output.add_argument(
        "--show", type=int, default=60, metavar="N", help="print so many rows"
    )

    parser = ArgumentParser(
        prog="sitetally", description="Cost control for construction projects."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, command: Command, *parents: ArgumentParser
    ) -> ArgumentParser:
        doc = command.__doc__
        subparser = subparsers.add_parser(
            name, parents=[*parents, output], help=doc, description=doc
        )
        subparser.set_defaults(command=command)
        return subparser

    add_command("run", _run, exports, warehouse, settings)
    close_cmd = add_command("close", _close, warehouse, settings, csv_format)
    close_cmd.add_argument(
        "--exports", help="the folder with the month's CSV exports, if any"
    )
    add_command("profile", _profile, exports)
    load_cmd = add_command("load", _load, exports, warehouse)
    load_cmd.add_argument(
        "--strict", action="store_true", help="load nothing if any record is faulty"
    )
    load_cmd.add_argument(
        "--itemise", action="store_true", help="count the refusals by their cause"
    )
    preview_cmd = add_command("preview", _preview, exports, warehouse, settings)
    preview_cmd.add_argument("topic", choices=list(PREVIEWS))
    preview_cmd.add_argument(
        "--since", type=date.fromisoformat, help="the date of the staged ledgers"
    )
    add_command("audit-trail", _audit_trail, exports, warehouse)
    add_command("upsert", _upsert, exports, warehouse)
    add_command("merge-invoices", _merge_invoices, exports, warehouse)
    add_command("refresh-cost", _refresh_cost, exports, warehouse)
    validate_cmd = add_command("validate", _validate, warehouse, settings)
    validate_cmd.add_argument(
        "--all-rules", action="store_true", help="add the optional rules"
    )
    validate_cmd.add_argument(
        "--log", action="store_true", help="store every violation too"
    )
    add_command("dashboards", _dashboards, warehouse, settings)
    add_command("sql", _sql, warehouse, settings).add_argument("query")
    tables_cmd = add_command("tables", _tables, warehouse)
    tables_cmd.add_argument(
        "--close", type=date.fromisoformat, metavar="DATE", help="of this close"
    )
    report_cmd = add_command("report", _report, warehouse, settings)
    report_cmd.add_argument(
        "name", choices=sorted(REPORTS), metavar="name", help="one of %(choices)s"
    )
    stream_cmd = add_command("stream", _stream, csv_format)
    stream_cmd.add_argument("job", choices=STREAMS)
    stream_cmd.add_argument(
        "inbox", help="where invoice files arrive: CSV for load, otherwise Parquet"
    )
    stream_cmd.add_argument(
        "folder", help="where the job keeps its progress and its result"
    )
    stream_cmd.add_argument(
        "--against", help="the warehouse; for before-order, the orders' inbox"
    )
    stream_cmd.add_argument(
        "--every", metavar="INTERVAL", help="keep running, as in '5 minutes'"
    )
    stream_cmd.add_argument(
        "--files-per-batch", type=int, metavar="N", help="all new ones by default"
    )
    stream_cmd.add_argument(
        "--state-partitions", type=int, metavar="N", help="fixed by the first run"
    )
    return parser


def _create_spark_session(options: Namespace) -> SparkSession:
    """Create the Spark session, sizing shuffles to the exports and ledgers for batch commands."""
    spark = session_builder().getOrCreate()
    if vars(options).get("one_line_records"):
        spark.conf.set(ONE_LINE_RECORDS_CONF_KEY, "true")
    export_bytes = (
        Location(spark, options.exports).size() if vars(options).get("exports") else 0
    )
    staged_bytes = (
        get_staged_size_bytes(spark, options.warehouse) if "warehouse" in options else 0
    )
    if export_bytes or staged_bytes:
        size_shuffles(spark, export_bytes + staged_bytes)
    return spark


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code. Rule violations are not errors and still exit 0."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("sitetally").setLevel(logging.INFO)
    try:
        result = options.command(_create_spark_session(options), options)
    except (CommandError, *_INPUT_ERRORS) as error:
        log.error("%s", error)
        return 1
    except AnalysisException as error:
        log.error("%s", str(error).strip().splitlines()[0])
        return 1
    if options.csv:
        write_csv(result, options.csv)
    else:
        result.show(options.show, truncate=_MAX_COLUMN_WIDTH)
    return 0
