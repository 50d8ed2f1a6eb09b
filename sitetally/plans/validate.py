"""Validate the staged ledgers against the rules and write the results."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame

from sitetally.operators.rules import summary
from sitetally.operators.rules.commercial import commercial_rules
from sitetally.operators.rules.rule import Rule
from sitetally.operators.views.totals import with_materialized_billing
from sitetally.settings import Settings
from sitetally.sources.scratch import IntermediateTables
from sitetally.sources.warehouse import Snapshot, Warehouse

log = logging.getLogger(__name__)

SUMMARY_TABLE = "exceptions_summary"
LOG_TABLE = "exception_log"


def write_exception_summary(snapshot: Snapshot, summary_df: DataFrame) -> DataFrame:
    """Overwrite the summary table, keeping only the latest run, and return it."""
    table = snapshot.warehouse.write(SUMMARY_TABLE, summary_df)
    return snapshot.commit({SUMMARY_TABLE: table}).read(SUMMARY_TABLE).orderBy("id")


def _log_results(summary_df: DataFrame) -> None:
    for failure in summary.failed_rules(summary_df).collect():
        log.info("%s rule %s failed: %d violations, %s crore", *failure)
    totals = summary.run_totals(summary_df).first()
    log.info("Run of %s: %d rules passed, %d failed, %s crore exposed", *totals)


def validate(
    warehouse: Warehouse, settings: Settings, rules: Sequence[Rule] | None = None
) -> DataFrame:
    """Evaluate the rules (the commercial rules by default), then write and return the summary.

    Failed rules are logged but do not fail the job.
    """
    snapshot = warehouse.snapshot()
    rules = rules or commercial_rules(settings)
    summary_df = summary.exception_summary(snapshot.ledgers(), settings, rules)
    committed_df = write_exception_summary(snapshot, summary_df)
    _log_results(committed_df)
    return committed_df


def log_exceptions(
    warehouse: Warehouse, settings: Settings, rules: Sequence[Rule] | None = None
) -> DataFrame:
    """Write all violations to the exception log under the run date and return that date's rows.

    Rerunning a date overwrites its rows. Other run dates are preserved.
    """
    snapshot = warehouse.snapshot()
    with IntermediateTables() as intermediates:
        # Custom rules may need order columns that the materialized billing table omits.
        ledgers = (
            snapshot.ledgers()
            if rules
            else with_materialized_billing(snapshot.ledgers(), intermediates)
        )
        violations_df = summary.exception_log(
            ledgers, settings, rules or commercial_rules(settings)
        )
        log_table = warehouse.write(
            LOG_TABLE, violations_df, label=settings.as_of.isoformat()
        )
    snapshot.commit({LOG_TABLE: log_table.added_to(snapshot.tables.get(LOG_TABLE))})
    return warehouse.open(log_table)
