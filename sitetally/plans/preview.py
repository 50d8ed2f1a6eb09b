"""Dry runs that preview what an export would change before it is applied to any table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from sitetally.ledgers import ALL_LEDGERS, CONTRACTS, COST_LEDGERS, Ledgers, LedgerSpec
from sitetally.operators.audit.trail import find_overwritten_values
from sitetally.operators.cleansing.merging import get_accepted_rows, preview_upsert
from sitetally.operators.joins import union_by_name
from sitetally.operators.reports.portfolio import risk_movement
from sitetally.operators.rules.commercial import commercial_rules
from sitetally.operators.rules.summary import exception_log, exception_movement
from sitetally.operators.views.risk import portfolio_risk
from sitetally.operators.views.totals import with_materialized_billing
from sitetally.session import run_concurrently
from sitetally.settings import Settings
from sitetally.sources.scratch import IntermediateTables


def preview_risk(
    staged: Ledgers, exports: Ledgers, before: Settings, after: Settings
) -> DataFrame:
    """Preview how the export would change each project's risk."""
    specs = [spec for spec in ALL_LEDGERS if spec is not CONTRACTS]
    states = [(staged, before), (preview_upsert(staged, exports, specs), after)]
    spark = staged.projects.sparkSession
    return risk_movement(
        *run_concurrently(spark, lambda state: portfolio_risk(*state), states)
    )


def preview_exceptions(
    staged: Ledgers, exports: Ledgers, before: Settings, after: Settings
) -> DataFrame:
    """Return the commercial rule violations that the export would introduce, change or resolve."""

    def build_exception_log(ledgers: Ledgers, settings: Settings) -> DataFrame:
        ledgers_with_billing = with_materialized_billing(ledgers, IntermediateTables())
        return exception_log(ledgers_with_billing, settings, commercial_rules(settings))

    states = [(staged, before), (preview_upsert(staged, exports, COST_LEDGERS), after)]
    spark = staged.invoices.sparkSession
    return exception_movement(
        *run_concurrently(spark, lambda state: build_exception_log(*state), states)
    )


def preview_changes(staged: Ledgers, exports: Ledgers) -> DataFrame:
    """Return an audit trail of every staged value that a raw export would overwrite."""

    def diff_ledger(spec: LedgerSpec) -> DataFrame:
        return find_overwritten_values(
            staged[spec], get_accepted_rows(exports[spec], spec), spec
        )

    return union_by_name(
        run_concurrently(staged.projects.sparkSession, diff_ledger, ALL_LEDGERS)
    )
