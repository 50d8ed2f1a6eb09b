"""Test validation, the exception log, dashboards and published views on the boundary ledgers."""

import logging

import pytest

from sitetally.ledgers import ACCRUALS, ALL_LEDGERS
from sitetally.operators.reports import queries as reports
from sitetally.operators.rules.optional import accrual_missing_reversal
from sitetally.operators.rules.summary import exception_movement
from sitetally.plans.catalog import VIEW_CONTROL_COLUMNS, Catalog
from sitetally.plans.dashboards import PAGES, refresh_dashboards
from sitetally.plans.load import write_staging
from sitetally.plans.validate import LOG_TABLE, SUMMARY_TABLE, log_exceptions, validate
from sitetally.settings import JULY_CLOSE, JUNE_CLOSE
from sitetally.sources.warehouse import MissingTable, Warehouse
from tests.builders import write_exports
from tests.compare import collect_multiset


def test_validate_overwrites_summary_and_logs_failures(staged, caplog):
    validate(staged, JULY_CLOSE)
    with caplog.at_level(logging.INFO, "sitetally"):
        validate(staged, JUNE_CLOSE)
    assert collect_multiset(staged.read(SUMMARY_TABLE).select("run_date")) == {
        (JUNE_CLOSE.as_of,): 9
    }
    assert (
        "PO rule po_over_invoiced failed: 1 violations, 0.50 crore" in caplog.messages
    )
    assert (
        "Run of 2024-06-30: 0 rules passed, 9 failed, 97.00 crore exposed"
        in caplog.messages
    )


def test_validate_raises_when_staging_tables_are_missing(warehouse):
    with pytest.raises(MissingTable):
        validate(warehouse, JUNE_CLOSE)


def test_rerun_overwrites_exception_log_only_for_its_run_date(staged):
    assert log_exceptions(staged, JUNE_CLOSE).count() == 16
    july_count = log_exceptions(staged, JULY_CLOSE).count()
    log_exceptions(staged, JUNE_CLOSE, [accrual_missing_reversal(JUNE_CLOSE)])
    counts_by_date = collect_multiset(staged.read(LOG_TABLE).select("run_date"))
    assert counts_by_date == {(JUNE_CLOSE.as_of,): 1, (JULY_CLOSE.as_of,): july_count}


def test_exception_movement_compares_two_logged_runs(staged):
    june_log, july_log = (
        log_exceptions(staged, settings) for settings in (JUNE_CLOSE, JULY_CLOSE)
    )
    changed_df = exception_movement(june_log, july_log).filter("movement <> 'same'")
    newly_overdue = dict.fromkeys(["I2", "I12", "AC1", "AC3"], "new")
    assert dict(changed_df.select("record_id", "movement").collect()) == newly_overdue


def test_materialized_dashboard_datasets_match_source_queries(
    spark, staged, boundary_dir
):
    refresh_dashboards(staged, JULY_CLOSE)
    assert refresh_dashboards(staged, JUNE_CLOSE).count() == 9
    for name in (name for datasets in PAGES.values() for name in datasets):
        expected = getattr(reports, name)(spark, boundary_dir)
        assert staged.read(name).dtypes == expected.dtypes
        assert collect_multiset(staged.read(name)) == collect_multiset(expected)


def test_catalog_exposes_tables_views_and_results_to_sql(spark, staged):
    validate(staged, JUNE_CLOSE)
    catalog = Catalog(staged, JUNE_CLOSE)
    table_names = [
        *VIEW_CONTROL_COLUMNS,
        *(spec.table for spec in ALL_LEDGERS),
        SUMMARY_TABLE,
    ]
    assert all(map(spark.catalog.tableExists, table_names))
    highest_risk_df = catalog.sql(
        "SELECT project_id, currency FROM vw_portfolio_risk "
        "JOIN stg_project_master USING (project_id) WHERE risk_rank = 1"
    )
    assert highest_risk_df.collect() == [("P1", "INR")]


def test_views_refresh_after_reload(spark, staged, tmp_path):
    catalog = Catalog(staged, JUNE_CLOSE)
    total_accrued_sql = "SELECT sum(total_accrued) FROM vw_unified_cost"

    write_staging(
        staged, write_exports(tmp_path / "a", accruals="A,P1,CIV,,,7,,\n"), ACCRUALS
    )
    assert spark.sql(total_accrued_sql).first()[0] == 7

    other_writer = Warehouse(spark, str(staged.root))
    write_staging(
        other_writer,
        write_exports(tmp_path / "b", accruals="A,P1,CIV,,,8,,\n"),
        ACCRUALS,
    )
    assert catalog.sql(total_accrued_sql).first()[0] == 8


def test_catalogs_in_same_session_use_their_own_settings(staged):
    june_catalog = Catalog(staged, JUNE_CLOSE)
    july_catalog = Catalog(staged, JULY_CLOSE)
    max_overdue_sql = "SELECT max(days_overdue) FROM vw_invoice_aging"
    assert [
        catalog.sql(max_overdue_sql).first()[0]
        for catalog in (june_catalog, july_catalog)
    ] == [91, 122]
