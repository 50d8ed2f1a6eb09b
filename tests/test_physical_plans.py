"""Test the physical plan properties that determine whether queries scale to large ledgers."""

import re

import pytest

from sitetally.cli import REPORTS
from sitetally.ledgers import ALL_LEDGERS
from sitetally.operators.cleansing.cells import conform_schema
from sitetally.operators.reports import queries as reports
from sitetally.operators.rules import queries as rules
from sitetally.operators.views import queries as views
from sitetally.plans.catalog import register_views
from sitetally.settings import JUNE_CLOSE
from sitetally.sources.tables import read_raw_ledgers, read_staged_ledgers


@pytest.fixture
def plan(spark, boundary_dir, no_broadcast, configure, capsys):
    configure("spark.sql.maxMetadataStringLength", "10000")

    def explain_query(query, **options):
        query(spark, boundary_dir, **options).explain()
        return capsys.readouterr().out

    return explain_query


def find_file_scans(plan_text, table):
    return [
        line for line in plan_text.splitlines() if "FileScan" in line and table in line
    ]


@pytest.mark.parametrize(
    "query", [query for query in REPORTS.values() if "models" not in query.__module__]
)
def test_plan_has_no_python_udfs_or_cartesian_joins(plan, query):
    assert not re.search(
        "Python|Pandas|Arrow|CartesianProduct|NestedLoopJoin", plan(query)
    )


@pytest.mark.parametrize(
    "query, invoice_scans",
    [
        (views.unified_cost, 2),
        (views.cashflow_projection, 2),
        (reports.risk_matrix, 2),
        (reports.monthly_cost_curve, 1),
        (reports.contract_vs_budget, 0),
        (rules.run_totals, 2),
        (rules.custom_rule_summary, 4),
        (reports.earned_value, 1),
        (reports.contract_account, 1),
    ],
)
def test_plan_has_no_redundant_invoice_scans(plan, query, invoice_scans):
    plan_text = plan(query)
    assert len(find_file_scans(plan_text, "stg_vendor_invoices")) == invoice_scans
    assert "BroadcastExchange" not in plan_text


def test_portfolio_risk_view_reuses_scans(plan, configure):
    def read_portfolio_risk_view(spark, data_dir):
        register_views(read_staged_ledgers(spark, data_dir), JUNE_CLOSE)
        return spark.table("vw_portfolio_risk")

    configure("spark.sql.adaptive.enabled", "false")
    assert (
        len(find_file_scans(plan(read_portfolio_risk_view), "stg_vendor_invoices")) == 2
    )


def test_unified_cost_shuffles_each_ledger_once_by_budget_line(plan):
    assert plan(views.unified_cost).count("Exchange hashpartitioning(project_id") == 5


def test_po_totals_prunes_invoice_scan_to_two_columns(plan):
    (scan,) = find_file_scans(plan(views.po_totals), "stg_vendor_invoices")
    assert "ReadSchema: struct<po_number:string,invoice_amount:decimal(18,2)>" in scan


def test_filters_are_pushed_down_to_scans(plan):
    (overdue_scan,) = find_file_scans(
        plan(rules.invoice_overdue_unpaid), "stg_vendor_invoices"
    )
    assert "EqualTo(payment_status,Unpaid)" in overdue_scan
    assert "LessThan(due_date,2024-06-30)" in overdue_scan
    detail_plan = plan(reports.cost_detail, projects=["P1"])
    for table in (
        "budget_cost_codes",
        "vendor_contracts",
        "purchase_orders",
        "accruals",
    ):
        assert (
            "EqualTo(project_id,P1)" in find_file_scans(detail_plan, f"stg_{table}")[0]
        )


@pytest.mark.parametrize("spec", ALL_LEDGERS, ids=lambda spec: spec.name)
def test_cleansing_codegen_stays_below_jit_method_size_limit(
    spark, boundary_dir, capsys, spec
):
    conform_schema(read_raw_ledgers(spark, boundary_dir)[spec], spec).explain("codegen")
    (max_method_size,) = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert int(max_method_size) < 8000
