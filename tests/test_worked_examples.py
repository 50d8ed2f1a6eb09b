"""Query tests with hand-calculated results for boundary-case ledgers and small synthetic inputs."""

from datetime import date
from decimal import Decimal

import pytest

from sitetally.operators.audit import queries as audit
from sitetally.operators.models import queries as models
from sitetally.operators.reports import queries as reports
from sitetally.operators.rules import queries as rules
from sitetally.plans import queries as jobs
from tests.builders import write_tables
from tests.compare import collect_as_text


@pytest.fixture
def result(spark, boundary_dir, tmp_path):
    """Provide a function that runs a query and returns its rows as sorted strings.

    The query reads the given tables, or the boundary-case ledgers if no staged tables are given.
    """

    def run_query(query, exports=None, **staged):
        folder = (
            write_tables(tmp_path, staged, exports or {}) if staged else boundary_dir
        )
        return sorted(collect_as_text(query(spark, folder)))

    return run_query


def test_cost_by_category(result):
    assert result(reports.cost_by_category) == [
        "Civil 4 105.50 92.14",
        "MEP 1 9.00 7.86",
    ]


def test_cashflow_kpis(result):
    assert result(reports.cashflow_kpis) == ["21.00 58.00 6.00 131.00"]


def test_aging_waterfall(result):
    assert result(reports.aging_waterfall) == [
        "1 Not Yet Due 2 510000000.00 510000000.00",
        "2 0-30 Days 1 10000000.00 520000000.00",
        "3 31-60 Days 2 20000000.00 540000000.00",
        "4 61-90 Days 2 20000000.00 560000000.00",
        "5 90+ Days 2 20000000.00 580000000.00",
    ]


def test_vendor_aging(result):
    contracts = (
        "C1,,,1,Old,,,,2023-01-01\nC2,,,1,New,,,,2024-01-01\nC3,,,1,,,,,2024-02-01"
    )
    invoices = (
        ",,P1,,1,1,,Unpaid,,2024-06-30\n,,P1,,1,2,,Unpaid,,2024-05-31\n,,P2,,1,4,,Unpaid\n"
        ",,P2,,1,8,,Paid\n,,P9,,1,16,,Unpaid\n,,P1,,,-32,,Unpaid,,2024-05-30"
    )
    tables = {"project_master": "P1\nP2", "vendor_contracts": contracts}
    assert result(reports.vendor_aging, **tables, vendor_invoices=invoices) == [
        "1 New 3 2 1.00 2.00 0.00 0.00 4.00 7.00",
        "None None 1 1 0.00 0.00 -32.00 0.00 0.00 -32.00",
    ]


def test_exposure_by_project(result):
    assert result(reports.exposure_by_project) == [
        "P1 Tower Critical 13 7 28.0000 12.5000 9.0000 16.0000 0.0000 65.5000",
        "P2 Mall Medium 2 2 30.0000 0.0000 0.0000 0.0000 1.0050 31.0050",
        "P3 Depot Low 0 0 0.0000 0.0000 0.0000 0.0000 0.0000 0.0000",
        "P4 Bridge None 0 0 0.0000 0.0000 0.0000 0.0000 0.0000 0.0000",
        "P5 Clinic Low 1 1 0.0000 0.0000 0.5000 0.0000 0.0000 0.5000",
    ]


def test_monthly_cost_curve(result):
    assert result(
        reports.monthly_cost_curve,
        project_master="P1",
        budget_cost_codes="P1,A,,,,200\nP1,B,,,,100",
        purchase_orders="PO1,,P1,,,90,2024-01-31\nPO2,,P1,,,5\nPO3,,P9,,,5,2024-01-01",
        vendor_invoices=",,P1,,,10,2024-01-01,Paid,2024-03-01\n,,P1,,,40,2024-03-09,,2024-04-01",
    ) == [
        "P1 2024-01-01 90.00 10.00 0.00 90.00 10.00 0.00 3.33",
        "P1 2024-03-01 0.00 40.00 10.00 90.00 50.00 10.00 16.67",
    ]


def test_spend_trend_forecast(spark, tmp_path):
    invoices = ",,P1,,,60,2024-04-30\n,,P1,,,30,2024-06-01\n,,P1,,,9,2024-07-01\n"
    invoices += ",,P2,,,5,2024-05-01"
    folder = write_tables(
        tmp_path, {"project_master": "P1\nP2", "vendor_invoices": invoices}, {}
    )
    rows = sorted(models.spend_trend_forecast(spark, folder).collect())
    assert [row[:3] for row in rows] == [
        ("P1", date(2024, month, 1), 3) for month in (7, 8, 9)
    ]
    assert [row[3:] for row in rows] == [pytest.approx((-15, 0), abs=1e-9)] * 3


def test_po_outside_contract_term(result):
    po_dates = ["2024-01-30", "2024-02-01", "2024-02-29", "2024-03-01", ""]
    orders = "\n".join(
        f"PO{n},C1,P1,A,,5000000,{po_date}" for n, po_date in enumerate(po_dates)
    )
    tables = {
        "vendor_contracts": "C1,,,,,,,,2024-02-01,2024-02-29",
        "purchase_orders": orders,
    }
    assert result(rules.po_outside_contract_term, **tables) == [
        "PO0 C1 P1 A 2024-01-30 2024-02-01 2024-02-29 2 0.50",
        "PO3 C1 P1 A 2024-03-01 2024-02-01 2024-02-29 1 0.50",
    ]


def test_orphan_references(result):
    assert result(
        audit.orphan_references,
        project_master="P1",
        purchase_orders="PO1,,P1,,,3",
        vendor_invoices=",PO1,P1,,,1\n,po1,P2,,,2\n,po1,P1,,,4",
    ) == [
        "purchase_orders contract_id None 1 3.00",
        "vendor_invoices po_number po1 2 6.00",
        "vendor_invoices project_id P2 1 2.00",
    ]


def test_stated_total_mismatches(result):
    assert result(
        audit.stated_total_mismatches,
        project_master="P1,,,,,,,,,30\nP2,,,,,,,,,5",
        budget_cost_codes="P1,A,,10,,10\nP1,B,,20,-5,20",
        vendor_contracts="C1,,A,,,7,1,\nC2,,A,,,7,1,8",
    ) == [
        "project_budget P2 None 5.00 0.00 5.00",
        "revised_budget P1 B 20.00 15.00 5.00",
        "revised_contract C1 A None 8.00 None",
    ]


def test_duplicate_invoices(result):
    invoices = "A-1,,,,1,10,2024-02-01,Paid\na 1,,,,1,30,2024-01-01\nA1,,,,1\n"
    invoices += "A-1,,,,2,10\n-,,,,1\n/,,,,1"
    assert result(audit.duplicate_invoices, vendor_invoices=invoices) == [
        "1 A1 3 1 40.00 10.00 2024-01-01 2024-02-01"
    ]


def test_invoice_po_contract_match(result):
    rows = result(
        audit.invoice_po_contract_match,
        vendor_contracts="C1,P1,A,1\nC2,P1,B,1",
        purchase_orders="PO1,C1,P1,A,1\nPO2,C2,P1,A,1\nPO3,C9,P1,A,1",
        vendor_invoices="1,PO9\n2,PO1,P2,A\n3,PO3,P1,,1\n4,PO3,P1,A,1\n5,PO2,P1,A,1\n6,PO1,P1,A,1",
    )
    assert [row.split(" ", 6)[6] for row in rows] == [
        "None no_po",
        "C1 vendor_differs",
        "C9 line_differs",
        "C9 no_contract",
        "C2 contract_differs",
        "C1 matched",
    ]


def test_contract_account(result):
    assert result(
        reports.contract_account,
        vendor_contracts="C1,P1,A,1,,,,100,,,,Active\nC2",
        purchase_orders="PO1,C1,,,,70\nPO2,C1,,,,50\nPO3,,,,,9",
        vendor_invoices=2 * ",PO1,,,,10,2024-01-01,Paid\n"
        + ",PO1,,,,5,,Unpaid\n,PO1,,,,1\n,PO3",
    ) == [
        "C1 P1 A 1 Active 100.00 2 4 120.00 26.00 20.00 5.00 -20.00 74.00 2024-01-01",
        "C2 None None None None None 0 0 0.00 0.00 0.00 0.00 None None None",
    ]


def test_earned_value(result):
    line = {"project_id": "P1", "cost_code": "A"}
    baseline = (date(2024, 6, 30), date(2024, 7, 2))
    progress = [
        line
        | {
            "progress_id": n,
            "progress_month": date(2024, month, 1),
            "percent_complete": pct,
        }
        for n, (month, pct) in enumerate(
            [(6, 80), (6, 50), (5, 90), (6, 101), (7, Decimal(99))]
        )
    ]
    assert result(
        reports.earned_value,
        project_master="P1\nP2",
        budget_cost_codes="P1,A,,,,600\nP1,B,,,,400\nP9,A,,,,1",
        vendor_invoices=",,P1,A,,500\n,,P1,C,,7",
        accruals="A1,P1,B,,,100",
        line_baselines=[
            line | dict(zip(("baseline_start", "baseline_finish"), baseline))
        ],
        line_progress=progress,
    ) == ["P1 1000.00 200.00 300.00 600.00 -300.00 100.00 0.5 1.5 2000.0"]


def test_ledger_audit_trail(result):
    def make_invoice(number, amount):
        return {"invoice_number": number, "vendor_id": "1.0", "invoice_amount": amount}

    order = {
        "po_number": " PO1",
        "po_amount": "1e2",
        "po_date": "3/5/2024",
        "po_status": "NA",
    }
    invoices = [make_invoice("I1", "-1200.5"), make_invoice("I2", "1")]
    invoices += [make_invoice("I3", "2"), make_invoice("I3", "1")]
    assert result(
        jobs.ledger_audit_trail,
        {"purchase_orders": [order, {"po_number": "PO2"}], "vendor_invoices": invoices},
        purchase_orders="PO1,,,,,100,2024-03-05,Open",
        vendor_invoices="I1,,,,1,0\nI1,,,,1,0\nI2,,,,1,1\nI2,,,,1,2\nI3,,,,1,1\nI3,,,,1,2",
    ) == [
        "purchase_orders PO1 None None po_status Open None",
        "vendor_invoices I1 None 1 invoice_amount 0.00 -1200.50",
        "vendor_invoices I2 None 1 * None None",
    ]
