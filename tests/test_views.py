"""Tests comparing views over the boundary-case ledgers with hand-calculated values."""

from dataclasses import replace
from datetime import date
from decimal import Decimal

from sitetally.operators.views.aging import invoice_aging
from sitetally.operators.views.cash import cashflow_projection
from sitetally.operators.views.cost import forecast_summary, unified_cost
from sitetally.operators.views.risk import portfolio_risk
from sitetally.operators.views.totals import invoice_totals
from sitetally.settings import JUNE_CLOSE
from tests.builders import ledgers
from tests.compare import collect_as_text, collect_multiset, collect_by_key


def test_unified_cost(boundary):
    lines_df = unified_cost(boundary).select(
        "project_id",
        "cost_code",
        "contract_utilisation_pct",
        "remaining_po_balance",
        "total_invoiced",
        "total_accrued",
        "forecast_cost",
    )
    assert sorted(collect_as_text(lines_df)) == [
        "P1 CIV 125.00 420000000.00 180000000.00 20000000.00 620000000.00",
        "P1 MEP 95.00 90000000.00 0.00 0.00 90000000.00",
        "P2 CIV 100.00 200000000.00 100000000.00 30000000.00 330000000.00",
        "P3 CIV None 0.00 0.00 0.00 0.00",
        "P5 CIV 90.00 -4996000.00 110000000.00 0.00 105004000.00",
    ]


def test_cashflow_projection(boundary):
    cash_df = cashflow_projection(boundary, JUNE_CLOSE).drop(
        "project_name", "location", "status"
    )
    assert sorted(collect_as_text(cash_df)) == [
        "P1 10.00 8.00 6.00 51.00 2.50 61.50 High",
        "P2 0.00 0.00 0.00 20.00 0.00 20.00 Low",
        "P3 0.00 0.00 0.00 0.00 0.00 0.00 Low",
        "P4 0.00 50.00 0.00 0.00 0.00 50.00 Medium",
        "P5 11.00 0.00 0.00 -0.50 0.00 -0.50 Low",
    ]


def test_portfolio_risk(boundary):
    risk_df = portfolio_risk(boundary, JUNE_CLOSE)
    metrics_df = risk_df.drop(
        "project_name", "location", "project_type", "status"
    ).orderBy("risk_rank")
    assert collect_as_text(metrics_df) == [
        "P1 60.00 71.00 11.00 18.33 High High 61.50 6.00 Critical 78.10 18.10 1",
        "P2 30.00 33.00 3.00 10.00 Medium Low 20.00 0.00 Medium 36.30 6.30 2",
        "P5 10.00 10.50 0.50 5.00 Medium Low -0.50 0.00 Low 11.55 1.55 3",
        "P3 0.00 0.00 0.00 None High Low 0.00 0.00 Low 0.00 0.00 4",
    ]
    forecast_df = forecast_summary(boundary, JUNE_CLOSE)
    common_columns = [name for name in forecast_df.columns if name in risk_df.columns]
    assert collect_multiset(risk_df.select(common_columns)) == collect_multiset(
        forecast_df.select(common_columns)
    )


def test_portfolio_risk_uses_custom_settings(boundary):
    settings = replace(
        JUNE_CLOSE, variance_high=0.08, cash_high=150_000_000, stress_factor=1.5
    )
    project_risk = collect_by_key(portfolio_risk(boundary, settings), "project_id")[
        "P2"
    ]
    assert (project_risk.cost_risk, project_risk.combined_risk) == ("High", "Critical")
    assert project_risk.stressed_forecast_cr == Decimal("49.50")


def test_aging_bucket_boundaries(boundary):
    aging_df = invoice_aging(boundary, JUNE_CLOSE).select(
        "days_overdue", "aging_bucket"
    )
    assert dict(aging_df.collect()) == {
        -15: "Not Yet Due",
        0: "Not Yet Due",
        30: "0-30 Days",
        31: "31-60 Days",
        60: "31-60 Days",
        61: "61-90 Days",
        90: "61-90 Days",
        91: "90+ Days",
        None: "90+ Days",
    }


def test_invoice_aging_uses_reporting_date(boundary):
    next_day_df = invoice_aging(boundary, replace(JUNE_CLOSE, as_of=date(2024, 7, 1)))
    assert (
        collect_by_key(next_day_df, "invoice_number")["I2"].aging_bucket == "0-30 Days"
    )


def test_miscoded_invoice_reduces_po_balance_and_is_charged_to_own_cost_line(spark):
    miscoded_ledgers = ledgers(
        spark,
        budget_cost_codes="P1,A\nP1,B",
        purchase_orders="PO1,,P1,A,1,100",
        vendor_invoices="I1,PO1,P1,B,1,30",
    )
    forecast_df = unified_cost(miscoded_ledgers).select("cost_code", "forecast_cost")
    assert dict(forecast_df.collect()) == {"A": 70, "B": 30}


def test_totals_of_null_amounts_are_null(spark):
    invoices_df = ledgers(
        spark, vendor_invoices=",,,,,,,Paid\nI2,,P1,A,,5,,paid"
    ).invoices
    assert sorted(collect_as_text(invoice_totals(invoices_df))) == [
        "None None 0 None None 0.00",
        "P1 A 1 5.00 0.00 0.00",
    ]
