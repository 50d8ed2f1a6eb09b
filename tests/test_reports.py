"""Test that reports reconcile with their source views and apply their options."""

from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql import functions as F

from sitetally.operators.reports import payables, queries, schedules
from sitetally.operators.views import queries as views
from sitetally.operators.views.cash import project_cash
from sitetally.settings import JUNE_CLOSE
from sitetally.sources.tables import read_staged_ledgers
from tests.builders import ledgers
from tests.compare import collect_as_text, collect_multiset


def test_cost_detail_filters_rows_without_changing_values(spark, boundary_dir):
    unfiltered_df = queries.cost_detail(spark, boundary_dir)
    filtered_df = queries.cost_detail(
        spark, boundary_dir, projects=["P1", "P2"], cost_codes=["CIV"]
    )
    assert collect_multiset(filtered_df) == collect_multiset(
        unfiltered_df.filter("project_id IN ('P1', 'P2') AND cost_code = 'CIV'")
    )
    assert queries.cost_detail(spark, boundary_dir, projects=[]).count() == 0


def test_contract_vs_budget_for_single_project(spark, boundary_dir):
    assert sorted(
        collect_as_text(
            queries.contract_vs_budget(spark, boundary_dir, projects=["P1"])
        )
    ) == [
        "CIV 1 500000000.00 625000000.00 125.00",
        "MEP 1 100000000.00 95000000.00 95.00",
    ]


def test_rollup_grand_total_matches_portfolio_kpis(spark, odd_dir):
    kpis_df = queries.portfolio_kpis(spark, odd_dir).drop("variance_cr")
    total_df = queries.portfolio_rollup(spark, odd_dir).filter("level = 'total'")
    assert collect_multiset(total_df.select(kpis_df.columns)) == collect_multiset(
        kpis_df
    )


def test_default_stress_scenario_matches_portfolio_risk(spark, odd_dir):
    common_cols = ["project_id", "stressed_forecast_cr", "stressed_variance_cr"]
    scenario_df = queries.stress_scenarios(spark, odd_dir).filter(
        "stress_factor = 1.10"
    )
    assert collect_multiset(scenario_df.select(common_cols)) == collect_multiset(
        views.portfolio_risk(spark, odd_dir).select(common_cols)
    )


@pytest.mark.parametrize("as_of", [date(2024, 6, 30), date(2024, 5, 15)])
def test_cash_schedule_sums_to_projected_cash_need(spark, odd_dir, as_of):
    tables = read_staged_ledgers(spark, odd_dir)
    settings = replace(JUNE_CLOSE, as_of=as_of)
    schedule_df = schedules.cash_need_schedule(tables, settings)
    totals = dict(schedule_df.groupBy("project_id").agg(F.sum("cash_need")).collect())
    expected = {
        row[0]: row.projected_cash_need
        for row in project_cash(tables, settings).collect()
    }
    assert {
        project_id: totals.get(project_id, 0) for project_id in expected
    } == expected


def test_accruals_roll_forward_from_start_of_ledger(spark):
    records = """\
never_reversed,P1,,,2020-01-01,100
reversed_in_may,P1,,,2020-01-01,20,,2024-05-31
reversed_too_early,P1,,,2024-06-15,3,,2024-01-01
still_to_come,P1,,,2024-07-01,4000
undated,P2,,,,5
"""
    accruals = ledgers(spark, accruals=records).accruals
    assert sorted(
        collect_as_text(schedules.accrual_roll_forward(accruals, JUNE_CLOSE, months=3))
    ) == [
        "P1 2024-04-01 120.00 0.00 0.00 120.00",
        "P1 2024-05-01 120.00 0.00 20.00 100.00",
        "P1 2024-06-01 100.00 3.00 3.00 100.00",
    ]


def test_aging_history_ends_at_last_complete_month(spark):
    tables = ledgers(
        spark,
        project_master="P1",
        vendor_invoices="I1,,P1,,,1,2020-01-01,Unpaid,,2024-03-31\n"
        "I2,,P1,,,20,2024-03-31,Paid,2024-05-31,2024-12-31",
    )
    mid_june = replace(JUNE_CLOSE, as_of=date(2024, 6, 15))
    assert sorted(
        collect_as_text(payables.month_end_aging_history(tables, mid_june, months=3))
    ) == [
        "2024-03-31 P1 Not Yet Due 2 21.00",
        "2024-04-30 P1 0-30 Days 1 1.00",
        "2024-04-30 P1 Not Yet Due 1 20.00",
        "2024-05-31 P1 61-90 Days 1 1.00",
    ]
