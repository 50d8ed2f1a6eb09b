"""Test validation rules on the boundary ledgers against hand-calculated results."""

from dataclasses import replace
from datetime import date
from decimal import Decimal

import pytest

from sitetally.operators.rules import commercial
from sitetally.operators.rules.commercial import commercial_rules
from sitetally.operators.rules.optional import optional_rules
from sitetally.operators.rules.rule import Rule
from sitetally.operators.rules.summary import (
    exception_log,
    exception_summary,
    failed_rules,
    run_totals,
    summarize_rule,
)
from sitetally.settings import JUNE_CLOSE
from sitetally.sources.tables import read_staged_ledgers
from tests.builders import ledgers
from tests.compare import collect_as_text, collect_by_key


def summarize_exceptions(tables, settings=JUNE_CLOSE, rules=None):
    return exception_summary(tables, settings, rules or commercial_rules(settings))


def test_violation_counts_and_exposures_at_thresholds(boundary):
    summary = summarize_exceptions(
        boundary, rules=commercial_rules(JUNE_CLOSE) + optional_rules(JUNE_CLOSE)
    )
    assert collect_as_text(summary.orderBy("id").drop("status", "run_date")) == [
        "1 budget_contract_exceeds_budget BUDGET 1 12.50",
        "2 budget_near_exhaustion BUDGET 2 39.50",
        "3 budget_high_variation_pct BUDGET 2 6.00",
        "4 contract_amendment_spike CONTRACT 1 12.50",
        "5 po_open_no_invoice PO 1 9.00",
        "6 po_over_invoiced PO 1 0.50",
        "7 invoice_overdue_unpaid INVOICE 6 6.00",
        "8 invoice_before_po_date INVOICE 1 10.00",
        "9 accrual_unreversed_open ACCRUAL 1 1.00",
        "10 po_exceeds_contract PO 1 1.50",
        "11 forecast_exceeds_budget BUDGET 3 14.50",
        "12 over_contracting CONTRACT 1 12.50",
        "13 high_cash_exposure CASH 1 61.50",
        "14 accrual_missing_reversal ACCRUAL 1 1.00",
    ]


def test_run_totals(boundary):
    assert collect_as_text(run_totals(summarize_exceptions(boundary))) == [
        "2024-06-30 0 9 97.00"
    ]


def test_parents_without_child_rows_and_zero_budgets_pass(spark):
    valid_tables = ledgers(
        spark,
        budget_cost_codes="P1,A,,0,5,0\nP1,B,,-10,-9,-19",
        purchase_orders="PO1,,P1,A,1,-100,,Closed",
    )
    summary = summarize_exceptions(valid_tables)
    assert collect_as_text(run_totals(summary)) == ["2024-06-30 9 0 0.00"]
    assert failed_rules(summary).count() == 0


def test_invoice_with_null_po_number_does_not_mask_open_orders(spark):
    tables = ledgers(
        spark,
        purchase_orders="PO1,,,,,1,,Open\nPO2,,,,,,,Open\nPO3,,,,,2,,Open\nPO4,,,,,9,,Open",
        vendor_invoices="I1,\nI2,PO4",
    )
    violations = commercial.po_open_no_invoice(JUNE_CLOSE).violations(
        tables, JUNE_CLOSE
    )
    assert [row.po_number for row in violations.collect()] == ["PO2", "PO3", "PO1"]


@pytest.mark.parametrize(
    "rule, column",
    [
        (commercial.budget_contract_exceeds_budget, "over_by_cr"),
        (commercial.budget_near_exhaustion, "utilisation_pct"),
        (commercial.budget_high_variation_pct, "variation_pct"),
        (commercial.contract_amendment_spike, "amendment_pct"),
        (commercial.po_over_invoiced, "over_invoiced_by_cr"),
        (commercial.invoice_overdue_unpaid, "days_overdue"),
        (commercial.invoice_before_po_date, "days_before_po"),
        (commercial.accrual_unreversed_open, "days_past_reversal"),
    ],
)
def test_violations_are_sorted_by_severity_descending(spark, data_dir, rule, column):
    violations = rule(JUNE_CLOSE).violations(
        read_staged_ledgers(spark, data_dir), JUNE_CLOSE
    )
    values = [row[column] for row in violations.collect()]
    assert len(set(values)) > 1 and values == sorted(values, reverse=True)


def test_thresholds_are_independently_configurable(boundary):
    settings = replace(JUNE_CLOSE, variation_spike=0.1, overdue_cutoff=date(2024, 5, 1))
    counts = dict(
        summarize_exceptions(boundary, settings)
        .select("rule", "violation_count")
        .collect()
    )
    assert counts["budget_high_variation_pct"] == 3
    assert counts["contract_amendment_spike"] == 1
    assert counts["invoice_overdue_unpaid"] == 3


def test_future_cutoff_includes_invoices_not_yet_due(boundary):
    settings = replace(JUNE_CLOSE, overdue_cutoff=date(2024, 8, 1))
    violations = commercial.invoice_overdue_unpaid(settings).violations(
        boundary, settings
    )
    assert collect_by_key(violations, "invoice_number")["I12"][-2:] == (
        -15,
        "0-30 days",
    )


def test_summarize_rule_aggregates_violations_into_summary_row(boundary):
    rule = commercial.accrual_unreversed_open(JUNE_CLOSE)
    violations = rule.violations(boundary, JUNE_CLOSE)
    summary = summarize_rule(
        violations, rule.name, rule.category, rule.exposure, JUNE_CLOSE
    )
    assert collect_as_text(summary) == [
        "accrual_unreversed_open ACCRUAL 1 1.00 FAIL 2024-06-30"
    ]


def test_custom_rule_can_be_built_from_any_dataframe(spark, boundary):
    claims_df = spark.createDataFrame(
        [("X1", Decimal("1.015")), ("X2", None)], "claim string, at_stake decimal(9,3)"
    )
    rules = [
        Rule.of_rows(
            "claims", "LEGAL", claims_df, exposure="at_stake", record_id="claim"
        ),
        Rule.of_rows("unpriced", "LEGAL", claims_df, exposure="no_such_column"),
        Rule.of_rows("none", "LEGAL", claims_df.limit(0)),
    ]
    assert collect_as_text(
        summarize_exceptions(boundary, rules=rules).orderBy("id")
    ) == [
        "1 claims LEGAL 2 1.02 FAIL 2024-06-30",
        "2 unpriced LEGAL 2 0.00 FAIL 2024-06-30",
        "3 none LEGAL 0 0.00 PASS 2024-06-30",
    ]
    assert sorted(collect_as_text(exception_log(boundary, JUNE_CLOSE, rules[:1]))) == [
        "claims LEGAL None None X1 1.0150 2024-06-30",
        "claims LEGAL None None X2 None 2024-06-30",
    ]
