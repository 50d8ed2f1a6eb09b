"""Optional rules that a validation run applies only on request."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import functions as F

from sitetally.functions.money import to_crore, to_exact_decimal, multiply_exact
from sitetally.ledgers import BUDGET_LINE_KEY
from sitetally.operators.rules import subjects
from sitetally.operators.rules.commercial import budget_contract_exceeds_budget
from sitetally.operators.rules.rule import Rule
from sitetally.operators.views.cash import project_cash
from sitetally.operators.views.cost import variance
from sitetally.settings import Settings


def po_exceeds_contract(settings: Settings) -> Rule:
    """Flag contracts whose purchase order total exceeds the revised contract value."""
    excess = F.col("ordered") - F.col("revised_contract_value")
    figures = {
        "revised_contract_cr": to_crore("revised_contract_value"),
        "total_po_cr": to_crore("ordered"),
        "excess_cr": to_crore(excess),
    }
    return Rule(
        name="po_exceeds_contract",
        category="PO",
        subject=subjects.ordered_contracts,
        violated=excess > 0,
        report=["contract_id", *BUDGET_LINE_KEY, "vendor_id", *figures],
        figures=figures,
        exposure="excess_cr",
        record_id="contract_id",
    )


def forecast_exceeds_budget(settings: Settings) -> Rule:
    """Flag projects whose forecast cost exceeds the revised budget."""
    figures = {
        "revised_budget_cr": to_crore("revised_budget"),
        "forecast_cost_cr": to_crore("forecast_cost"),
        "excess_cr": to_crore(variance()),
    }
    return Rule(
        name="forecast_exceeds_budget",
        category="BUDGET",
        subject=subjects.forecast_projects,
        violated=variance() > 0,
        report=["project_id", "project_name", *figures],
        figures=figures,
        exposure="excess_cr",
    ).summarised_over(subjects.project_positions)


def over_contracting(settings: Settings) -> Rule:
    """Flag lines whose contract total exceeds the revised budget by more than the tolerance."""
    return replace(
        budget_contract_exceeds_budget(settings),
        name="over_contracting",
        category="CONTRACT",
        violated=to_exact_decimal("contracted")
        > multiply_exact("revised_budget", 1 + settings.over_contract),
        worst_first=None,
    )


def high_cash_exposure(settings: Settings) -> Rule:
    """Flag projects whose projected cash need exceeds the high-risk threshold."""
    amount_cols = (
        "unpaid_invoices",
        "open_po_balance",
        "open_accruals",
        "projected_cash_need",
    )
    figures = {f"{name}_cr": to_crore(name) for name in amount_cols}
    return Rule(
        name="high_cash_exposure",
        category="CASH",
        subject=project_cash,
        violated=F.col("projected_cash_need") > settings.cash_high,
        report=["project_id", "project_name", *figures],
        figures=figures,
        exposure="projected_cash_need_cr",
    ).summarised_over(subjects.project_positions)


def accrual_missing_reversal(settings: Settings) -> Rule:
    """Flag accruals with no reversal date, which count as neither open nor overdue."""
    return Rule(
        name="accrual_missing_reversal",
        category="ACCRUAL",
        subject=subjects.accruals,
        violated=F.isnull("reversal_month"),
        report=[
            "accrual_id",
            *BUDGET_LINE_KEY,
            "vendor_id",
            "accrual_month",
            "accrued_amount_cr",
            "accrual_reason",
        ],
        figures={"accrued_amount_cr": to_crore("accrued_amount", places=4)},
        exposure="accrued_amount_cr",
        record_id="accrual_id",
    )


def po_outside_contract_term(settings: Settings) -> Rule:
    """Flag purchase orders dated outside the contract term, which the contract does not cover."""
    days_outside = F.greatest(
        F.datediff("contract_start_date", "po_date"),
        F.datediff("po_date", "contract_end_date"),
    )
    figures = {"days_outside_term": days_outside, "po_amount_cr": to_crore("po_amount")}
    date_cols = ["po_date", "contract_start_date", "contract_end_date"]
    return Rule(
        name="po_outside_contract_term",
        category="PO",
        subject=subjects.orders_with_contract_term,
        violated=days_outside > 0,
        report=["po_number", "contract_id", *BUDGET_LINE_KEY, *date_cols, *figures],
        figures=figures,
        exposure="po_amount_cr",
        record_id="po_number",
    )


def optional_rules(settings: Settings) -> list[Rule]:
    """Return the five optional rules that a full review adds to the commercial rules."""
    return [
        po_exceeds_contract(settings),
        forecast_exceeds_budget(settings),
        over_contracting(settings),
        high_cash_exposure(settings),
        accrual_missing_reversal(settings),
    ]
