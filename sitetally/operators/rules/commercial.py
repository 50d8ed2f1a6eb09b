"""The nine commercial rules applied in every validation run.

Rules compare exact rupee amounts and convert to crore only for reporting. Null amounts, null dates
and zero denominators never trigger a violation.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from sitetally.functions.money import to_crore, percent, ratio_margin
from sitetally.functions.payments import (
    AGING_BUCKETS,
    aging_label,
    aging_order,
    days_overdue,
    is_overdue,
)
from sitetally.ledgers import BUDGET_LINE_KEY
from sitetally.operators.rules import subjects
from sitetally.operators.rules.rule import Rule
from sitetally.settings import Settings

_INVOICE_REPORT_COLUMNS = [
    "invoice_number",
    *BUDGET_LINE_KEY,
    "vendor_id",
    "invoice_amount_cr",
    "invoice_date",
]


def budget_contract_exceeds_budget(settings: Settings) -> Rule:
    """Flag budget lines whose total contract value exceeds the revised budget."""
    excess = F.col("contracted") - F.col("revised_budget")
    figures = {
        "revised_budget_cr": to_crore("revised_budget"),
        "total_contract_cr": to_crore("contracted"),
        "over_by_cr": to_crore(excess),
    }
    return Rule(
        name="budget_contract_exceeds_budget",
        category="BUDGET",
        subject=subjects.contracted_lines,
        violated=excess > 0,
        report=[*BUDGET_LINE_KEY, "cost_description", *figures],
        figures=figures,
        exposure="over_by_cr",
        worst_first=F.desc("over_by_cr"),
    )


def budget_near_exhaustion(settings: Settings) -> Rule:
    """Flag budget lines with utilisation between the warning threshold and 100%, inclusive."""
    figures = {
        "revised_budget_cr": to_crore("revised_budget"),
        "total_contract_cr": to_crore("contracted"),
        "utilisation_pct": percent("contracted", "revised_budget", places=1),
    }
    meets_threshold = (
        ratio_margin("contracted", "revised_budget", settings.utilisation_warning) >= 0
    )
    within_budget = ratio_margin("contracted", "revised_budget", Decimal(1)) <= 0
    return Rule(
        name="budget_near_exhaustion",
        category="BUDGET",
        subject=subjects.contracted_lines,
        violated=meets_threshold & within_budget,
        report=[*BUDGET_LINE_KEY, "cost_description", *figures],
        figures=figures,
        exposure="total_contract_cr",
        worst_first=F.desc("utilisation_pct"),
    )


def budget_high_variation_pct(settings: Settings) -> Rule:
    """Flag lines where absolute approved variations exceed the allowed share of original budget."""
    abs_change = F.abs("approved_variations")
    figures = {
        "original_budget_cr": to_crore("original_budget"),
        "approved_variations_cr": to_crore("approved_variations"),
        "revised_budget_cr": to_crore("revised_budget"),
        "variation_pct": percent(abs_change, "original_budget", places=1),
    }
    return Rule(
        name="budget_high_variation_pct",
        category="BUDGET",
        subject=subjects.budget_lines,
        violated=ratio_margin(abs_change, "original_budget", settings.variation_spike)
        > 0,
        report=[*BUDGET_LINE_KEY, "cost_description", *figures, "revision_reason"],
        figures=figures,
        exposure="approved_variations_cr",
        worst_first=F.desc("variation_pct"),
    )


def contract_amendment_spike(settings: Settings) -> Rule:
    """Flag contracts where absolute amendments exceed the allowed share of original value."""
    abs_change = F.abs("approved_amendments")
    figures = {
        "original_contract_cr": to_crore("original_contract_value"),
        "approved_amendments_cr": to_crore("approved_amendments"),
        "amendment_pct": percent(abs_change, "original_contract_value", places=1),
    }
    return Rule(
        name="contract_amendment_spike",
        category="CONTRACT",
        subject=subjects.contracts,
        violated=ratio_margin(
            abs_change, "original_contract_value", settings.amendment_spike
        )
        > 0,
        report=["contract_id", *BUDGET_LINE_KEY, "vendor_name", *figures],
        figures=figures,
        exposure="approved_amendments_cr",
        record_id="contract_id",
        worst_first=F.desc("amendment_pct"),
    )


def po_open_no_invoice(settings: Settings) -> Rule:
    """Flag open purchase orders with no matching invoice."""
    return Rule(
        name="po_open_no_invoice",
        category="PO",
        subject=subjects.billed_orders,
        violated=(F.col("po_status") == "Open") & ~F.col("has_invoice"),
        report=[
            "po_number",
            "contract_id",
            *BUDGET_LINE_KEY,
            "po_status",
            "po_date",
            "expected_delivery_date",
            "po_amount_cr",
        ],
        figures={"po_amount_cr": to_crore("po_amount")},
        exposure="po_amount_cr",
        record_id="po_number",
        worst_first=F.desc_nulls_first("po_amount"),
    ).summarised_over(subjects.order_billing)


def po_over_invoiced(settings: Settings) -> Rule:
    """Flag purchase orders whose invoiced total, net of credit notes, exceeds the order amount."""
    excess = F.col("billed") - F.col("po_amount")
    figures = {
        "po_amount_cr": to_crore("po_amount"),
        "total_invoiced_cr": to_crore("billed"),
        "over_invoiced_by_cr": to_crore(excess),
    }
    return Rule(
        name="po_over_invoiced",
        category="PO",
        subject=subjects.billed_orders,
        violated=excess > 0,
        report=["po_number", *BUDGET_LINE_KEY, *figures],
        figures=figures,
        exposure="over_invoiced_by_cr",
        record_id="po_number",
        worst_first=F.desc("over_invoiced_by_cr"),
    ).summarised_over(subjects.order_billing)


def invoice_overdue_unpaid(settings: Settings) -> Rule:
    """Flag unpaid invoices that were due before the cutoff."""
    days_past_due = days_overdue(settings.as_of)
    # A future cutoff includes invoices not yet due. The report has no such bucket, so clamp to 1.
    bucket_order = aging_order(F.greatest(days_past_due, F.lit(1)))
    return Rule(
        name="invoice_overdue_unpaid",
        category="INVOICE",
        subject=subjects.invoices,
        violated=is_overdue(settings.overdue_cutoff or settings.as_of),
        report=[*_INVOICE_REPORT_COLUMNS, "due_date", "days_overdue", "aging_bucket"],
        figures={
            "invoice_amount_cr": to_crore("invoice_amount", places=4),
            "days_overdue": days_past_due,
            "aging_bucket": aging_label(
                bucket_order, tuple(map(str.lower, AGING_BUCKETS))
            ),
        },
        exposure="invoice_amount_cr",
        record_id="invoice_number",
        worst_first=F.desc("days_overdue"),
    )


def invoice_before_po_date(settings: Settings) -> Rule:
    """Flag invoices dated before their purchase order."""
    return Rule(
        name="invoice_before_po_date",
        category="INVOICE",
        subject=subjects.invoices_that_may_be_early,
        violated=F.col("invoice_date") < F.col("po_date"),
        report=[*_INVOICE_REPORT_COLUMNS, "po_date", "days_before_po"],
        figures={
            "invoice_amount_cr": to_crore("invoice_amount", places=4),
            "days_before_po": F.datediff("po_date", "invoice_date"),
        },
        exposure="invoice_amount_cr",
        record_id="invoice_number",
        worst_first=F.desc("days_before_po"),
    ).summarised_over(
        subjects.order_billing,
        violated=F.col("early_invoices") > 0,
        weight=F.col("early_invoices"),
        figures={"invoice_amount_cr": F.col("early_exposure_cr")},
    )


def accrual_unreversed_open(settings: Settings) -> Rule:
    """Flag accruals still on the ledger after their reversal date."""
    as_of = F.lit(settings.as_of)
    return Rule(
        name="accrual_unreversed_open",
        category="ACCRUAL",
        subject=subjects.accruals,
        violated=F.col("reversal_month") < as_of,
        report=[
            "accrual_id",
            *BUDGET_LINE_KEY,
            "vendor_id",
            "accrual_month",
            "reversal_month",
            "accrued_amount_cr",
            "accrual_reason",
            "days_past_reversal",
        ],
        figures={
            "accrued_amount_cr": to_crore("accrued_amount", places=4),
            "days_past_reversal": F.datediff(as_of, "reversal_month"),
        },
        exposure="accrued_amount_cr",
        record_id="accrual_id",
        worst_first=F.desc("days_past_reversal"),
    )


def commercial_rules(settings: Settings) -> list[Rule]:
    """Return the nine commercial rules in the order they are numbered in the summary."""
    return [
        budget_contract_exceeds_budget(settings),
        budget_near_exhaustion(settings),
        budget_high_variation_pct(settings),
        contract_amendment_spike(settings),
        po_open_no_invoice(settings),
        po_over_invoiced(settings),
        invoice_overdue_unpaid(settings),
        invoice_before_po_date(settings),
        accrual_unreversed_open(settings),
    ]
