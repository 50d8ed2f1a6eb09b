"""Cash spent, payables and open commitments per project."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitetally.functions.money import to_crore_columns, zero_if_null, total, sum_where
from sitetally.functions.payments import is_overdue, is_paid, is_unpaid
from sitetally.functions.tiers import cash_tier
from sitetally.ledgers import Ledgers
from sitetally.operators.views import totals
from sitetally.settings import Settings

_AMOUNT_COLUMNS = [
    "cash_spent",
    "unpaid_invoices",
    "overdue_unpaid",
    "open_po_balance",
    "open_accruals",
]


def is_open_accrual(settings: Settings) -> Column:
    """Return a predicate for accruals that reverse after the as-of date."""
    return F.col("reversal_month") > F.lit(settings.as_of)


def _invoice_sums(settings: Settings) -> list[Column]:
    """Return aggregate expressions for paid, unpaid and overdue unpaid invoice amounts."""
    return [
        zero_if_null(totals.sum_invoiced_where(is_paid())).alias("cash_spent"),
        zero_if_null(totals.sum_invoiced_where(is_unpaid())).alias("unpaid_invoices"),
        sum_where(is_overdue(settings.as_of), "invoice_amount").alias("overdue_unpaid"),
    ]


def _accrual_sum(settings: Settings) -> Column:
    """Return an aggregate expression that sums open accruals."""
    return sum_where(is_open_accrual(settings), "accrued_amount").alias("open_accruals")


def cash_need() -> Column:
    """Return the sum of unpaid invoices, open PO balance and open accruals."""
    return (
        zero_if_null("unpaid_invoices")
        + zero_if_null("open_po_balance")
        + zero_if_null("open_accruals")
    )


def cash_risk(settings: Settings) -> Column:
    """Return the risk tier based on the unrounded cash need."""
    return cash_tier(F.col("projected_cash_need"), settings).alias("cash_risk")


def _cash_positions(
    projects: DataFrame, project_totals: Iterable[DataFrame]
) -> DataFrame:
    for totals_df in project_totals:
        projects = projects.join(totals_df, "project_id", "left")
    return projects.select(
        "project_id",
        "project_name",
        "location",
        "status",
        *(zero_if_null(name).alias(name) for name in _AMOUNT_COLUMNS),
        cash_need().alias("projected_cash_need"),
    )


def project_cash(ledgers: Ledgers, settings: Settings) -> DataFrame:
    """Return each known project's cash position in unrounded rupees, including unbudgeted spend."""
    po_balances = totals.po_totals(ledgers.orders, ledgers.invoices)
    project_totals = [
        ledgers.invoices.groupBy("project_id").agg(*_invoice_sums(settings)),
        po_balances.groupBy("project_id").agg(
            total("remaining_po_balance").alias("open_po_balance")
        ),
        ledgers.accruals.groupBy("project_id").agg(_accrual_sum(settings)),
    ]
    return _cash_positions(ledgers.projects, project_totals)


def line_totals_with_cash(ledgers: Ledgers, settings: Settings) -> list[DataFrame]:
    """Return order, invoice and accrual totals per line, including the cash amount columns.

    Jobs that need both cost and cash metrics use these to avoid redundant ledger scans.
    """
    order_totals = totals.po_totals(ledgers.orders, ledgers.invoices)
    return [
        order_totals.withColumn("open_po_balance", F.col("remaining_po_balance")),
        totals.invoice_totals(ledgers.invoices, *_invoice_sums(settings)),
        totals.accrual_totals(ledgers.accruals, _accrual_sum(settings)),
    ]


def sum_by_project(lines: DataFrame, projects: DataFrame) -> DataFrame:
    """Compute the `project_cash` result from lines that already have all cash amount columns."""
    project_totals = lines.groupBy("project_id").agg(
        *(total(name).alias(name) for name in _AMOUNT_COLUMNS)
    )
    return _cash_positions(projects, [project_totals])


def cashflow_projection(ledgers: Ledgers, settings: Settings) -> DataFrame:
    """Return each project's cash position and projected need in crore, with its cash risk tier."""
    amount_columns = [*_AMOUNT_COLUMNS, "projected_cash_need"]
    positions = project_cash(ledgers, settings)
    return positions.select(
        "*", *to_crore_columns(*amount_columns), cash_risk(settings)
    ).drop(*amount_columns)
