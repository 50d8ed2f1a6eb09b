"""Aging analysis of unpaid invoices."""

from __future__ import annotations

from pyspark.sql import DataFrame

from sitetally.functions.money import to_crore_columns
from sitetally.functions.payments import (
    aging_label,
    aging_order,
    days_overdue,
    is_unpaid,
)
from sitetally.ledgers import Ledgers
from sitetally.operators.joins import skew_aware_join
from sitetally.settings import Settings


def invoice_aging(ledgers: Ledgers, settings: Settings) -> DataFrame:
    """Return unpaid invoices that match a project, with their days overdue and aging bucket."""
    unpaid_invoices = ledgers.invoices.filter(is_unpaid())
    project_names = ledgers.projects.select("project_id", "project_name")
    days = days_overdue(settings.as_of)
    return skew_aware_join(
        unpaid_invoices, project_names, ["project_id"], spread_by=["invoice_amount"]
    ).select(
        "project_id",
        "project_name",
        "invoice_number",
        "vendor_id",
        "invoice_amount",
        *to_crore_columns("invoice_amount", places=4),
        "invoice_date",
        "due_date",
        days.alias("days_overdue"),
        aging_label(aging_order(days)).alias("aging_bucket"),
    )
