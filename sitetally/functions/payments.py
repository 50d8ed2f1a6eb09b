"""Column expressions for invoice payment status and aging."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# Aging buckets in ascending order, and the maximum days overdue for each bucket except the last.
AGING_BUCKETS = ("Not Yet Due", "0-30 Days", "31-60 Days", "61-90 Days", "90+ Days")
AGING_LIMITS = (0, 30, 60, 90)


def is_paid() -> Column:
    """Check whether the payment status is exactly `Paid`."""
    return F.col("payment_status") == "Paid"


def is_unpaid() -> Column:
    """Check whether the status is exactly `Unpaid`. Disputed invoices are neither paid nor unpaid."""
    return F.col("payment_status") == "Unpaid"


def is_overdue(as_of: date) -> Column:
    """Check whether the invoice is unpaid and was due before `as_of`."""
    return is_unpaid() & (F.col("due_date") < F.lit(as_of))


def days_overdue(as_of: date | Column) -> Column:
    """Return the days from the due date to `as_of`, negative if the invoice is not yet due."""
    return F.datediff(F.lit(as_of), "due_date")


def payment_delay() -> Column:
    """Return the days from the due date to the payment date, or null if the invoice is not paid."""
    return F.when(is_paid(), F.datediff("payment_date", "due_date"))


def aging_order(days: Column) -> Column:
    """Map days overdue to a 1-based aging bucket index. Nulls map to the oldest bucket."""
    matches = [
        F.when(days <= limit, index)
        for index, limit in enumerate(AGING_LIMITS, start=1)
    ]
    return F.coalesce(*matches, F.lit(len(AGING_BUCKETS)))


def aging_label(
    bucket_index: Column, labels: tuple[str, ...] = AGING_BUCKETS
) -> Column:
    """Return the label for a 1-based aging bucket index."""
    return F.element_at(F.lit(list(labels)), bucket_index)
