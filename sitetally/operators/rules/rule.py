"""Definition of an exception rule."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitetally.ledgers import Ledgers
from sitetally.settings import Settings

DatasetBuilder = Callable[[Ledgers, Settings], DataFrame]


@dataclass(frozen=True, eq=False)
class Rule:
    """A validation rule that flags records matching a violation predicate.

    Attributes:
        subject: Builds the input dataset. Rules with the same builder are evaluated in one pass.
        violated: Predicate that is true for a violating record; null is treated as false.
        report: The output columns of the violation report, in order.
        figures: Expressions for derived report columns that are not in the input dataset.
        exposure: Optional name of the column holding the financial exposure in crore.
        record_id: The record's identifier column, if project and cost code do not identify it.
        worst_first: Optional sort expression for the report.
        weight: The number of source records each input row represents. Defaults to one.
        in_summary: A rule that yields the same totals from a pre-aggregated or shared dataset.
            It replaces this rule when row-level violations are not needed.
    """

    name: str
    category: str
    subject: DatasetBuilder
    violated: Column
    report: Sequence[str]
    figures: dict[str, Column]
    exposure: str | None = None
    record_id: str | None = None
    worst_first: Column | None = None
    weight: Column | None = None
    in_summary: Rule | None = None

    @classmethod
    def of_rows(
        cls,
        name: str,
        category: str,
        violations: DataFrame,
        exposure: str | None = None,
        record_id: str | None = None,
    ) -> Rule:
        """Create a rule that flags every given row. Exposure is 0 if its column is missing."""
        return cls(
            name=name,
            category=category,
            subject=lambda ledgers, settings: violations,
            violated=F.lit(True),
            report=violations.columns,
            figures={},
            exposure=exposure if exposure in violations.columns else None,
            record_id=record_id,
        )

    def summarised_over(self, subject: DatasetBuilder, **overrides: object) -> Rule:
        """Return a copy whose `in_summary` rule uses the given dataset and field overrides."""
        return replace(self, in_summary=replace(self, subject=subject, **overrides))

    def exposure_cr(self) -> Column:
        """Return the per-record exposure expression, rounded as in the violation report."""
        if self.exposure is None:
            return F.lit(None).cast("decimal(38,4)")
        return self.figures.get(self.exposure, F.col(self.exposure))

    def violations(self, ledgers: Ledgers, settings: Settings) -> DataFrame:
        """Return the report of records that violate the rule."""
        violations_df = (
            self.subject(ledgers, settings)
            .filter(self.violated)
            .withColumns(self.figures)
        )
        if self.worst_first is not None:
            # Salt the sort to avoid skew: equal keys share a partition, and many rows may tie.
            salt = F.hash(F.spark_partition_id(), *self.report[:2])
            violations_df = violations_df.orderBy(self.worst_first, salt)
        return violations_df.select(*self.report)
