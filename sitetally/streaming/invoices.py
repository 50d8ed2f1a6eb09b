"""Streaming deduplication and aggregation of invoices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitetally.functions.money import total, sum_or_zero
from sitetally.functions.months import truncate_to_month
from sitetally.ledgers import BUDGET_LINE_KEY
from sitetally.operators.joins import narrowed
from sitetally.operators.views.totals import invoice_totals
from sitetally.streaming.jobs import IncrementalTableJob, UpsertJob


class InvoiceDedup(IncrementalTableJob):
    """Emits each distinct invoice record once, no matter how often or how late it is resent.

    `dropDuplicates` would shuffle all copies of a record to one task, whereas an aggregation
    combines them map-side. A record is new if all its occurrences have the same batch timestamp.
    """

    def __init__(self, invoices_df: DataFrame, folder: str) -> None:
        deduplicated_df = (
            invoices_df.withColumn("seen", F.current_timestamp())
            .groupBy(invoices_df.columns)
            .agg((F.min("seen") == F.max("seen")).alias("is_new"))
        )
        super().__init__(deduplicated_df, folder)

    def _additions(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        return batch_df.filter("is_new").drop("is_new")


class InvoiceTotals(UpsertJob):
    """Maintains running invoiced, paid and unpaid totals per project and cost code."""

    key = BUDGET_LINE_KEY

    def __init__(self, invoices_df: DataFrame, folder: str) -> None:
        super().__init__(invoice_totals(invoices_df), folder)


class MonthlySpend(IncrementalTableJob):
    """Maintains spend per project, cost category and invoice month, including past months.

    Each batch is aggregated by budget line and month before the budget join, so high-volume lines
    do not become hot keys. Its totals are added to the stored totals, the job's only state.
    """

    def __init__(
        self, invoices_df: DataFrame, budget_df: DataFrame, folder: str
    ) -> None:
        dated_invoices_df = invoices_df.filter(F.isnotnull("invoice_date"))
        month = truncate_to_month("invoice_date").alias("month")
        super().__init__(
            dated_invoices_df.select(*BUDGET_LINE_KEY, month, "invoice_amount"), folder
        )
        self._categories = budget_df.select(*BUDGET_LINE_KEY, "cost_category")

    def _additions(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        line_totals_df = batch_df.groupBy(*BUDGET_LINE_KEY, "month").agg(
            F.count("*").alias("invoice_count"),
            sum_or_zero("invoice_amount").alias("invoiced"),
        )
        categories_df = narrowed(self._categories, batch_df, BUDGET_LINE_KEY)
        return self._merged(line_totals_df.join(categories_df, BUDGET_LINE_KEY, "left"))

    def _merged(self, parts_df: DataFrame) -> DataFrame:
        return parts_df.groupBy("project_id", "cost_category", "month").agg(
            F.sum("invoice_count").alias("invoice_count"),
            total("invoiced").alias("invoiced"),
        )
