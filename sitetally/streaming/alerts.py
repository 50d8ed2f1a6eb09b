"""Streaming alerts for over-invoiced purchase orders and invoices that predate their order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitetally.ledgers import BUDGET_LINE_KEY
from sitetally.operators.joins import skew_aware_join, narrowed, union_by_name
from sitetally.operators.key_filter import KeyBloomFilter
from sitetally.operators.rules.commercial import (
    invoice_before_po_date,
    po_over_invoiced,
)
from sitetally.operators.views.totals import billing_by_order
from sitetally.settings import Settings
from sitetally.sources.scratch import IntermediateTables
from sitetally.streaming.jobs import RESULT_TABLE, IncrementalTableJob, UpsertJob


class OverInvoicedAlerts(UpsertJob):
    """Flags orders invoiced for more than their amount, until a credit note offsets the excess."""

    key = ["po_number"]

    def __init__(
        self, invoices_df: DataFrame, orders_df: DataFrame, folder: str
    ) -> None:
        super().__init__(billing_by_order(invoices_df), folder)
        self._orders = orders_df.select("po_number", *BUDGET_LINE_KEY, "po_amount")
        self._rule = po_over_invoiced(Settings())

    def _upserts(self, batch_df: DataFrame) -> DataFrame:
        batch_df = self._reused(batch_df)
        orders_df = narrowed(self._orders, batch_df, self.key)
        billing_df = batch_df.join(orders_df, "po_number", "left").withColumns(
            self._rule.figures
        )
        return billing_df.select(
            *self._rule.report, self._rule.violated.alias("raised")
        )

    def result(self) -> DataFrame:
        return super().result().filter("raised").drop("raised")


class _BatchLog(IncrementalTableJob):
    """An append-only log of another job's micro-batches, with each row tagged by `batch_id`."""

    def record(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Write the latest batch unless an interrupted run already did, then read it back."""
        self._store_batch(batch_df, batch_id)
        table = self.warehouse.snapshot().tables[RESULT_TABLE]
        batch_labels = [
            label for label in table.parts if label.endswith(f"batch-{batch_id}")
        ]
        return self.warehouse.open(table.only(batch_labels)).filter(
            F.col("batch_id") == batch_id
        )

    def _additions(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        return batch_df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))


def _find_orders_with_early_invoices(
    events_df: DataFrame, batch_time: Column
) -> DataFrame:
    """Return orders received or invoiced in this batch whose earliest invoice predates them.

    If an order arrives after its first invoice, `billed_since` is that invoice's processing time.
    """
    order_event = F.when(F.isnotnull("po_date"), F.struct("po_date", "seen"))
    order_state_df = events_df.groupBy("po_number").agg(
        F.collect_list(order_event).alias("placed"),
        F.min("invoice_date").alias("first_billed"),
        F.min(F.when(F.isnotnull("invoice_date"), F.col("seen"))).alias("first_seen"),
    )
    is_late = (F.col("seen") == batch_time) & (F.col("first_seen") != batch_time)
    return (
        order_state_df.select("*", F.inline("placed"))
        .filter(F.col("first_billed") < F.col("po_date"))
        .select(
            "po_number",
            "po_date",
            F.when(is_late, F.col("first_seen")).alias("billed_since"),
        )
    )


class EarlyInvoiceAlerts(IncrementalTableJob):
    """Flags invoices dated before their order, regardless of which arrives first.

    The state store holds one row per order number, with the order date and earliest invoice date.
    Invoices are partially aggregated before the shuffle, so high-volume or placeholder order
    numbers do not become hot keys. Invoice records are appended to a journal. A batch only scans
    the journal's history for a late-arriving order that an invoice predates, and only as far back
    as the arrival of that order's first invoice.
    """

    def __init__(
        self, invoices_df: DataFrame, orders_df: DataFrame, folder: str
    ) -> None:
        self._rule = invoice_before_po_date(Settings())
        batch_time = F.unix_micros(F.current_timestamp())
        report_cols = [
            "invoice_number",
            *BUDGET_LINE_KEY,
            "vendor_id",
            "invoice_amount",
            "invoice_date",
        ]
        invoice_events_df = invoices_df.select(
            "po_number", *report_cols, batch_time.alias("seen")
        )
        invoice_events_df = invoice_events_df.dropna(
            subset=["po_number", "invoice_date"]
        )
        order_events_df = (
            orders_df.select("po_number", "po_date")
            .dropna()
            .withColumn("seen", batch_time)
        )
        super().__init__(
            union_by_name(
                [
                    _find_orders_with_early_invoices(
                        union_by_name([invoice_events_df, order_events_df]), batch_time
                    ),
                    invoice_events_df,
                ]
            ),
            folder,
        )
        self._journal = _BatchLog(self.stream, f"{folder}/journal")

    def _store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        journal_df = self._journal.record(batch_df, batch_id)
        in_batch = F.col("batch_id") == batch_id
        with IntermediateTables() as intermediates:
            orders_df = journal_df.select(
                "po_number", "po_date", "billed_since"
            ).dropna(subset="po_date")
            orders_df, lookback_start = intermediates.store_and_measure(
                orders_df, F.min("billed_since")
            )
            if lookback_start is not None:
                journal_df = self._journal.result().filter(
                    in_batch | (F.col("seen") >= lookback_start)
                )
            invoices_df = journal_df.drop("po_date", "billed_since").dropna(
                subset="invoice_date"
            )
            invoices_df = KeyBloomFilter(
                orders_df, ["po_number"], intermediates
            ).candidates(invoices_df)
            joined_df = skew_aware_join(
                invoices_df, orders_df, ["po_number"], spread_by=["invoice_amount"]
            )
            super()._store_batch(
                joined_df.filter(in_batch | F.isnotnull("billed_since")), batch_id
            )

    def _additions(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        violations_df = batch_df.filter(self._rule.violated)
        return violations_df.withColumns(self._rule.figures).select(*self._rule.report)
