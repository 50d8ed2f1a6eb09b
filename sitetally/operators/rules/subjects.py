"""Input datasets for rule evaluation.

Child aggregates stay null when a parent has no child records, so that parent is never flagged as
exceeded, even if its own amount is negative.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitetally.functions.money import to_crore, zero_if_null, total
from sitetally.ledgers import INVOICES, BUDGET_LINE_KEY, ORDERS, Ledgers
from sitetally.operators.joins import skew_aware_join
from sitetally.operators.key_filter import KeyBloomFilter
from sitetally.operators.views import cost, risk, totals
from sitetally.settings import Settings
from sitetally.sources.scratch import IntermediateTables


def budget_lines(ledgers: Ledgers, settings: Settings) -> DataFrame:
    """Return all budget lines."""
    return ledgers.budget


def contracts(ledgers: Ledgers, settings: Settings) -> DataFrame:
    """Return all contracts, regardless of status."""
    return ledgers.contracts


def invoices(ledgers: Ledgers, settings: Settings) -> DataFrame:
    """Return all invoice records, including duplicates."""
    return ledgers.invoices


def accruals(ledgers: Ledgers, settings: Settings) -> DataFrame:
    """Return all accruals."""
    return ledgers.accruals


def contracted_lines(ledgers: Ledgers, settings: Settings) -> DataFrame:
    """Join budget lines to their total `contracted` value."""
    lines = ledgers.budget.join(
        totals.contract_totals(ledgers.contracts), BUDGET_LINE_KEY
    )
    return lines.withColumnRenamed("total_revised_contract", "contracted")


def ordered_contracts(ledgers: Ledgers, settings: Settings) -> DataFrame:
    """Join contracts to their total `ordered` amount."""
    order_totals = ledgers.orders.groupBy("contract_id").agg(
        total("po_amount").alias("ordered")
    )
    return ledgers.contracts.join(order_totals, "contract_id")


def billed_orders(ledgers: Ledgers, settings: Settings) -> DataFrame:
    """Return orders with their total `billed` amount."""
    return totals.orders_with_billing(ledgers.orders, ledgers.invoices)


def order_billing(ledgers: Ledgers, settings: Settings) -> DataFrame:
    """Return each order's `billed` total and the count and exposure of invoices that predate it.

    Invoices are pre-aggregated by order and date, and three rules share one scan and one join.
    """
    daily_totals = ledgers.invoices.groupBy("po_number", "invoice_date").agg(
        F.count("*").alias("invoices"),
        total("invoice_amount").alias("billed"),
        F.sum(to_crore("invoice_amount", places=4)).alias("exposure_cr"),
    )
    predates_order = F.col("invoice_date") < F.col("po_date")
    return (
        ledgers.orders.join(daily_totals, "po_number", "left")
        .groupBy("po_number", "po_status", "po_amount")
        .agg(
            total("billed").alias("billed"),
            (F.count("invoices") > 0).alias("has_invoice"),
            F.sum(F.when(predates_order, F.col("invoices"))).alias("early_invoices"),
            F.sum(F.when(predates_order, F.col("exposure_cr"))).alias(
                "early_exposure_cr"
            ),
        )
    )


def orders_with_contract_term(ledgers: Ledgers, settings: Settings) -> DataFrame:
    """Inner join orders to their contract's start and end dates."""
    contract_terms = ledgers.contracts.select(
        "contract_id", "contract_start_date", "contract_end_date"
    )
    return skew_aware_join(
        ledgers.orders, contract_terms, ["contract_id"], spread_by=["po_amount"]
    )


def invoices_with_order_date(ledgers: Ledgers, settings: Settings) -> DataFrame:
    """Inner join invoices to their order's `po_date`."""
    order_dates = ledgers.orders.select("po_number", "po_date")
    return skew_aware_join(
        ledgers.invoices, order_dates, ["po_number"], spread_by=["invoice_amount"]
    )


def invoices_that_may_be_early(ledgers: Ledgers, settings: Settings) -> DataFrame:
    """Return `invoices_with_order_date`, pre-filtered to `predated` orders if that flag exists."""
    if "predated" in ledgers.orders.columns:
        orders = ledgers.orders.filter("predated")
        candidate_invoices = KeyBloomFilter(
            orders, ["po_number"], IntermediateTables()
        ).candidates(ledgers.invoices)
        ledgers = Ledgers.of({ORDERS: orders, INVOICES: candidate_invoices})
    return invoices_with_order_date(ledgers, settings)


def forecast_projects(ledgers: Ledgers, settings: Settings) -> DataFrame:
    """Return projects with their budget and forecast in rupees."""
    return cost.project_costs(ledgers)


def project_positions(ledgers: Ledgers, settings: Settings) -> DataFrame:
    """Return every project's budget, forecast and cash need in rupees, using shared scans."""
    booked_positions = risk.booked_positions(ledgers, settings)
    positions = ledgers.projects.join(booked_positions, "project_id", "left")
    return positions.withColumn(
        "projected_cash_need", zero_if_null("projected_cash_need")
    )
