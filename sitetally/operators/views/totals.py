"""Ledger totals per project and cost code, including unbudgeted lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitetally.functions.money import total, sum_or_zero
from sitetally.functions.payments import is_paid, is_unpaid
from sitetally.ledgers import BUDGET_LINE_KEY, ORDERS, Ledgers
from sitetally.sources.scratch import IntermediateTables


def contract_totals(contracts: DataFrame) -> DataFrame:
    """Return the contract count and value per line, regardless of contract status."""
    return contracts.groupBy(BUDGET_LINE_KEY).agg(
        F.count("*").alias("contract_count"),
        total("original_contract_value").alias("total_original_contract"),
        total("approved_amendments").alias("total_amendments"),
        total("revised_contract_value").alias("total_revised_contract"),
    )


def billing_by_order(invoices: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return the total `billed` amount per non-null PO number."""
    po_invoices = invoices.filter(F.isnotnull("po_number"))
    return po_invoices.groupBy("po_number").agg(
        total("invoice_amount").alias("billed"), *extra_aggs
    )


def orders_with_billing(
    orders: DataFrame, invoices: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Return every order with its total `billed` amount and a `has_invoice` flag.

    Invoices are aggregated before the join to avoid skew from orders with many invoices. Orders
    from `with_materialized_billing` already have these columns and are returned unchanged.
    """
    if "has_invoice" in orders.columns:
        return orders
    billing = billing_by_order(invoices, *extra_aggs).withColumn(
        "has_invoice", F.lit(True)
    )
    return orders.join(billing, "po_number", "left").fillna({"has_invoice": False})


def with_materialized_billing(
    ledgers: Ledgers, intermediates: IntermediateTables
) -> Ledgers:
    """Return the ledgers with the order-to-invoice join materialized for reuse within a job.

    Orders keep only the columns used by the commercial rules and views. Billing columns are
    added, along with a `predated` flag for orders that have an invoice dated before the PO date.
    """
    orders = ledgers.orders.select(
        "po_number", *BUDGET_LINE_KEY, "po_amount", "po_date", "po_status"
    )
    billed_orders = orders_with_billing(
        orders, ledgers.invoices, F.min("invoice_date").alias("first_billed")
    )
    has_early_invoice = F.col("first_billed") < F.col("po_date")
    materialized_orders = intermediates.store(
        billed_orders.withColumn("predated", has_early_invoice).drop("first_billed")
    )
    return Ledgers(
        lambda spec: materialized_orders if spec is ORDERS else ledgers[spec]
    )


def po_totals(orders: DataFrame, invoices: DataFrame) -> DataFrame:
    """Return ordered, invoiced and uninvoiced amounts per line, regardless of order status.

    Each invoice is attributed to its order's line here, not its own. Over-invoicing makes the
    balance negative, so it does not increase the forecast.
    """
    return (
        orders_with_billing(orders, invoices)
        .groupBy(BUDGET_LINE_KEY)
        .agg(
            F.count("*").alias("po_count"),
            total("po_amount").alias("total_po"),
            sum_or_zero("billed").alias("total_invoiced_against_po"),
        )
        .withColumn(
            "remaining_po_balance",
            F.col("total_po") - F.col("total_invoiced_against_po"),
        )
    )


def sum_invoiced_where(condition: Column) -> Column:
    """Sum invoice amounts matching a condition. Spark computes identical aggregates only once."""
    return total(F.when(condition, F.col("invoice_amount")).otherwise(0))


def invoice_totals(invoices: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return invoiced, paid and unpaid amounts per line. Invoices are not deduplicated."""
    return invoices.groupBy(BUDGET_LINE_KEY).agg(
        F.count("invoice_number").alias("invoice_count"),
        total("invoice_amount").alias("total_invoiced"),
        sum_invoiced_where(is_paid()).alias("total_paid"),
        sum_invoiced_where(is_unpaid()).alias("total_unpaid"),
        *extra_aggs,
    )


def accrual_totals(accruals: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return the accrual count and amount per line, regardless of reversal date."""
    return accruals.groupBy(BUDGET_LINE_KEY).agg(
        F.count("*").alias("accrual_count"),
        total("accrued_amount").alias("total_accrued"),
        *extra_aggs,
    )
