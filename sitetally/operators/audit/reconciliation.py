"""Consistency checks within and across ledgers."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitetally.functions.money import TOTAL_TYPE, zero_if_null, total, sum_or_zero
from sitetally.ledgers import (
    ACCRUALS,
    BUDGET,
    CONTRACTS,
    INVOICES,
    BUDGET_LINE_KEY,
    ORDERS,
    PROJECTS,
    Ledgers,
)
from sitetally.operators.joins import skew_aware_join, full_outer_join, union_by_name
from sitetally.operators.views.cost import forecast_cost, line_totals

# (child, parent) ledger pairs, where the child references the parent's primary key.
FOREIGN_KEYS = (
    (BUDGET, PROJECTS),
    (CONTRACTS, PROJECTS),
    (ORDERS, PROJECTS),
    (INVOICES, PROJECTS),
    (ACCRUALS, PROJECTS),
    (ORDERS, CONTRACTS),
    (INVOICES, ORDERS),
)


def orphan_references(ledgers: Ledgers) -> DataFrame:
    """Return each null or orphaned foreign key value with its row count and total amount."""
    reports = []
    for child, parent in FOREIGN_KEYS:
        (key_col,) = parent.key
        reports.append(
            ledgers[child]
            .groupBy(key_col)
            .agg(
                F.count("*").alias("row_count"),
                sum_or_zero(child.control_amount).alias("amount"),
            )
            .join(ledgers[parent], key_col, "left_anti")
            .select(
                F.lit(child.name).alias("dataset"),
                F.lit(key_col).alias("column_name"),
                F.col(key_col).alias("missing_value"),
                "row_count",
                "amount",
            )
        )
    return union_by_name(reports)


def unbudgeted_spend(ledgers: Ledgers) -> DataFrame:
    """Compute cost model totals for lines that have commitments or costs but no budget."""
    spend_cols = ("total_po", "remaining_po_balance", "total_invoiced", "total_accrued")
    budget_lines = ledgers.budget.select(
        *BUDGET_LINE_KEY, F.lit(True).alias("budgeted")
    )
    return (
        full_outer_join(line_totals(ledgers), BUDGET_LINE_KEY)
        .join(budget_lines, BUDGET_LINE_KEY, "left")
        .filter(F.isnull("budgeted"))
        .select(
            *BUDGET_LINE_KEY,
            zero_if_null("total_revised_contract").alias("total_contract"),
            *(zero_if_null(name).alias(name) for name in spend_cols),
            forecast_cost().alias("forecast_cost"),
        )
    )


def _differs_from(struct_col: str, *col_names: str) -> Column:
    """Check whether any column differs from the same-named struct field. Nulls never match."""
    all_equal = reduce(
        and_, (F.col(name) == F.col(struct_col)[name] for name in col_names)
    )
    return ~all_equal.eqNullSafe(True)


def invoice_po_contract_match(ledgers: Ledgers) -> DataFrame:
    """Match each invoice to its purchase order and contract, and report the first mismatch.

    Orders are validated against contracts first, so the invoices are joined only once.
    """
    match_fields = F.struct("vendor_id", *BUDGET_LINE_KEY)
    contracts = ledgers.contracts.select("contract_id", match_fields.alias("contract"))
    order_status = (
        F.when(F.isnull("contract"), "no_contract")
        .when(
            _differs_from("contract", "vendor_id", *BUDGET_LINE_KEY), "contract_differs"
        )
        .otherwise("matched")
    )
    orders = skew_aware_join(
        ledgers.orders, contracts, ["contract_id"], "left", ["po_number"]
    ).select(
        "po_number",
        "contract_id",
        match_fields.alias("order"),
        order_status.alias("order_status"),
    )
    match_status = (
        F.when(F.isnull("order_status"), "no_po")
        .when(_differs_from("order", "vendor_id"), "vendor_differs")
        .when(_differs_from("order", *BUDGET_LINE_KEY), "line_differs")
        .otherwise(F.col("order_status"))
    )
    return skew_aware_join(
        ledgers.invoices, orders, ["po_number"], "left", ["invoice_number"]
    ).select(
        "invoice_number",
        "po_number",
        *BUDGET_LINE_KEY,
        "vendor_id",
        "invoice_amount",
        "contract_id",
        match_status.alias("match_status"),
    )


def stated_total_mismatches(ledgers: Ledgers) -> DataFrame:
    """Find project budgets, revised budgets and revised contracts that differ from computed sums."""

    def build_check(
        name: str, df: DataFrame, key_col: str, stated_col: str, computed_total: Column
    ) -> DataFrame:
        return df.select(
            F.lit(name).alias("check_name"),
            F.col(key_col).alias("record_id"),
            "cost_code",
            F.col(stated_col).alias("stated"),
            computed_total.cast(TOTAL_TYPE).alias("computed"),
        )

    budget_totals = ledgers.budget.groupBy("project_id").agg(
        total("original_budget").alias("lines")
    )
    projects = ledgers.projects.join(budget_totals, "project_id", "left")
    projects = projects.withColumn("cost_code", F.lit(None).cast("string"))
    expected_budget = zero_if_null("original_budget") + zero_if_null(
        "approved_variations"
    )
    expected_contract_value = zero_if_null("original_contract_value") + zero_if_null(
        "approved_amendments"
    )
    contracts = ledgers.contracts
    checks = [
        build_check(
            "project_budget",
            projects,
            "project_id",
            "total_original_budget",
            zero_if_null("lines"),
        ),
        build_check(
            "revised_budget",
            ledgers.budget,
            "project_id",
            "revised_budget",
            expected_budget,
        ),
        build_check(
            "revised_contract",
            contracts,
            "contract_id",
            "revised_contract_value",
            expected_contract_value,
        ),
    ]
    return (
        union_by_name(checks)
        .filter(~F.col("stated").eqNullSafe(F.col("computed")))
        .withColumn("difference", F.col("stated") - F.col("computed"))
    )
