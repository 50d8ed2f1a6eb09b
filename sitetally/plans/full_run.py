"""End-to-end cost control pipeline, from the CSV exports to the exception summary table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitetally.ledgers import LedgerSpec
from sitetally.operators.rules.summary import run_totals
from sitetally.plans.load import load_ledgers
from sitetally.plans.validate import validate
from sitetally.settings import Settings
from sitetally.sources.warehouse import Warehouse


def run_cost_control(
    spark: SparkSession,
    export_dir: str,
    output_dir: str,
    settings: Settings,
    on_start: Callable[[LedgerSpec], None] | None = None,
) -> DataFrame:
    """Load the six exports, validate them, and return the summary with the run totals on each row.

    A failed load raises and leaves the output unchanged. A run interrupted at any point can be
    resumed by repeating the call, and the summary never reflects a mix of old and new tables.

    Args:
        on_start: Callback invoked before each ledger is loaded. It can cancel the run by raising.
    """
    warehouse = Warehouse(spark, output_dir)
    load_ledgers(warehouse, export_dir, on_start=on_start)
    summary_df = validate(warehouse, settings)
    totals = run_totals(summary_df).drop("run_date").select(F.struct("*")).scalar()
    return summary_df.withColumn("totals", totals).select(
        *summary_df.columns, "totals.*"
    )
