"""Estimation, forecasting and scoring queries over a directory of `stg_*` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sitetally.operators.models import (
    anomalies,
    completion,
    late_payment,
    line_overrun,
    segments,
    sketches,
    trend,
)
from sitetally.operators.views.risk import project_risk
from sitetally.settings import JUNE_CLOSE, Settings
from sitetally.sources.tables import read_staged_ledgers


def approx_payment_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate median and tail percentiles of payment delay per vendor."""
    return sketches.payment_delay_quantiles(
        read_staged_ledgers(spark, data_dir).invoices
    )


def approx_active_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of invoiced vendors, orders and projects by month, year and overall."""
    return sketches.active_counts(read_staged_ledgers(spark, data_dir).invoices)


def spend_trend_forecast(
    spark: SparkSession, data_dir: str, settings: Settings = JUNE_CLOSE
) -> DataFrame:
    """Forecast each project's monthly spend for the next quarter from its linear trend."""
    return trend.spend_trend_forecast(read_staged_ledgers(spark, data_dir), settings)


def late_payment_model(
    spark: SparkSession, data_dir: str, settings: Settings = JUNE_CLOSE
) -> DataFrame:
    """Score late payment risk for invoices due from the reporting year on, training on earlier ones."""
    year_start = settings.as_of.replace(month=1, day=1)
    invoices = read_staged_ledgers(spark, data_dir).invoices
    return late_payment.score_late_payment(invoices, year_start).scores


def line_overrun_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score overrun risk for budget lines of unfinished projects, training on completed ones."""
    return line_overrun.score_line_overrun(read_staged_ledgers(spark, data_dir)).scores


def project_risk_segments(
    spark: SparkSession, data_dir: str, settings: Settings = JUNE_CLOSE
) -> DataFrame:
    """Cluster projects into four segments by cost and cash profile."""
    return segments.risk_segments(
        project_risk(read_staged_ledgers(spark, data_dir), settings)
    )


def cost_at_completion_forecast(
    spark: SparkSession, data_dir: str, settings: Settings = JUNE_CLOSE
) -> DataFrame:
    """Estimate the final cost of each active project, with a prediction interval."""
    return completion.cost_at_completion(read_staged_ledgers(spark, data_dir), settings)


def invoice_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each invoice with its anomaly score and the main reason for it."""
    return anomalies.invoice_anomaly_scores(read_staged_ledgers(spark, data_dir))
