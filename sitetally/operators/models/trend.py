"""Linear trend forecast of each project's monthly spend."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitetally.functions.money import to_exact_decimal
from sitetally.functions.months import month_from_offset, month_offset
from sitetally.ledgers import Ledgers
from sitetally.settings import Settings

_MIN_MONTHS = 3


def spend_trend_forecast(
    ledgers: Ledgers, settings: Settings, horizon: int = 3
) -> DataFrame:
    """Fit a linear trend to each known project's monthly invoiced spend and forecast `horizon` months.

    The series runs from the project's first invoice to the reporting date. Months without invoices
    count as 0 and do not contribute to the least-squares sums, so no gap filling is needed: three
    aggregates per project determine the fit. Forecasts are floored at 0.
    """
    offset = month_offset("invoice_date", settings.as_of)
    amount = F.col("invoice_amount")
    project_stats = (
        ledgers.invoices.filter(
            amount.isNotNull() & (F.col("invoice_date") <= settings.as_of)
        )
        .groupBy("project_id")
        .agg(
            (1 - F.min(offset)).alias("months_observed"),
            F.sum(amount).alias("spend"),
            F.sum(amount * offset).alias("moment"),
        )
        .filter(F.col("months_observed") >= _MIN_MONTHS)
        .join(ledgers.projects, "project_id", "left_semi")
    )
    # Month offsets run from 1 - n to 0. Their covariance with spend stays exact until the division.
    twice_covariance = 2 * to_exact_decimal("moment") + (
        F.col("months_observed") - 1
    ) * to_exact_decimal("spend")
    n = F.col("months_observed").cast("double")
    slope = 6 * twice_covariance.cast("double") / (n * (n * n - 1))
    trend = F.col("spend").cast("double") / n + slope * (F.col("ahead") + (n - 1) / 2)
    return project_stats.withColumn(
        "ahead", F.explode(F.sequence(F.lit(1), F.lit(horizon)))
    ).select(
        "project_id",
        month_from_offset(F.col("ahead"), settings.as_of).alias("forecast_month"),
        "months_observed",
        slope.alias("monthly_slope"),
        F.greatest(trend, F.lit(0.0)).alias("forecast_spend"),
    )
