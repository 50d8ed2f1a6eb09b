"""Invoice anomaly scoring, used to prioritize manual review."""

from __future__ import annotations

from functools import reduce
from operator import mul, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitetally.ledgers import BUDGET_LINE_KEY, Ledgers
from sitetally.operators.joins import skew_aware_join
from sitetally.sources.scratch import materialize_and_measure

# Prior weight, in invoices, for shrinking a vendor's statistics towards the cross-vendor mean.
_PRIOR_INVOICES = 4
# The interquartile range of a normal distribution, in standard deviations.
_IQR_PER_STDDEV = 1.349
# Lower bound on the spread, so that small deviations are not flagged for low-variance vendors.
_MIN_SPREAD = {"log_amount": 0.5, "credit_days": 15.0}
_QUANTILE_ACCURACY = 200


def _with_robust_z_scores(invoices: DataFrame) -> DataFrame:
    """Add a robust z-score for each measure, relative to the vendor's median and spread."""
    weighted_stats, weights = {}, {}
    for name, min_spread in _MIN_SPREAD.items():
        quartiles = F.percentile_approx(name, [0.25, 0.5, 0.75], _QUANTILE_ACCURACY)
        spread = (quartiles[2] - quartiles[0]) / _IQR_PER_STDDEV
        weight = F.count(name) / (F.count(name) + _PRIOR_INVOICES)
        stats = {
            f"{name}_median": quartiles[1],
            f"{name}_spread": F.greatest(spread, F.lit(min_spread)),
        }
        weighted_stats |= {stat: weight * value for stat, value in stats.items()}
        weights |= {f"{stat}_weight": weight for stat in stats}
    by_vendor = invoices.groupBy("vendor_id").agg(
        *(value.alias(name) for name, value in (weighted_stats | weights).items())
    )
    mean_exprs = (
        F.try_divide(F.sum(stat), F.sum(weight))
        for stat, weight in zip(weighted_stats, weights)
    )
    vendor_stats, *priors = materialize_and_measure(by_vendor, *mean_exprs)
    smoothed = {
        stat: F.coalesce(F.col(stat) + (1 - F.col(weight)) * prior, F.lit(prior))
        for stat, weight, prior in zip(weighted_stats, weights, priors)
    }
    return skew_aware_join(
        invoices, vendor_stats, ["vendor_id"], "left", ["invoice_number"]
    ).withColumns(
        {
            f"{name}_departure": (F.col(name) - smoothed[f"{name}_median"])
            / smoothed[f"{name}_spread"]
            for name in _MIN_SPREAD
        }
    )


def _enrich_invoices(ledgers: Ledgers) -> DataFrame:
    """Enrich invoices with z-scores and an `order` struct of purchase order and contract terms."""
    invoices = ledgers.invoices.withColumns(
        {
            "log_amount": F.log1p(F.abs("invoice_amount")),
            "credit_days": F.datediff("due_date", "invoice_date").cast("double"),
        }
    )
    terms = ledgers.contracts.select("contract_id", "payment_terms_days")
    order = F.struct(
        *BUDGET_LINE_KEY,
        "vendor_id",
        "po_amount",
        "po_date",
        "expected_delivery_date",
        "payment_terms_days",
    )
    orders = skew_aware_join(
        ledgers.orders, terms, ["contract_id"], "left", ["po_number"]
    )
    orders = orders.select("po_number", order.alias("order"))
    scored = _with_robust_z_scores(invoices)
    return skew_aware_join(
        scored, orders, ["po_number"], "left", ["invoice_number"], sample_from=invoices
    )


def _saturating_score(value: Column, threshold: float, midpoint: float) -> Column:
    """Return a score that is 0 for null or up to `threshold`, 0.5 at `midpoint`, and tends to 1."""
    excess = F.greatest(value - threshold, F.lit(0.0))
    return excess / (excess + (midpoint - threshold))


def _flag_score(condition: Column, score: float) -> Column:
    return F.when(condition, score).otherwise(0.0)


def _anomaly_signals() -> dict[str, dict[str, Column]]:
    """Return a score expression from 0 to 1 for each anomaly signal, grouped by category."""
    order = F.col("order")
    amount = F.col("invoice_amount").cast("double")
    share_of_order = F.when(order["po_amount"] > 0, amount / order["po_amount"])
    days_before_order = F.datediff(order["po_date"], "invoice_date")
    days_after_delivery = F.datediff("invoice_date", order["expected_delivery_date"])
    terms_deviation_days = F.abs(F.col("credit_days") - order["payment_terms_days"])
    terms_z_score = F.when(
        order["payment_terms_days"].isNull(), F.abs("credit_days_departure")
    )
    has_null_key = reduce(
        or_, map(F.isnull, ("invoice_number", "vendor_id", *BUDGET_LINE_KEY))
    )
    return {
        "amount": {
            "large_for_vendor": _saturating_score(
                F.col("log_amount_departure"), 2, 3.5
            ),
            "small_for_vendor": _saturating_score(-F.col("log_amount_departure"), 3, 6),
            "exceeds_order": _saturating_score(share_of_order, 1, 1.25),
            "no_amount": _flag_score(amount.isNull(), 0.5),
        },
        "timing": {
            "before_order": _saturating_score(days_before_order, 0, 10),
            "long_after_delivery": _saturating_score(days_after_delivery, 180, 730),
            "paid_before_invoiced": _saturating_score(
                F.datediff("invoice_date", "payment_date"), 0, 5
            ),
            "off_contract_terms": _saturating_score(terms_deviation_days, 5, 60),
            "unusual_terms_for_vendor": _saturating_score(terms_z_score, 2, 5),
            "undated": _flag_score(F.isnull("credit_days"), 0.3),
        },
        "coding": {
            "no_order": _flag_score(order.isNull(), 0.5),
            "other_vendor_than_order": _flag_score(
                F.col("vendor_id") != order["vendor_id"], 0.8
            ),
            "other_project_than_order": _flag_score(
                F.col("project_id") != order["project_id"], 0.7
            ),
            "other_cost_code_than_order": _flag_score(
                F.col("cost_code") != order["cost_code"], 0.4
            ),
            "incomplete": _flag_score(has_null_key, 0.3),
        },
    }


def invoice_anomaly_scores(ledgers: Ledgers) -> DataFrame:
    """Score each invoice row from 0 to 1 on amount, timing and coding, and overall.

    Each category takes the maximum of its signals. Categories are combined as independent
    probabilities (noisy-OR), so anomalies in several categories raise the overall score.
    `main_reason` names the strongest signal, or is null if all signals are 0.
    """
    signal_groups = _anomaly_signals()
    signals = {
        name: value for group in signal_groups.values() for name, value in group.items()
    }
    scores = {
        f"{category}_score": F.greatest(*group)
        for category, group in signal_groups.items()
    }
    max_score = F.col("strongest")
    reason = F.coalesce(*(F.when(F.col(name) == max_score, name) for name in signals))
    return (
        _enrich_invoices(ledgers)
        .withColumns(signals)
        .withColumns(scores)
        .withColumn("strongest", F.greatest(*scores))
        .select(
            "invoice_number",
            "po_number",
            *BUDGET_LINE_KEY,
            "vendor_id",
            "invoice_amount",
            "invoice_date",
            *scores,
            (1 - reduce(mul, (1 - F.col(name) for name in scores))).alias(
                "anomaly_score"
            ),
            F.when(max_score > 0, reason).alias("main_reason"),
        )
    )
