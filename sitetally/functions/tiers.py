"""Column expressions for project risk tiers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sitetally.functions.money import ratio_margin
from sitetally.settings import Settings

# Ordered from lowest to highest risk.
RISK_TIERS = ("Low", "Medium", "High", "Critical")


def cost_tier(variance: Column, budget: Column, settings: Settings) -> Column:
    """Classify cost risk by the exact variance-to-budget ratio. A zero or null budget is `High`."""
    return (
        F.when(ratio_margin(variance, budget, settings.variance_medium) <= 0, "Low")
        .when(ratio_margin(variance, budget, settings.variance_high) <= 0, "Medium")
        .otherwise("High")
    )


def cash_tier(cash_required: Column, settings: Settings) -> Column:
    """Classify cash risk by the cash requirement in rupees."""
    return (
        F.when(cash_required > settings.cash_high, "High")
        .when(cash_required > settings.cash_medium, "Medium")
        .otherwise("Low")
    )


def combined_tier(
    variance_pct: Column, cash_risk: Column, settings: Settings
) -> Column:
    """Return the higher of the cost and cash risk tiers, or `Critical` if both are `High`.

    Cost risk uses the reported variance percentage. A null percentage does not raise the tier.
    """
    cost_high = variance_pct > settings.variance_high * 100
    cost_medium = variance_pct > settings.variance_medium * 100
    cash_high = cash_risk == "High"
    return (
        F.when(cost_high & cash_high, "Critical")
        .when(cost_high | cash_high, "High")
        .when(cost_medium | (cash_risk == "Medium"), "Medium")
        .otherwise("Low")
    )


def severity(tier: Column) -> Column:
    """Map a risk tier to a numeric rank, where higher means riskier."""
    return F.array_position(F.lit(list(RISK_TIERS)), tier)
