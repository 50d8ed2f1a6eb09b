"""Reporting date and thresholds used to evaluate views and rules."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field, fields
from datetime import date
from decimal import Decimal

# Cost code prefixes for foundations, masonry, waterproofing, concrete, steel, services, facades and
# finishes. Excludes earthworks, hire, site costs, fees and contingency.
MATERIAL_CODES = tuple(
    "CIV-130 CIV-140 CIV-150 STR-210 STR-220 STR-230 MEP- FAC- FIN-".split()
)


@dataclass(frozen=True)
class Settings:
    """All non-ledger inputs that affect results. Ratios are fractions and amounts are in rupees.

    Attributes:
        as_of: The reporting date. Nothing else reads the system clock, so runs are reproducible.
        overdue_cutoff: Unpaid invoices due before this date violate the overdue rule. Defaults to
            `as_of`.
        utilisation_warning: Contracted share of a budget line at which it is nearly exhausted.
        variation_spike: Spike threshold for budget variations, relative to the original budget.
        amendment_spike: Spike threshold for contract amendments, relative to the original value.
        price_spike: Spike threshold for material price increases.
        material_codes: Cost code prefixes that identify material purchases.
        over_contract: Margin by which contracts may exceed a budget before it is over-contracted.
        variance_medium: Forecast overrun above which cost risk is medium.
        variance_high: Forecast overrun above which cost risk is high.
        cash_medium: Cash need above which cash risk is medium.
        cash_high: Cash need above which cash risk is high.
        stress_factor: Multiplier applied to the forecast in the stress test.
    """

    as_of: date = field(default_factory=date.today)
    overdue_cutoff: date | None = None
    utilisation_warning: Decimal = Decimal("0.95")
    variation_spike: Decimal = Decimal("0.20")
    amendment_spike: Decimal = Decimal("0.20")
    price_spike: Decimal = Decimal("0.10")
    material_codes: Sequence[str] = MATERIAL_CODES
    over_contract: Decimal = Decimal("0.20")
    variance_medium: Decimal = Decimal("0.05")
    variance_high: Decimal = Decimal("0.10")
    cash_medium: Decimal = Decimal(200_000_000)
    cash_high: Decimal = Decimal(500_000_000)
    stress_factor: Decimal = Decimal("1.10")

    def __post_init__(self) -> None:
        # Coerce to Decimal: one float literal would make Spark's exact arithmetic floating point.
        for setting in fields(self):
            if isinstance(setting.default, Decimal):
                object.__setattr__(
                    self, setting.name, Decimal(str(getattr(self, setting.name)))
                )


# Default period closes for the built-in queries: June for the staged ledgers, and July for the
# subsequent export.
JUNE_CLOSE = Settings(as_of=date(2024, 6, 30))
JULY_CLOSE = Settings(as_of=date(2024, 7, 31))
