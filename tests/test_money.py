"""Test money expressions against exact fractions, with ANSI mode enabled and disabled."""

import math
import random
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from sitetally.functions.money import to_crore, percent, ratio_margin
from sitetally.settings import Settings

ROUNDING_EDGE_CASES = [
    ("49999.99", "1"),
    ("50000.00", "-3"),
    ("-10050000", "1000000000"),
    ("4994999.60", "100000000"),
    ("49950000000000000000.00", "1000000000000000000000.01"),
    ("9999999999999999.99", "0.01"),
    ("2000000000000000.01", "10000000000000000"),
    ("20", "100"),
    ("-20", "-100"),
    ("1", "0"),
]


def round_half_away_from_zero(value, places):
    unscaled = math.floor(abs(value) * 10**places + Fraction(1, 2))
    return Fraction(unscaled if value >= 0 else -unscaled, 10**places)


@pytest.fixture(params=["true", "false"])
def pairs(request, spark, configure):
    configure("spark.sql.ansi.enabled", request.param)
    rng = random.Random(0)

    def random_amount():
        limit = 10 ** rng.randint(1, 24)
        return Decimal(rng.randint(-limit, limit)).scaleb(-2)

    rows = [(random_amount(), random_amount()) for _ in range(2000)]
    rows += [
        (Decimal(numerator), Decimal(denominator))
        for numerator, denominator in ROUNDING_EDGE_CASES
    ]
    return spark.createDataFrame(rows, "part decimal(38,2), whole decimal(38,2)")


@pytest.mark.parametrize("places", [2, 4])
def test_to_crore_avoids_double_rounding(pairs, places):
    for rupees, result in pairs.select("part", to_crore("part", places)).collect():
        assert Fraction(result) == round_half_away_from_zero(
            Fraction(rupees) / 10**7, places
        )


@pytest.mark.parametrize("places", [1, 2])
def test_percent_avoids_double_rounding_and_is_null_for_zero_denominator(pairs, places):
    for numerator, denominator, result in pairs.select(
        "*", percent("part", "whole", places)
    ).collect():
        if denominator:
            assert Fraction(result) == round_half_away_from_zero(
                100 * Fraction(numerator) / Fraction(denominator), places
            )
        else:
            assert result is None


def test_ratio_margin_sign_matches_exact_comparison(pairs):
    margin_sign = F.signum(ratio_margin("part", "whole", Decimal("0.20")))
    for numerator, denominator, sign in pairs.select("*", margin_sign).collect():
        if denominator:
            difference = Fraction(numerator) / Fraction(denominator) - Fraction(1, 5)
            assert sign == (difference > 0) - (difference < 0)
        else:
            assert sign is None


def test_float_settings_convert_to_decimal_without_representation_error():
    assert Settings(variation_spike=0.1).variation_spike == Decimal("0.1")
