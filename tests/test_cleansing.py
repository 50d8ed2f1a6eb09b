"""Tests for field-level cleansing. The malformed values are synthetic."""

import sys
from datetime import date
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation, localcontext
from itertools import product

import pytest
from pyspark.sql import functions as F

from sitetally.functions.parsing import parse_date, parse_integer, parse_money
from sitetally.functions.text import (
    MISSING_MARKERS,
    WHITE_SPACE,
    invoice_number_key,
    null_if_missing,
    strip,
    vendor_name_key,
)
from sitetally.ledgers import INVOICES, ORDERS
from sitetally.operators.cleansing.cells import conform_schema, count_invalid_values
from sitetally.sources.exports import build_string_schema
from tests.compare import collect_by_key

NO_BREAK_SPACE = "\N{NO-BREAK SPACE}"
EM_SPACE = "\N{EM SPACE}"
MARCH_5 = date(2024, 3, 5)


@pytest.fixture(params=["true", "false"])
def apply(request, spark, configure):
    configure("spark.sql.ansi.enabled", request.param)

    def apply_to_values(column_fn, values):
        df = spark.createDataFrame([(value,) for value in values], "cell string")
        return dict(df.select("cell", column_fn(F.col("cell"))).collect())

    return apply_to_values


def test_whitespace_matches_unicode_definition():
    spaces = {chr(code) for code in range(sys.maxunicode + 1) if chr(code).isspace()}
    assert set(WHITE_SPACE) == spaces - set("\x1c\x1d\x1e\x1f")


def test_only_exact_missing_markers_become_null(apply):
    expected = dict.fromkeys([None, "", "NA", "N/A", "NULL", "nan", "\\N", "#N/A N/A"])
    expected |= {text: text for text in (" NA", "Null", " ", "0", "NAN")}
    assert apply(null_if_missing, expected) == expected


def test_strip_keeps_inner_space_and_leading_zeros(apply):
    expected = {
        f"\t{NO_BREAK_SPACE}0 01{EM_SPACE}\n": "0 01",
        " \t": "",
        None: None,
        "\x1fa": "\x1fa",
    }
    assert apply(strip, expected) == expected


def test_comparison_keys(apply):
    invoice_numbers = {
        "inv-01/a": "INV01A",
        " \N{LATIN SMALL LETTER SHARP S}_7": "7",
        "--": "",
    }
    vendor_names = {
        f"Fa\xc7ade{NO_BREAK_SPACE}Co., Ltd.": "fa\xe7adecoltd",
        "A-B & C": "a-b&c",
    }
    assert apply(invoice_number_key, invoice_numbers) == invoice_numbers
    assert apply(vendor_name_key, vendor_names) == vendor_names


@pytest.mark.parametrize("zone", ["Pacific/Kiritimati", "America/Adak"])
def test_parse_date(apply, configure, zone):
    configure("spark.sql.session.timeZone", zone)
    expected = {
        **dict.fromkeys(["2024-03-05", "03/05/2024", "3/5/2024"], MARCH_5),
        f"{EM_SPACE}2024-03-05\n": MARCH_5,
        **dict.fromkeys(
            ["2024-03-05 00:00", "2024-03-05T23:45-11", "2024-03-05 a\nb"], MARCH_5
        ),
        **dict.fromkeys(
            [None, "", "x", "45305", "2024", "2024-3-5", "2024-03-051", "2024-03 1"]
        ),
        **dict.fromkeys(
            ["2024-02-30", "25/03/2024", "3/5/24", "3/5/2024 10:00", "+2024-03-05"]
        ),
        **dict.fromkeys(
            ["0000-01-01", "0000-01", "1/1/0000", "2023-02-29", "today", "epoch"]
        ),
        "2024-03": date(2024, 3, 1),
        "2/29/2024": date(2024, 2, 29),
        "0001-01-01": date.min,
        "1582-10-10": date(1582, 10, 10),
        "9999-12-31": date.max,
    }
    assert apply(parse_date, expected) == expected


def test_parse_money(apply):
    expected = {
        "1.005": Decimal("1.01"),
        "-1.005": Decimal("-1.01"),
        "1.00" + "4" + "9" * 60: Decimal("1.00"),
        f"{NO_BREAK_SPACE}+1.2E+3 ": Decimal(1200),
        "0" * 60 + "7": Decimal(7),
        "9999999999999999.994": Decimal("9999999999999999.99"),
        **dict.fromkeys(["0e99", "1e-999999999", "1e-" + "9" * 30], Decimal(0)),
        **dict.fromkeys(
            ["9999999999999999.995", "1e17", "1e999999999", "1e" + "9" * 30]
        ),
        **dict.fromkeys(
            [None, "", "1,000", "(5)", "inf", "NaN", "1d", "0x10", "1 0", "1_0"]
        ),
        **dict.fromkeys(["\N{INDIAN RUPEE SIGN}12", "\N{DEVANAGARI DIGIT ONE}"]),
    }
    assert apply(parse_money, expected) == expected


def test_parse_integer_rejects_fractions_and_overflow(apply):
    expected = {
        **dict.fromkeys(["30", "30.0", "+30.", "3e1", "300e-1", ".3E2", " 030 "], 30),
        **dict.fromkeys(
            ["30.5", "Net 30", "30." + "0" * 60 + "1", "1e-999999999", str(2**31)]
        ),
        str(-(2**31)): -(2**31),
    }
    assert apply(lambda col: parse_integer(col, "int"), expected) == expected
    expected_longs = {
        str(2**63 - 1): 2**63 - 1,
        f"{2**63 - 1}.0": 2**63 - 1,
        str(2**63): None,
    }
    assert apply(parse_integer, expected_longs) == expected_longs


def test_numeric_parsers_match_python_decimal_on_short_strings(apply):
    inputs = [
        "".join(chars)
        for length in range(1, 6)
        for chars in product("015.e-+", repeat=length)
    ]
    expected_money = dict.fromkeys(inputs)
    expected_integers = dict.fromkeys(inputs)
    with localcontext() as context:
        context.prec = 60
        for text in inputs:
            try:
                value = Decimal(text)
            except InvalidOperation:
                continue
            if abs(value) < 10**16:
                expected_money[text] = value.quantize(Decimal("0.01"), ROUND_HALF_UP)
            if abs(value) < 2**63 and value == int(value):
                expected_integers[text] = int(value)
    assert apply(parse_money, inputs) == expected_money
    assert apply(parse_integer, inputs) == expected_integers


def test_parsers_trim_whitespace_and_return_null_for_missing_markers(apply):
    valid_cases = {
        parse_date: ("2024-03-05", MARCH_5),
        parse_money: ("1", 1),
        parse_integer: ("1", 1),
    }
    for parse, (text, value) in valid_cases.items():
        expected = {WHITE_SPACE + text + WHITE_SPACE: value, f"\x1f{text}": None}
        expected |= dict.fromkeys(MISSING_MARKERS)
        assert apply(parse, expected) == expected


def test_conform_schema_resolves_columns_by_name_and_trims_only_identifiers(spark):
    record = dict.fromkeys(reversed(INVOICES.columns), "N/A")
    record |= {"cost_code": " 001\t", "po_number": " NA", "vendor_id": "7.0"}
    record["payment_status"] = "Paid "
    del record["payment_date"]
    raw_df = spark.createDataFrame(
        [tuple(record.values())], build_string_schema(record)
    )
    conformed_df = conform_schema(raw_df, INVOICES)
    assert conformed_df.schema == INVOICES.schema
    non_null_values = {
        "cost_code": "001",
        "po_number": "NA",
        "payment_status": "Paid ",
        "vendor_id": 7,
    }
    assert (
        conformed_df.first().asDict()
        == dict.fromkeys(INVOICES.columns) | non_null_values
    )


def test_profile_distinguishes_missing_from_unparseable_values(spark):
    rows = [
        (value,) * len(ORDERS.columns)
        for value in (None, "NA", " ", "2024-03-05", "12")
    ]
    raw_df = spark.createDataFrame(rows, build_string_schema(ORDERS.columns))
    profile = collect_by_key(count_invalid_values(raw_df, ORDERS), "column_name")
    assert profile["po_status"][2:] == (5, 2, 0)
    assert profile["po_date"][2:] == profile["po_amount"][2:] == (5, 2, 2)
