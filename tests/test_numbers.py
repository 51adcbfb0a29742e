"""Tests for parsing numbers from feed text."""

import random
from decimal import ROUND_HALF_UP, Context, Decimal

from pyspark.sql.functions import struct, unix_millis

from jobsift.functions.numbers import (
    parse_amount,
    parse_double,
    parse_epoch_millis,
    parse_long,
)
from tests.builders import evaluate_expression

# Synthetic malformed inputs, some of which a lenient cast would accept.
INVALID_NUMBERS = [
    None,
    "",
    " ",
    ".",
    "e5",
    "1e",
    "$5",
    "1,000",
    "NaN",
    "Infinity",
    "0x10",
    "5d",
    "１２",
    "\u00a01",
]


def assert_evaluates_to(spark, expression, cases: dict) -> None:
    cases = cases | dict.fromkeys(INVALID_NUMBERS)
    assert (
        dict(zip(cases, evaluate_expression(spark, expression, list(cases)))) == cases
    )


def test_parse_long_accepts_only_exact_integers_in_range(spark):
    twelve_notations = [
        "12",
        " 012 ",
        "12.0",
        "1.2E1",
        "+12.",
        "\t1200e-2\r\n",
        "12." + "0" * 60,
    ]
    invalid_longs = [
        "12.5",
        "12." + "0" * 60 + "1",
        str(2**63),
        "1e-400",
        "1e2147483647",
        "9" * 22,
    ]
    edge_cases = {
        str(2**63 - 1): 2**63 - 1,
        str(-(2**63)): -(2**63),
        "-0": 0,
        "0e99999999999": 0,
    }
    assert_evaluates_to(
        spark,
        parse_long("text"),
        dict.fromkeys(twelve_notations, 12) | dict.fromkeys(invalid_longs) | edge_cases,
    )


def test_parse_amount_rounds_half_away_from_zero_and_returns_null_on_overflow(spark):
    cases = {
        "8.5000E+04": Decimal(85_000),
        ".0000005": Decimal("0.000001"),
        "-.0000005": Decimal("-0.000001"),
        "1e-999999999": Decimal(0),
        "9" * 18: Decimal("9" * 18),
        "9" * 18 + ".9999995": None,
        "1e40": None,
    }
    assert_evaluates_to(spark, parse_amount("text"), cases)


def test_parse_double_rejects_non_finite_values(spark):
    assert_evaluates_to(
        spark, parse_double("text"), {"6e4": 60_000.0, " 2.5 ": 2.5, "1e400": None}
    )


def test_parse_epoch_millis_truncates_fractions_and_rejects_out_of_range_values(spark):
    cases = {
        "1713398400000": 1_713_398_400_000,
        "1713398400000." + "9" * 40: 1_713_398_400_000,
        "1.7133984E+12": 1_713_398_400_000,
        "-1.9": -1,
        "-62135596800000": -62_135_596_800_000,
        "-62135596800001": None,
        "253402300799999.5": 253_402_300_799_999,
        "253402300800000": None,
    }
    assert_evaluates_to(spark, unix_millis(parse_epoch_millis("text")), cases)


def test_parsing_random_scientific_notation_matches_python_decimal(spark):
    rng = random.Random(1)

    def generate_digits(max_length: int) -> str:
        return "".join(rng.choices("0000599", k=rng.randint(1, max_length)))

    texts = [
        f"{rng.choice('+- ')}{generate_digits(12)}.{generate_digits(9)}e{rng.randint(-12, 14)}"
        for _ in range(2000)
    ]
    parsed = evaluate_expression(
        spark, struct(parse_long("text"), parse_amount("text")), texts
    )
    for text, (long_value, amount) in zip(texts, parsed):
        exact = Decimal(text)
        rounded = exact.quantize(Decimal("1e-6"), ROUND_HALF_UP, Context(prec=60))
        assert long_value == (
            exact if exact == int(exact) and abs(exact) < 2**63 else None
        ), text
        assert amount == (rounded if abs(rounded) < 10**18 else None), text
