"""Strict, exact numeric parsing of untrusted string columns. Invalid input yields null."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    col,
    lit,
    regexp_replace,
    timestamp_millis,
    when,
)

from jobsift.schemas import AMOUNT

# Decimal notation with optional sign, fraction, exponent and surrounding ASCII whitespace.
_NUMBER_PATTERN = r"^\s*+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*+\z"
_PLAIN_INTEGER_PATTERN = r"^\d{1,14}\z"

# Valid range of epoch milliseconds: the start of year 1 through the end of year 9999.
_FIRST_MILLI = -62_135_596_800_000
_LAST_MILLI = 253_402_300_799_999


def parse_double(column: str) -> Column:
    """Parse the column as a finite double."""
    value = col(column).try_cast("double")
    return when(
        col(column).rlike(_NUMBER_PATTERN) & (F.abs(value) < float("inf")), value
    )


def parse_amount(column: str) -> Column:
    """Parse the column as a pay amount, rounded to six decimal places (half away from zero)."""
    return _try_cast_decimal(col(column), AMOUNT.simpleString())


def parse_long(column: str) -> Column:
    """Parse the column as a long if it is an exact integer: ``12``, ``012``, ``12.0``, ``1.2E1``."""
    text = col(column)
    rounded = _try_cast_decimal(text, "decimal(20, 0)")
    # Rounding is lossless if and only if the significant digits are unchanged, at any precision.
    is_exact = _significant_digits(text) == _significant_digits(rounded.cast("string"))
    fast_path = when(text.rlike(_PLAIN_INTEGER_PATTERN), text.try_cast("long"))
    return fast_path.when(is_exact, rounded.try_cast("long"))


def parse_epoch_millis(column: str) -> Column:
    """Parse epoch milliseconds as a timestamp in years 1 to 9999, truncating any fraction."""
    text = col(column)
    # The decimal cast rounds, so break up long runs of nines to stop a carry into the integer part.
    carry_safe_text = regexp_replace(text, r"((?:9\.?){17})9", "$10")
    millis = _try_cast_decimal(carry_safe_text, "decimal(38, 20)").try_cast("long")
    fast_path = when(text.rlike(_PLAIN_INTEGER_PATTERN), text.try_cast("long"))
    return timestamp_millis(
        fast_path.when(millis.between(_FIRST_MILLI, _LAST_MILLI), millis)
    )


def _try_cast_decimal(text: Column, decimal_type: str) -> Column:
    # Use a double to filter out extreme exponents, which a decimal cast expands digit by digit.
    approx_value = text.try_cast("double")
    return (
        when(~text.rlike(_NUMBER_PATTERN), None)
        .when(approx_value == 0, "0")
        .when(F.abs(approx_value) < 1e38, text)
        .try_cast(decimal_type)
    )


def _significant_digits(number: Column) -> Column:
    return btrim(regexp_replace(number, r"[eE][+-]?\d+|\D", ""), lit("0"))
