"""Derive annual pay from the raw amounts and pay period entered by an employer.

Pay is annualized at write time, so that $35 an hour passes a $60,000 filter.
"""

from collections.abc import Mapping
from functools import cache
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, create_map, lit, try_element_at, upper, when

from jobsift.schemas import ANNUAL_MAX, ANNUAL_MIN, RAW_AMOUNT_COLUMNS

# Pay periods per working year, and the plausible range of annual pay.
PERIODS_PER_YEAR = {"HOURLY": 2080, "WEEKLY": 52, "MONTHLY": 12, "YEARLY": 1}
MIN_PLAUSIBLE_ANNUAL_PAY = 1_000
MAX_PLAUSIBLE_ANNUAL_PAY = 2_000_000


def lookup_by_pay_period(values: Mapping[str, object]) -> Column:
    """Look up a job's pay period in ``values``, ignoring case. Return null if it is not found."""
    lookup_map = create_map(*map(lit, chain.from_iterable(values.items())))
    return try_element_at(lookup_map, upper("raw_pay_period"))


def raw_pay_bounds() -> tuple[Column, Column]:
    """Return the minimum and maximum pay per period, each falling back to the median if null."""
    return (
        coalesce("raw_salary_min", "raw_salary_median"),
        coalesce("raw_salary_max", "raw_salary_median"),
    )


def with_annual_pay(jobs: DataFrame) -> DataFrame:
    """Set the annual minimum, the annual maximum and ``has_salary_data`` from the raw pay.

    A job with an unknown period, a missing bound or implausible pay has no salary data.
    """
    return jobs.withColumns(_annual_pay_columns())


def classify_salary() -> Column:
    """Return ``ok``, ``inverted`` (minimum above maximum) or the reason a job has no annual pay."""
    low, high = _annual_pay_bounds()
    return (
        when(coalesce(*RAW_AMOUNT_COLUMNS).isNull(), "no_amount")
        .when(lookup_by_pay_period(PERIODS_PER_YEAR).isNull(), "unknown_period")
        .when(low.isNull() | high.isNull(), "missing_bound")
        .when(high < MIN_PLAUSIBLE_ANNUAL_PAY, "too_low")
        .when(low > MAX_PLAUSIBLE_ANNUAL_PAY, "too_high")
        .when(low > high, "inverted")
        .otherwise("ok")
    )


@cache
def _annual_pay_columns() -> dict[str, Column]:
    low, high = _annual_pay_bounds()
    is_plausible = coalesce(
        (high >= MIN_PLAUSIBLE_ANNUAL_PAY) & (low <= MAX_PLAUSIBLE_ANNUAL_PAY),
        lit(False),
    )
    return {
        ANNUAL_MIN: when(is_plausible, low),
        ANNUAL_MAX: when(is_plausible, high),
        "has_salary_data": is_plausible,
    }


def _annual_pay_bounds() -> tuple[Column, Column]:
    periods_per_year = lookup_by_pay_period(PERIODS_PER_YEAR)
    low, high = raw_pay_bounds()
    return F.round(low * periods_per_year, 2), F.round(high * periods_per_year, 2)
