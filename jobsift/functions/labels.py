"""Column expressions that format the display labels of a job listing."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    translate,
    upper,
    when,
)

from jobsift.functions.salary import lookup_by_pay_period, raw_pay_bounds
from jobsift.functions.text import empty_to_null
from jobsift.schemas import ANNUAL_MAX, ANNUAL_MIN

# Display strings used in job listings.
PERIOD_SUFFIXES = {"HOURLY": "/hr", "WEEKLY": "/wk", "MONTHLY": "/mo", "YEARLY": "/yr"}
MISSING_SALARY_LABEL = "Salary not listed"
MISSING_LOCATION_LABEL = "Location unspecified"
MISSING_DESCRIPTION_LABEL = "No description provided."
REMOTE_TAG = "Remote"


def format_salary_label() -> Column:
    """Pay as typed, with its annual equivalent unless yearly: ``$35/hr (≈ $72,800/yr)``."""
    raw_label = concat(
        _format_dollar_range(*raw_pay_bounds()), lookup_by_pay_period(PERIOD_SUFFIXES)
    )
    annual_label = _format_dollar_range(col(ANNUAL_MIN), col(ANNUAL_MAX))
    return (
        when(~col("has_salary_data"), MISSING_SALARY_LABEL)
        .when(upper("raw_pay_period") == "YEARLY", raw_label)
        .otherwise(concat(raw_label, lit(" (≈ "), annual_label, lit("/yr)")))
    )


def format_summary_line() -> Column:
    """Format the company and city line shown under a job title in search results."""
    return concat(
        "company_name", lit(" — "), coalesce("city", lit(MISSING_LOCATION_LABEL))
    )


def format_detail_location() -> Column:
    """Format the city and state, omitting whichever is missing."""
    location = concat_ws(", ", empty_to_null("city"), empty_to_null("state"))
    return coalesce(empty_to_null(location), lit(MISSING_LOCATION_LABEL))


def build_tags() -> Column:
    """Build the tag array: the human-readable work type, then a remote tag if applicable."""
    work_type = translate(empty_to_null("work_type"), "_", " ")
    return array_compact(array(work_type, when(col("remote_allowed"), REMOTE_TAG)))


def format_description() -> Column:
    """Return the description, or a placeholder if it is null or empty."""
    return coalesce(empty_to_null("description"), lit(MISSING_DESCRIPTION_LABEL))


def _format_dollar_range(low: Column, high: Column) -> Column:
    return concat_ws(
        " – ", _format_dollars(low), when(low != high, _format_dollars(high))
    )


def _format_dollars(amount: Column) -> Column:
    # Round first, because format_number uses half-even rounding.
    formatted = call_function("format_number", F.round(amount, 3), lit("#,##0.###"))
    return concat(lit("$"), formatted)
