"""Search filters and counts of the jobs that pass them.

A minimum salary filter never excludes jobs without salary data.
"""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    isnull,
    least,
    lit,
    lower,
    max_by,
    min_by,
    posexplode,
    timestamp_millis,
    unix_millis,
    when,
)

from jobsift.functions.text import normalize_filter_key
from jobsift.operators.ordering import Frame, OrderedGroups, Running
from jobsift.schemas import ANNUAL_MAX
from jobsift.settings import DEFAULT_SETTINGS, SearchSettings

# Wildcard city key for searches without a city filter.
ANY_CITY = ""


@dataclass(frozen=True)
class Range:
    """A range from ``low`` (inclusive) to ``high`` (exclusive). ``None`` means unbounded."""

    low: float | datetime | None = None
    high: float | datetime | None = None


def city_keys(city: Column | str = "city") -> Column:
    """Return the city keys a job matches: ``ANY_CITY``, plus its own city if it has one.

    Exploding this array turns the condition "no city filter, or same city" into an equi-join.
    """
    any_city = lit(ANY_CITY)
    city_key = normalize_filter_key(city)
    # array_distinct would build a hash set for every row.
    return when(city_key == any_city, array(any_city)).otherwise(
        array(any_city, city_key)
    )


def passes_salary_floor(min_salary: Column) -> Column:
    """Return whether a job or document passes the nullable ``min_salary`` filter."""
    return (
        min_salary.isNull()
        | isnull(ANNUAL_MAX)
        | (col(ANNUAL_MAX).cast("double") >= min_salary)
    )


def filter_jobs(
    df: DataFrame,
    conditions: Mapping[str, object] | None = None,
    min_salary_annual: float | None = None,
    settings: SearchSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return the jobs or documents that meet all ``conditions`` and the minimum salary filter.

    A condition maps a filterable field to a value, a collection of values or a ``Range``; ``None``
    conditions are ignored. String comparisons are case-insensitive.
    """
    conditions = {
        name: value for name, value in (conditions or {}).items() if value is not None
    }
    settings.require_filterable(*conditions)
    predicates = [
        _build_predicate(df, name, value) for name, value in conditions.items()
    ]
    if min_salary_annual is not None:
        settings.require_filterable(ANNUAL_MAX)
        predicates.append(passes_salary_floor(lit(float(min_salary_annual))))
    return df.where(reduce(and_, predicates, lit(True)))


def filter_counts(
    jobs: DataFrame, requests: DataFrame, predicates: Sequence[Column] = ()
) -> DataFrame:
    """Count the jobs that pass each request's salary filter, its city filter and both.

    Only jobs that satisfy all ``predicates`` are counted. To avoid joining requests to jobs, the
    requested minimum salaries are unioned and sorted with each city's salary levels. A running sum
    from the highest level then gives the number of jobs that meet each minimum.
    """
    infinity = lit(float("inf"))
    salary = col(ANNUAL_MAX).cast("double")
    salary_levels = (
        jobs.where(reduce(and_, predicates, lit(True)))
        .select(
            explode(city_keys()).alias("city_key"),
            coalesce(salary, infinity).alias("level"),
        )
        .groupBy("city_key", "level")
        .agg(count("*").alias("jobs"))
    )
    thresholds = requests.select(
        "request_id",
        posexplode(array(lit(ANY_CITY), normalize_filter_key("city"))).alias(
            "in_city", "city_key"
        ),
        least(coalesce("min_salary_annual", -infinity), infinity).alias("level"),
    )
    # Threshold rows have a null job count, so they sort just before an equal salary level.
    sort_cols = ["level", "jobs", "request_id", "in_city"]
    combined = salary_levels.unionByName(thresholds, allowMissingColumns=True)
    running_totals = OrderedGroups.of(combined, ["city_key"], sort_cols).with_running(
        passing=Running(F.sum, col("jobs"), Frame.AFTER),
        failing=Running(F.sum, col("jobs"), Frame.BEFORE),
        unsalaried=Running(
            F.sum, when(col("level") == infinity, col("jobs")), Frame.AFTER
        ),
    )
    request_counts = running_totals.rows.where(col("jobs").isNull())
    request_counts = request_counts.fillna(0, ["passing", "failing", "unsalaried"])
    return request_counts.groupBy("request_id").agg(
        min_by("passing", "in_city").alias("pass_salary"),
        max_by(col("passing") + col("failing"), "in_city").alias("pass_city"),
        max_by("passing", "in_city").alias("pass_both"),
        max_by("unsalaried", "in_city").alias("pass_both_unsalaried"),
    )


def _build_predicate(df: DataFrame, field: str, condition: object) -> Column:
    # Jobs store the listing time as a timestamp, documents as epoch milliseconds. Convert the
    # literal rather than the column to preserve predicate pushdown.
    is_time_field = field == "listed_at_timestamp"
    is_timestamp_col = is_time_field and field not in df.columns
    column = col("listed_at" if is_timestamp_col else field)

    def to_literal(value: object) -> Column:
        if is_time_field and isinstance(value, datetime) != is_timestamp_col:
            return (timestamp_millis if is_timestamp_col else unix_millis)(lit(value))
        return lit(value)

    if isinstance(condition, Range):
        meets_lower_bound = (
            lit(True) if condition.low is None else column >= to_literal(condition.low)
        )
        return (
            meets_lower_bound
            if condition.high is None
            else meets_lower_bound & (column < to_literal(condition.high))
        )
    is_collection = isinstance(condition, Collection) and not isinstance(condition, str)
    values = list(condition) if is_collection else [condition]
    if any(isinstance(value, str) for value in values):
        return lower(column).isin([value.lower() for value in values])
    return column.isin([to_literal(value) for value in values])
