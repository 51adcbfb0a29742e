"""Builders for small input tables. Omitted columns get a default value or null."""

from datetime import datetime, timedelta, timezone
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from jobsift.functions.salary import with_annual_pay
from jobsift.operators.documents import Corpus
from jobsift.schemas import INPUT_TABLES, JOBS
from jobsift.sources.literals import create_literal_df

START_TIME = datetime(2024, 7, 1, tzinfo=timezone.utc)
RUN_TIME = datetime(2024, 7, 15, tzinfo=timezone.utc)


def time_at(**offset) -> datetime:
    """Return ``START_TIME`` plus ``offset``."""
    return START_TIME + timedelta(**offset)


def pay(low=None, high=None, median=None, period="YEARLY") -> dict:
    """Build the four raw pay columns."""
    amounts = {
        "raw_salary_min": low,
        "raw_salary_max": high,
        "raw_salary_median": median,
    }
    decimal_amounts = {
        name: None if value is None else Decimal(str(value))
        for name, value in amounts.items()
    }
    return {**decimal_amounts, "raw_pay_period": period}


def job(job_id: int, title: str = "Clerk", **columns) -> dict:
    """Build a ``jobs`` row."""
    timestamps = dict.fromkeys(("listed_at", "created_at", "updated_at"), START_TIME)
    return {
        "id": job_id,
        "title": title,
        "is_synthetic": False,
        **timestamps,
        **columns,
    }


def posting_row(row_no: int, job_id: str | None, **columns) -> dict:
    """Build a ``posting_feed`` row."""
    return {"row_no": row_no, "received_at": START_TIME, "job_id": job_id, **columns}


def skill_row(
    row_no: int, job_id: str | None, skill: str | None, received_at=START_TIME
) -> dict:
    """Build a ``skill_feed`` row."""
    return {
        "row_no": row_no,
        "received_at": received_at,
        "job_id": job_id,
        "skill_abr": skill,
    }


def job_skill_rows(job_id: int, *skills: str) -> list[dict]:
    """Build the ``job_skills`` rows for one job."""
    return [{"job_id": job_id, "skill_name": skill} for skill in skills]


def update(change_id: int, job_id: int, minute: int, **values) -> dict:
    """Build a ``job_changes`` row that sets ``values``."""
    change = {
        "change_id": change_id,
        "job_id": job_id,
        "changed_at": time_at(minutes=minute),
    }
    return {**change, "op": "update", "set_columns": list(values), **values}


def deletion_row(change_id: int, job_id: int, minute: int) -> dict:
    """Build a ``job_changes`` row that deletes a job."""
    return {**update(change_id, job_id, minute), "op": "delete"}


def request_row(
    request_id: int, q=None, city=None, floor=None, page=None, size=None
) -> dict:
    """Build a ``search_requests`` row."""
    filters = {"city": city, "min_salary_annual": floor}
    return {
        "request_id": request_id,
        "q": q,
        **filters,
        "page": page,
        "page_size": size,
    }


def search_log_row(
    log_id: int, visitor_id: int | None, second: float, q: str | None, **columns
) -> dict:
    """Build a ``search_log`` row."""
    request_fields = {"visitor_id": visitor_id, "requested_at": time_at(seconds=second)}
    return {"log_id": log_id, **request_fields, "q": q, **columns}


def view(
    view_id: int, visitor_id: int | None, second: float, q: str | None = None
) -> dict:
    """Build a ``result_views`` row."""
    return {
        "view_id": view_id,
        "visitor_id": visitor_id,
        "viewed_at": time_at(seconds=second),
        "q": q,
    }


def view_hit_row(
    hit_id: int, view_id: int, position: int, job_id: int, opened: bool = False
) -> dict:
    """Build a ``view_hits`` row."""
    view_fields = {"view_id": view_id, "position": position}
    return {"hit_id": hit_id, **view_fields, "job_id": job_id, "opened": opened}


def table(spark: SparkSession, name: str, rows=()) -> DataFrame:
    """Create the input table ``name`` from ``rows``, deriving annual pay for ``jobs``."""
    df = create_literal_df(spark, INPUT_TABLES[name], rows)
    return with_annual_pay(df).select(JOBS.schema.names) if name == "jobs" else df


def corpus(spark: SparkSession, jobs=(), companies=(), job_skills=()) -> Corpus:
    """Build a ``Corpus`` from the rows of its three stored tables."""
    return Corpus(
        table(spark, "companies", companies),
        table(spark, "jobs", jobs),
        table(spark, "job_skills", job_skills),
    )


def rows_of(frame: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples in ascending order, nulls first."""
    columns = columns or frame.columns
    return [tuple(row) for row in frame.select(*columns).orderBy(*columns).collect()]


def evaluate_expression(spark: SparkSession, expression, texts: list) -> list:
    """Evaluate an expression over the ``text`` column for each of ``texts``, in order."""
    df = spark.createDataFrame(list(enumerate(texts)), "position int, text string")
    return [row[0] for row in df.orderBy("position").select(expression).collect()]
