"""Audit the hits shown to visitors against each job's state at view time.

A live index lags behind the store. Replaying the change log reveals how often that lag caused a
deleted job, or one that no longer matched the filters, to be shown.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, when

from jobsift.functions.salary import with_annual_pay
from jobsift.functions.text import normalize_filter_key
from jobsift.operators.filters import ANY_CITY, passes_salary_floor
from jobsift.operators.ordering import OrderedGroups, Running
from jobsift.operators.partitioning import skew_join
from jobsift.queries.maintenance import accepted_edits, edited_value, net_changes
from jobsift.schemas import (
    ANNUAL_MAX,
    INPUT_JOBS,
    JOB_CHANGES,
    RAW_PAY_COLUMNS,
    RESULT_VIEWS,
    VIEW_HITS,
)
from jobsift.sources.scratch import materialize

FILTER_COLUMNS = ("city", *RAW_PAY_COLUMNS)


def audit_shown_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hits whose job was unknown, deleted or did not match the filters at view time."""
    jobs = spark.read.schema(INPUT_JOBS).parquet(f"{data_dir}/jobs.parquet")
    job_changes = spark.read.schema(JOB_CHANGES).parquet(
        f"{data_dir}/job_changes.parquet"
    )
    result_views = spark.read.schema(RESULT_VIEWS).parquet(
        f"{data_dir}/result_views.parquet"
    )
    view_hits = spark.read.schema(VIEW_HITS).parquet(f"{data_dir}/view_hits.parquet")
    return find_invalid_hits(view_hits, result_views, jobs, job_changes)


def find_invalid_hits(
    view_hits: DataFrame, result_views: DataFrame, jobs: DataFrame, changes: DataFrame
) -> DataFrame:
    """Return the hits that were invalid at view time, with the reason in ``fault``.

    ``fault`` is the first that applies of ``unknown_job``, ``deleted``, ``wrong_city`` and
    ``below_floor``. The last two include ``job_city`` and ``annual_max`` as of the view.
    Redelivered rows are deduplicated, and hits with no matching view are dropped.
    """
    filters = normalize_filter_key("city").alias("scope"), col(
        "min_salary_annual"
    ).alias("floor")
    views = result_views.select("view_id", "viewed_at", *filters).distinct()
    hits = view_hits.select("hit_id", "view_id", col("job_id").alias("id"), "opened")
    shown_hits = skew_join(hits, views, ["view_id"], "hit_id")
    is_deleted = col("deleted_at") <= col("viewed_at")
    missing_fault = when(isnull("is_stored"), "unknown_job").when(is_deleted, "deleted")
    city_fault = when(
        ~col("scope").isin(lit(ANY_CITY), normalize_filter_key("city")), "wrong_city"
    )
    fault = coalesce(
        missing_fault,
        city_fault.when(~passes_salary_floor(col("floor")), "below_floor"),
    )
    audited_hits = with_annual_pay(
        _join_jobs_as_of_view(shown_hits, jobs, changes)
    ).select(
        "hit_id",
        "view_id",
        col("id").alias("job_id"),
        "viewed_at",
        "opened",
        fault.alias("fault"),
        when(missing_fault.isNull(), col("city")).alias("job_city"),
        when(missing_fault.isNull(), col(ANNUAL_MAX)).alias("annual_max"),
    )
    return audited_hits.dropna(subset="fault").distinct()


def _join_jobs_as_of_view(
    shown_hits: DataFrame, jobs: DataFrame, changes: DataFrame
) -> DataFrame:
    """Add ``is_stored``, ``deleted_at`` and the ``FILTER_COLUMNS`` as of each ``viewed_at``.

    Hits are never joined to individual edits, because one job may have very many of both. Instead,
    hits that follow an edit are unioned with the edits and sorted by time, and the latest value of
    each column is forward-filled.
    """
    edits = accepted_edits(changes, FILTER_COLUMNS).withColumnRenamed(
        "changed_at", "viewed_at"
    )
    job_histories = (
        jobs.select("id", *FILTER_COLUMNS, lit(True).alias("is_stored"))
        .join(net_changes(changes, []), "id", "left")
        .join(
            edits.groupBy("id").agg(F.min("viewed_at").alias("edited_at")), "id", "left"
        )
    )
    is_edited = (col("edited_at") <= col("viewed_at")).eqNullSafe(True)
    joined_hits = materialize(
        skew_join(shown_hits, job_histories, ["id"], "hit_id", "left"), "shown-jobs"
    )
    # Edits have a null hit_id, so they sort before hits with the same timestamp.
    events = joined_hits.where(is_edited).unionByName(edits, allowMissingColumns=True)
    replayed = OrderedGroups.of(
        events, ["id"], ["viewed_at", "hit_id", "change_id"]
    ).with_running(
        **{
            f"{name}_edit": Running(F.max, col(f"own_{name}"))
            for name in FILTER_COLUMNS
        }
    )
    edited_hits = replayed.rows.where(isnotnull("hit_id"))
    edited_hits = edited_hits.withColumns(
        {name: edited_value(name) for name in FILTER_COLUMNS}
    )
    return joined_hits.where(~is_edited).union(edited_hits.select(joined_hits.columns))
