"""Store maintenance: annual pay, updates, deletes and publishing.

Updates are partial. Both updates and deletes may arrive late, duplicated or out of order.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    count,
    explode,
    isnotnull,
    isnull,
    lit,
    sequence,
    struct,
    when,
)

from jobsift.functions.salary import with_annual_pay
from jobsift.operators.documents import Corpus
from jobsift.operators.integrity import drop_orphans
from jobsift.operators.lookups import Keys, prune_by_keys
from jobsift.operators.ordering import Frame, OrderedGroups, Running
from jobsift.schemas import (
    ANNUAL_PAY_COLUMNS,
    COMPANIES,
    INPUT_JOBS,
    JOB_CHANGES,
    JOB_SKILLS,
    RAW_PAY_COLUMNS,
)
from jobsift.session import run_concurrently
from jobsift.sources.scratch import materialize, new_scratch_path
from jobsift.sources.store import (
    JobStore,
    open_target_store,
    publish_tables,
    reconcile_tables,
)

EDITABLE_COLUMNS = ("title", "description", "city", *RAW_PAY_COLUMNS)
_EDIT_ORDER = ("changed_at", "change_id")


def annualize_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store every job with its annual pay range and return the stored ranges."""
    jobs = with_annual_pay(
        spark.read.schema(INPUT_JOBS).parquet(f"{data_dir}/jobs.parquet")
    )
    store = JobStore(spark, new_scratch_path(spark, "store"))
    store.copy_in(jobs=jobs)
    return store.jobs.select("id", *ANNUAL_PAY_COLUMNS)


def apply_job_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the updates and return every job's editable columns and annual pay."""
    jobs = with_annual_pay(
        spark.read.schema(INPUT_JOBS).parquet(f"{data_dir}/jobs.parquet")
    )
    job_changes = spark.read.schema(JOB_CHANGES).parquet(
        f"{data_dir}/job_changes.parquet"
    )
    store = JobStore(spark, new_scratch_path(spark, "store"))
    store.copy_in(jobs=jobs)
    apply_updates(store, job_changes)
    return store.jobs.select("id", *EDITABLE_COLUMNS, *ANNUAL_PAY_COLUMNS)


def cascade_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete jobs and their skills, and return each original job's status and skill counts."""
    jobs = with_annual_pay(
        spark.read.schema(INPUT_JOBS).parquet(f"{data_dir}/jobs.parquet")
    )
    job_skills = spark.read.schema(JOB_SKILLS.schema).parquet(
        f"{data_dir}/job_skills.parquet"
    )
    job_changes = spark.read.schema(JOB_CHANGES).parquet(
        f"{data_dir}/job_changes.parquet"
    )

    store = JobStore(spark, new_scratch_path(spark, "store"))
    store.copy_in(jobs=jobs, job_skills=job_skills)
    deleted = delete_jobs(store, job_changes)

    def count_skills(job_skills: DataFrame, alias: str) -> DataFrame:
        return job_skills.groupBy(col("job_id").alias("id")).agg(
            count("*").alias(alias)
        )

    return (
        jobs.select("id")
        .join(store.jobs.select("id", lit(False).alias("is_deleted")), "id", "left")
        .join(deleted, "id", "left")
        .join(count_skills(job_skills, "skills_before"), "id", "left")
        .join(count_skills(store.job_skills, "skills_after"), "id", "left")
        .fillna({"is_deleted": True, "skills_before": 0, "skills_after": 0})
    )


def salary_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return annual pay versions with validity periods (SCD Type 2) for jobs with pay updates."""
    jobs = with_annual_pay(
        spark.read.schema(INPUT_JOBS).parquet(f"{data_dir}/jobs.parquet")
    )
    job_changes = spark.read.schema(JOB_CHANGES).parquet(
        f"{data_dir}/job_changes.parquet"
    )
    return build_salary_history(jobs, job_changes)


def table_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the three tables to an empty store, read them back and reconcile every column."""
    companies = spark.read.schema(COMPANIES.schema).parquet(
        f"{data_dir}/companies.parquet"
    )
    jobs = with_annual_pay(
        spark.read.schema(INPUT_JOBS).parquet(f"{data_dir}/jobs.parquet")
    )
    job_skills = spark.read.schema(JOB_SKILLS.schema).parquet(
        f"{data_dir}/job_skills.parquet"
    )

    corpus = Corpus(companies, jobs, job_skills)
    store = open_target_store(spark, new_scratch_path(spark, "published"))
    publish_tables(corpus, store)
    return reconcile_tables(corpus, store)


def apply_updates(store: JobStore, changes: DataFrame) -> DataFrame:
    """Apply the updates in ``changes`` and recompute annual pay. Deletes are ignored.

    Only the updated jobs are written. Returns the rejected updates, which are also upserted into
    the store's ``rejected_updates`` table.
    """
    updated_keys = Keys.of(changes.where(col("op") == "update"), "job_id")
    updated_jobs = edited_jobs(store.jobs_with(updated_keys), net_changes(changes))
    with store.transaction():
        _, rejected = run_concurrently(
            store.spark,
            lambda: store.upsert("jobs", updated_jobs, ["id"]),
            lambda: store.upsert(
                "rejected_updates", rejected_updates(changes), ["change_id"]
            ),
        )
    return rejected


def delete_jobs(store: JobStore, changes: DataFrame) -> DataFrame:
    """Apply the deletes in ``changes`` to jobs and their skills in one transaction.

    Returns the ``id`` and ``deleted_at`` of each deleted job.
    """
    deleted = materialize(deleted_jobs(store.jobs, changes), "deleted")
    store.delete("jobs", deleted.select("id"))
    return deleted


def rejected_updates(changes: DataFrame) -> DataFrame:
    """Return the distinct updates that are rejected in full, with the rejection reason."""
    rejected = changes.where((col("op") == "update") & _clears_title())
    reason = lit("null_title").alias("reason")
    return rejected.select("change_id", "job_id", "changed_at", reason).distinct()


def net_changes(
    changes: DataFrame, columns: Sequence[str] = EDITABLE_COLUMNS
) -> DataFrame:
    """Return, per job ``id``, ``deleted_at`` and each column's latest accepted ``<column>_edit``.

    As a plain aggregation, this is insensitive to ordering and duplicates, reduces a frequently
    updated job to one row before the shuffle, and works unchanged on a streaming DataFrame.
    """
    return changes.groupBy(col("job_id").alias("id")).agg(
        F.min(when(col("op") == "delete", col("changed_at"))).alias("deleted_at"),
        *(F.max(_edit(name)).alias(f"{name}_edit") for name in columns),
    )


def edited_value(column: str) -> Column:
    """Return the value of ``column`` after its net edit, which may have set it to null."""
    edit = col(f"{column}_edit")
    return when(edit.isNull(), col(column)).otherwise(edit["value"])


def edited_jobs(jobs: DataFrame, net_edits: DataFrame) -> DataFrame:
    """Apply ``net_changes`` output and return only the edited jobs, with annual pay recomputed."""
    has_edit = reduce(or_, (isnotnull(f"{name}_edit") for name in EDITABLE_COLUMNS))
    edited = prune_by_keys(jobs, net_edits, ["id"]).join(
        net_edits.where(has_edit), "id"
    )
    edited = edited.withColumns({name: edited_value(name) for name in EDITABLE_COLUMNS})
    return with_annual_pay(edited).select(jobs.columns)


def deleted_jobs(jobs: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the ``id`` and earliest ``deleted_at`` of each existing job with a delete event."""
    return drop_orphans(
        net_changes(changes.where(col("op") == "delete"), []), "id", jobs
    )


def accepted_edits(changes: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return accepted updates to any of ``columns`` by job ``id``, as ``own_<column>`` structs."""
    edits = changes.select(
        col("job_id").alias("id"),
        *_EDIT_ORDER,
        *(_edit(name).alias(f"own_{name}") for name in columns),
    )
    return edits.where(reduce(or_, (isnotnull(f"own_{name}") for name in columns)))


def build_salary_history(jobs: DataFrame, changes: DataFrame) -> DataFrame:
    """Build the annual pay history of each job with pay updates. Version 0 is the stored row."""
    edits = accepted_edits(changes, RAW_PAY_COLUMNS)
    running_edits = OrderedGroups.of(
        edits.distinct(), ["id"], _EDIT_ORDER
    ).with_running(
        edit_no=Running(F.sum, lit(1)),
        next_changed_at=Running(F.min, col("changed_at"), Frame.AFTER),
        **{
            f"{name}_edit": Running(F.max, col(f"own_{name}"))
            for name in RAW_PAY_COLUMNS
        },
    )
    # A job's first edit produces two versions: the stored row it supersedes and the updated row.
    edit_no = col("edit_no")
    version_no = explode(sequence(when(edit_no == 1, 0).otherwise(edit_no), edit_no))
    stored_pay = jobs.select("id", "created_at", *RAW_PAY_COLUMNS)
    versions = running_edits.rows.join(stored_pay, "id").withColumn(
        "version_no", version_no
    )

    def pick_by_version(initial: Column, edited: Column) -> Column:
        return when(col("version_no") == 0, initial).otherwise(edited)

    raw_pay = {
        name: pick_by_version(col(name), edited_value(name)) for name in RAW_PAY_COLUMNS
    }
    return with_annual_pay(versions.withColumns(raw_pay)).select(
        "id",
        col("version_no").cast("int"),
        pick_by_version(lit(None), col("change_id")).alias("change_id"),
        pick_by_version(col("created_at"), col("changed_at")).alias("valid_from"),
        pick_by_version(col("changed_at"), col("next_changed_at")).alias("valid_to"),
        *ANNUAL_PAY_COLUMNS,
    )


def _updates_column(column: str) -> Column:
    return array_contains("set_columns", column).eqNullSafe(True)


def _clears_title() -> Column:
    return _updates_column("title") & isnull("title")


def _edit(column: str) -> Column:
    """Wrap an accepted update's value for ``column`` in a struct that sorts by change time."""
    is_edit = (col("op") == "update") & _updates_column(column) & ~_clears_title()
    return when(is_edit, struct(*_EDIT_ORDER, col(column).alias("value")))
