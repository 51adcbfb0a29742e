"""End-to-end search pipelines: initial load from CSV files, and incremental refresh from feeds."""

from collections.abc import Mapping
from datetime import datetime
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, least, lit, posexplode

from jobsift.functions.salary import with_annual_pay
from jobsift.operators.documents import Corpus
from jobsift.operators.matching import SearchBatch
from jobsift.operators.ordering import collect_in_rank_order
from jobsift.operators.partitioning import repartition_if_small
from jobsift.queries import PADDING_RATIO, RUN_TIME
from jobsift.queries.indexing import (
    IndexFolder,
    RepairReport,
    build_index,
    repair_index,
)
from jobsift.queries.loading import load_delivery, load_feeds
from jobsift.queries.maintenance import apply_updates, delete_jobs
from jobsift.queries.padding import (
    DEFAULT_SEED,
    DEFAULT_TARGET,
    pad_to_target,
    proportional_target,
)
from jobsift.queries.searching import (
    answer_requests,
    build_search_responses,
    summarize_responses,
)
from jobsift.schemas import (
    COMPANIES,
    COMPANY_FEED,
    CSV_FILES,
    INPUT_JOBS,
    JOB_CHANGES,
    JOB_SKILLS,
    POSTING_FEED,
    SEARCH_REQUESTS,
    SKILL_FEED,
)
from jobsift.session import run_concurrently
from jobsift.settings import DEFAULT_SETTINGS, SearchSettings
from jobsift.sources.csv_feeds import unpack_delivery
from jobsift.sources.exports import export
from jobsift.sources.scratch import new_scratch_path
from jobsift.sources.store import JobStore


def csv_to_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the store and index from the delivered CSV files and return each saved search's hits."""
    csv_files = spark.read.schema(CSV_FILES).parquet(f"{data_dir}/csv_files.parquet")
    requests = spark.read.schema(SEARCH_REQUESTS).parquet(
        f"{data_dir}/search_requests.parquet"
    )
    delivery_dir = new_scratch_path(spark, "delivery")
    unpack_delivery(repartition_if_small(csv_files, "file_id"), delivery_dir)
    return bootstrap(
        delivery_dir,
        requests,
        new_scratch_path(spark, "system"),
        RUN_TIME,
        PADDING_RATIO,
    )


def refresh_to_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the store and index, then run every saved search and flag hits on newly added jobs."""
    companies = spark.read.schema(COMPANIES.schema).parquet(
        f"{data_dir}/companies.parquet"
    )
    jobs = with_annual_pay(
        spark.read.schema(INPUT_JOBS).parquet(f"{data_dir}/jobs.parquet")
    )
    job_skills = spark.read.schema(JOB_SKILLS.schema).parquet(
        f"{data_dir}/job_skills.parquet"
    )
    company_feed = spark.read.schema(COMPANY_FEED).parquet(
        f"{data_dir}/company_feed.parquet"
    )
    posting_feed = spark.read.schema(POSTING_FEED).parquet(
        f"{data_dir}/posting_feed.parquet"
    )
    skill_feed = spark.read.schema(SKILL_FEED).parquet(f"{data_dir}/skill_feed.parquet")
    job_changes = spark.read.schema(JOB_CHANGES).parquet(
        f"{data_dir}/job_changes.parquet"
    )
    requests = spark.read.schema(SEARCH_REQUESTS).parquet(
        f"{data_dir}/search_requests.parquet"
    )

    raw_feeds = {
        "companies": company_feed,
        "postings": posting_feed,
        "skills": skill_feed,
    }
    index = IndexFolder(spark, new_scratch_path(spark, "index"))
    store = JobStore(spark, new_scratch_path(spark, "store"))
    run_concurrently(
        spark,
        lambda: build_index(index, Corpus(companies, jobs, job_skills)),
        lambda: store.copy_in(companies=companies, jobs=jobs, job_skills=job_skills),
    )
    refresh_store_and_index(raw_feeds, job_changes, store, index, RUN_TIME)
    batch = SearchBatch.prepare(index.open(), requests)
    responses = export(
        summarize_responses(build_search_responses(batch)),
        new_scratch_path(spark, "answers"),
    )
    new_hits = (
        responses.select("request_id", posexplode("hit_ids").alias("rank", "id"))
        .join(jobs, "id", "left_anti")
        .groupBy("request_id")
        .agg(collect_in_rank_order(col("id")).alias("new_hit_ids"))
    )
    page = col("page").cast("long")
    page_size = col("page_size")
    return responses.join(new_hits, "request_id", "left").select(
        *responses.drop("hit_ids", "hit_titles").columns,
        ((least(page, page_size) >= 1) & (page * page_size < col("total_hits"))).alias(
            "has_next_page"
        ),
        "hit_ids",
        coalesce("new_hit_ids", array()).alias("new_hit_ids"),
    )


def bootstrap(
    csv_dir: str,
    requests: DataFrame,
    root: str,
    run_time: datetime,
    target: int | Fraction = DEFAULT_TARGET,
    seed: int = DEFAULT_SEED,
    settings: SearchSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Load, pad, index and search, writing to ``store``, ``index`` and ``results`` under ``root``.

    ``target`` is the job count to pad to or, as a ``Fraction``, its ratio to the real job count.
    Hits exclude synthetic jobs, while ``total_indexed_jobs`` includes them. Every stage is
    idempotent, adding only missing data or overwriting its output, so a failed run can be retried.
    """
    spark = requests.sparkSession
    store = JobStore(spark, f"{root}/store")
    index = IndexFolder(spark, f"{root}/index")
    load_delivery(store, csv_dir, run_time)
    if isinstance(target, Fraction):
        target = proportional_target(store, target)
    pad_to_target(store, run_time, target, seed)
    report = build_index(index, store, settings)
    hits = answer_requests(
        index.open().where(~col("is_synthetic")), requests, f"{root}/results"
    )
    return hits.withColumn(
        "total_indexed_jobs", lit(report.documents_written).cast("long")
    )


def refresh_store_and_index(
    feeds: Mapping[str, DataFrame],
    changes: DataFrame,
    store: JobStore,
    index: IndexFolder,
    run_time: datetime,
) -> RepairReport:
    """Load the feeds, apply updates and then deletes, and reconcile the index with the store.

    Each stage commits atomically, and the last one diffs the index against the store instead of
    relying on earlier stages' results, so a run that fails at any point can be retried.
    """
    load_feeds(store, feeds, run_time)
    apply_updates(store, changes)
    delete_jobs(store, changes)
    return repair_index(index, store)
