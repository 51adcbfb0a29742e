"""Streaming jobs that consume the change feed of job updates and deletes.

Both run ``net_changes`` as a streaming aggregation. Its state is one row per changed job, holding
the latest update to each column, so late or duplicate changes never overwrite newer values. Each
micro-batch emits the state of the jobs it affected.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, when
from pyspark.sql.streaming import DataStreamWriter

from jobsift.functions.salary import with_annual_pay
from jobsift.functions.text import normalize_filter_key
from jobsift.operators.documents import Corpus, search_documents
from jobsift.operators.integrity import semi_join
from jobsift.operators.lookups import prune_by_keys
from jobsift.queries.indexing import IndexFolder, build_index, write_documents
from jobsift.queries.maintenance import edited_jobs, edited_value, net_changes
from jobsift.schemas import (
    ANNUAL_MAX,
    COMPANIES,
    ID,
    INPUT_JOBS,
    JOB_CHANGES,
    JOB_SKILLS,
    TEXT,
    build_schema,
)
from jobsift.settings import TEXT_FIELDS
from jobsift.sources.scratch import new_scratch_path
from jobsift.sources.table_folder import TableFolder
from jobsift.streaming.replay import Replay, play
from jobsift.streaming.sink import exactly_once

_CITY_CHANGES_SCHEMA = build_schema(id=ID, left_city=TEXT, current_city=TEXT)


def stream_index_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the change feed against the search index and return the resulting documents."""
    companies = spark.read.schema(COMPANIES.schema).parquet(
        f"{data_dir}/companies.parquet"
    )
    jobs = with_annual_pay(
        spark.read.schema(INPUT_JOBS).parquet(f"{data_dir}/jobs.parquet")
    )
    job_skills = spark.read.schema(JOB_SKILLS.schema).parquet(
        f"{data_dir}/job_skills.parquet"
    )
    job_changes = spark.read.schema(JOB_CHANGES).parquet(
        f"{data_dir}/job_changes.parquet"
    )

    corpus = Corpus(companies, jobs, job_skills)
    index = IndexFolder(spark, new_scratch_path(spark, "index"))
    build_index(index, corpus, with_terms=False)
    replay = Replay(job_changes, "change_id")
    play(maintain_search_index(replay.stream, corpus, index), replay)
    output_columns = [
        "id",
        *TEXT_FIELDS,
        "city",
        ANNUAL_MAX,
        "has_salary_data",
        "display_title",
    ]
    return index.documents.select(output_columns)


def stream_city_facet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the job count per city before and after replaying the change feed."""
    jobs = with_annual_pay(
        spark.read.schema(INPUT_JOBS).parquet(f"{data_dir}/jobs.parquet")
    )
    job_changes = spark.read.schema(JOB_CHANGES).parquet(
        f"{data_dir}/job_changes.parquet"
    )
    target = TableFolder(spark, new_scratch_path(spark, "cities"))
    replay = Replay(job_changes, "change_id")
    play(maintain_city_counts(replay.stream, jobs, target), replay)
    return target.read("city_counts")


def maintain_search_index(
    changes: DataFrame, snapshot: Corpus, index: IndexFolder
) -> DataStreamWriter:
    """Upsert the documents of updated jobs and remove those of deleted jobs.

    ``snapshot`` is the store before any changes, from which ``index`` was built.
    """
    rules = index.settings.term_rules

    def apply_batch(batch: DataFrame) -> None:
        updates = batch.where(col("deleted_at").isNull())
        updated_corpus = Corpus(
            snapshot.companies,
            edited_jobs(snapshot.jobs, updates),
            semi_join(
                snapshot.job_skills, updates.select("id").toDF("job_id"), ["job_id"]
            ),
        )
        deleted_ids = batch.where(col("deleted_at").isNotNull()).select("id")
        write_documents(index, search_documents(updated_corpus, rules), deleted_ids)

    return exactly_once(net_changes(changes), index, "changes", apply_batch, "update")


def maintain_city_counts(
    changes: DataFrame, jobs: DataFrame, target: TableFolder
) -> DataStreamWriter:
    """Maintain ``city_counts``: each city's ``initial_count`` in ``jobs`` and its current count.

    The full corpus is counted only once; each micro-batch applies deltas for the jobs it changed.
    """

    def count_deltas(
        df: DataFrame, city: Column, initial: int, current: int
    ) -> DataFrame:
        counts = lit(initial).alias("initial_count"), lit(current).alias("doc_count")
        return df.select(city.alias("city_key"), *counts)

    def write_counts(*count_dfs: DataFrame) -> None:
        counts = (
            reduce(DataFrame.unionByName, count_dfs)
            .where(col("city_key") != "")
            .groupBy("city_key")
            .agg(*(F.sum(name).alias(name) for name in ("initial_count", "doc_count")))
            .where((col("initial_count") > 0) | (col("doc_count") > 0))
        )
        target.replace("city_counts", counts)

    def apply_batch(batch: DataFrame) -> None:
        new_city = when(isnull("deleted_at"), edited_value("city"))
        city_changes = (
            batch.join(prune_by_keys(jobs.select("id", "city"), batch, ["id"]), "id")
            .join(
                prune_by_keys(
                    target.read("moves", _CITY_CHANGES_SCHEMA), batch, ["id"]
                ),
                "id",
                "left",
            )
            .select(
                "id",
                coalesce("current_city", normalize_filter_key("city")).alias(
                    "left_city"
                ),
                normalize_filter_key(new_city).alias("current_city"),
            )
        )
        city_changes = target.upsert("moves", city_changes, ["id"])
        write_counts(
            target.read("city_counts"),
            count_deltas(city_changes, col("left_city"), 0, -1),
            count_deltas(city_changes, col("current_city"), 0, 1),
        )

    if not target.has("city_counts"):
        write_counts(count_deltas(jobs, normalize_filter_key("city"), 1, 1))
    return exactly_once(
        net_changes(changes, ["city"]), target, "cities", apply_batch, "update"
    )
