"""Queries for browsing without search text: filters, facets and listings."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    desc,
    explode,
    inline,
    lit,
    struct,
    transform,
    unix_millis,
)

from jobsift.functions import labels
from jobsift.functions.labels import format_salary_label
from jobsift.functions.salary import with_annual_pay
from jobsift.functions.text import rewrite_terms
from jobsift.operators import facets, filters
from jobsift.operators.documents import Corpus, flatten_jobs
from jobsift.operators.filters import ANY_CITY, city_keys
from jobsift.operators.ordering import top_k
from jobsift.schemas import (
    ANNUAL_MAX,
    COMPANIES,
    INPUT_JOBS,
    JOB_SKILLS,
    SEARCH_REQUESTS,
    TEXT,
    build_schema,
)
from jobsift.settings import DEFAULT_SETTINGS
from jobsift.sources.exports import export
from jobsift.sources.literals import create_literal_df
from jobsift.sources.scratch import new_scratch_path

# Minimum salary options shown in the filter panel.
PRESET_SALARY_FLOORS = (40_000, 60_000, 80_000, 100_000, 150_000)


def list_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the sorted city filter options as JSON and return them."""
    jobs = spark.read.schema(INPUT_JOBS).parquet(f"{data_dir}/jobs.parquet")
    return export(facets.city_list(jobs), new_scratch_path(spark, "cities"), "json")


def facet_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the jobs for each value of the filterable fields, across the whole corpus."""
    jobs = with_annual_pay(
        spark.read.schema(INPUT_JOBS).parquet(f"{data_dir}/jobs.parquet")
    )
    fields = ["city", "state", "work_type", "remote_allowed", "has_salary_data"]
    return facets.facet_distribution(jobs, fields).drop("rank")


def filter_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the jobs matching each saved search's salary filter, city filter, and both combined."""
    jobs = with_annual_pay(
        spark.read.schema(INPUT_JOBS).parquet(f"{data_dir}/jobs.parquet")
    )
    requests = spark.read.schema(SEARCH_REQUESTS).parquet(
        f"{data_dir}/search_requests.parquet"
    )
    return filters.filter_counts(jobs, requests)


def filter_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return remote full-time or contract jobs in four states, listed from March to June 2024.

    Applies a salary floor of $40,000.
    """
    jobs = with_annual_pay(
        spark.read.schema(INPUT_JOBS).parquet(f"{data_dir}/jobs.parquet")
    )
    conditions = {
        "state": ["ju", "qh", "yr", "jd"],
        "work_type": ["full_time", "contract"],
        "remote_allowed": True,
        "listed_at_timestamp": filters.Range(
            datetime(2024, 3, 1, tzinfo=timezone.utc),
            datetime(2024, 7, 1, tzinfo=timezone.utc),
        ),
    }
    jobs = filters.filter_jobs(jobs, conditions, 40_000)
    return jobs.select("id", "title", "state", "work_type", "listed_at", ANNUAL_MAX)


def salary_floor_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the jobs shown for each combination of city and preset salary floor."""
    jobs = with_annual_pay(
        spark.read.schema(INPUT_JOBS).parquet(f"{data_dir}/jobs.parquet")
    )
    floor_counts = [
        struct(
            lit(floor).alias("salary_floor"),
            count_if(col(ANNUAL_MAX) >= floor).alias("reaching_jobs"),
        )
        for floor in PRESET_SALARY_FLOORS
    ]
    # Add a placeholder row so that the all-cities option appears even when there are no jobs.
    any_city_df = create_literal_df(
        jobs.sparkSession, build_schema(city_key=TEXT), [{"city_key": ANY_CITY}]
    )
    return (
        jobs.withColumn("city_key", explode(city_keys()))
        .unionByName(any_city_df, allowMissingColumns=True)
        .groupBy("city_key")
        .agg(
            array(*floor_counts).alias("floors"),
            count_if(~col("has_salary_data")).alias("unsalaried_jobs"),
        )
        .select("city_key", inline("floors"), "unsalaried_jobs")
        .withColumn("shown_jobs", col("reaching_jobs") + col("unsalaried_jobs"))
    )


def browse_newest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first page of jobs, newest first, for each city and for all cities combined."""
    jobs = spark.read.schema(INPUT_JOBS).parquet(f"{data_dir}/jobs.parquet")
    jobs_by_city = jobs.select(
        explode(city_keys()).alias("city_key"),
        "id",
        col("title").alias("display_title"),
        unix_millis("listed_at").alias("listed_at_timestamp"),
    )
    page_size = DEFAULT_SETTINGS.default_page_size
    latest_jobs = top_k(
        jobs_by_city, ["city_key"], [desc("listed_at_timestamp"), "id"], page_size
    )
    return latest_jobs.select(
        "city_key", "rank", "id", "display_title", "listed_at_timestamp"
    )


def salary_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the formatted salary label for each job."""
    jobs = with_annual_pay(
        spark.read.schema(INPUT_JOBS).parquet(f"{data_dir}/jobs.parquet")
    )
    return jobs.select("id", format_salary_label().alias("salary_label"))


def listing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each job's formatted summary and detail fields and return them."""
    companies = spark.read.schema(COMPANIES.schema).parquet(
        f"{data_dir}/companies.parquet"
    )
    jobs = with_annual_pay(
        spark.read.schema(INPUT_JOBS).parquet(f"{data_dir}/jobs.parquet")
    )
    job_skills = spark.read.schema(JOB_SKILLS.schema).parquet(
        f"{data_dir}/job_skills.parquet"
    )

    listings = flatten_jobs(Corpus(companies, jobs, job_skills)).select(
        "id",
        col("title").alias("display_title"),
        labels.format_summary_line().alias("summary_line"),
        labels.format_detail_location().alias("detail_location"),
        labels.format_salary_label().alias("salary_label"),
        labels.build_tags().alias("tags"),
        transform("skills", lambda skill: rewrite_terms(skill)).alias("skills"),
        labels.format_description().alias("description_text"),
    )
    return export(listings, new_scratch_path(spark, "listings"))
