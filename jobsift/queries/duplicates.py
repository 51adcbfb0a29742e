"""Duplicate detection: companies stored under multiple ids, and reposted jobs."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode,
    greatest,
    least,
    length,
    lit,
    md5,
    overlay,
    regexp_replace,
    sequence,
    struct,
    substring,
    unhex,
    when,
)

from jobsift.functions.text import normalize_filter_key, normalize_words
from jobsift.functions.times import more_than
from jobsift.operators.components import connected_components
from jobsift.operators.ordering import Frame, OrderedGroups, Running
from jobsift.operators.partitioning import skew_join, repartition_if_small
from jobsift.schemas import COMPANIES, INPUT_JOBS

# Stripped from company names before matching, because they don't help identify the employer.
LEGAL_SUFFIXES = ("inc", "llc", "ltd", "co")
MIN_NAME_LENGTH = 8

REPOST_GAP = timedelta(days=30)


def reposted_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find chains of reposted jobs, which show up as duplicates in search results.

    Non-synthetic listings are grouped by company, title and city, ignoring case. Consecutive
    listings in a group belong to the same chain if they are at most ``REPOST_GAP`` apart.
    """
    jobs = spark.read.schema(INPUT_JOBS).parquet(f"{data_dir}/jobs.parquet")
    listings = (
        jobs.where(~col("is_synthetic"))
        .where(col("company_id").isNotNull())
        .withColumns(
            {
                "title": normalize_filter_key("title"),
                "city": normalize_filter_key("city"),
            }
        )
        .select("company_id", "title", "city", "listed_at", "id")
    )
    listed_at = col("listed_at")
    ordered_groups = OrderedGroups.of(
        listings, ["company_id", "title", "city"], ["listed_at", "id"]
    )
    with_neighbours = ordered_groups.with_running(
        position=Running(F.sum, lit(1)),
        previous_at=Running(F.max, listed_at, Frame.BEFORE),
        next_at=Running(F.min, listed_at, Frame.AFTER),
    )
    is_chain_start = coalesce(
        more_than(REPOST_GAP, "previous_at", listed_at), lit(True)
    )
    is_chain_end = coalesce(more_than(REPOST_GAP, listed_at, "next_at"), lit(True))
    with_chain_bounds = with_neighbours.with_running(
        head=Running(F.max, when(is_chain_start, struct("position", "id"))),
        tail_position=Running(F.min, when(is_chain_end, col("position")), Frame.ONWARD),
    )
    position = col("position")
    chain_start = col("head.position")
    chain_end = col("tail_position")
    return with_chain_bounds.rows.where(chain_end > chain_start).select(
        "id",
        col("head.id").alias("chain_id"),
        (position - chain_start).cast("int").alias("repost_no"),
        (chain_end - chain_start + 1).cast("int").alias("chain_size"),
        (position == chain_end).alias("is_latest"),
    )


def company_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each company id to the survivor id of its duplicate group.

    Two companies are linked if they share a city and their names are at most one edit apart. Each
    connected component is a group. All names that share a typo pattern are within one edit of each
    other, so linking each to the lowest id for that pattern avoids pairwise comparison.
    """
    companies = spark.read.schema(COMPANIES.schema).parquet(
        f"{data_dir}/companies.parquet"
    )
    jobs = spark.read.schema(INPUT_JOBS).parquet(f"{data_dir}/jobs.parquet")
    normalized = companies.select(
        "id",
        normalize_filter_key("city").alias("city"),
        _normalized_name().alias("name"),
    )
    normalized = normalized.where(
        (col("city") != "") & (length("name") >= MIN_NAME_LENGTH)
    )
    distinct_names = normalized.groupBy("city", "name").agg(
        F.min("id").alias("first_id")
    )
    # Names are distinct, so each window partition has at most one name per wildcard character value.
    blocking_key = unhex(md5(concat_ws("|", "pattern", "city")))
    fuzzy_matches = (
        repartition_if_small(distinct_names, "first_id")
        .withColumn("at", explode(sequence(lit(1), length("name") + 1)))
        .withColumn("pattern", explode(_typo_patterns()))
        .select(
            "first_id",
            F.min("first_id").over(Window.partitionBy(blocking_key)).alias("id"),
        )
    )
    exact_matches = skew_join(
        normalized, distinct_names, ["city", "name"], "id"
    ).select("first_id", "id")
    edges = exact_matches.union(fuzzy_matches).where(col("id") != col("first_id"))
    components = connected_components(edges).withColumnRenamed("node", "id")

    job_counts = (
        jobs.where(~col("is_synthetic")).groupBy(col("company_id").alias("id")).count()
    )
    members = companies.join(components, "id", "left").select(
        "id", coalesce("root", "id").alias("survivor_id")
    )
    group_stats = (
        members.join(job_counts, "id", "left")
        .groupBy("survivor_id")
        .agg(
            count("*").alias("group_size"),
            coalesce(F.sum("count"), lit(0)).alias("group_jobs"),
        )
    )
    return skew_join(members, group_stats, ["survivor_id"], "id").select(
        "id", *group_stats.columns
    )


def _normalized_name() -> Column:
    """Normalize the company name to lowercase words and strip a trailing legal suffix."""
    return regexp_replace(
        normalize_words("name"), f"(^| )({'|'.join(LEGAL_SUFFIXES)})$", ""
    )


def _typo_patterns() -> Column:
    """Build the substitution, insertion and transposition patterns of ``name`` at position ``at``."""
    current_char = substring("name", "at", 1)
    next_char = substring("name", col("at") + 1, 1)
    sorted_pair = concat(
        lit("~"), least(current_char, next_char), greatest(current_char, next_char)
    )
    return array(
        overlay("name", lit("?"), "at", 1),
        overlay("name", lit("?"), "at", 0),
        overlay("name", sorted_pair, "at", 2),
    )
