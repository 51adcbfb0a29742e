"""Tests for the physical plan properties that determine how the Spark jobs scale."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lower, spark_partition_id, when

from jobsift.functions.text import trigrams
from jobsift.operators import partitioning
from jobsift.operators.components import large_star
from jobsift.operators.integrity import anti_join, repair_company_links
from jobsift.operators.inversion import term_postings
from jobsift.queries.catalog import QUERIES
from jobsift.queries.searching import index_jobs
from jobsift.queries.title_search import MIN_TRIGRAM_SIMILARITY, find_trigram_candidates


@pytest.fixture(autouse=True)
def unabridged_plans(set_conf):
    set_conf("spark.sql.maxMetadataStringLength", 10_000)


@pytest.fixture(scope="module")
def index(spark, rough_dir):
    return index_jobs(spark, rough_dir)


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_postings_are_built_without_shuffle(index):
    assert "Exchange" not in get_executed_plan(
        term_postings(index.documents, index.settings)
    )


def test_trigram_candidates_exclude_most_pairs_sharing_a_trigram(spark, sample_dir):
    jobs_df = spark.read.parquet(f"{sample_dir}/jobs.parquet")
    requests_df = spark.read.parquet(f"{sample_dir}/search_requests.parquet")
    titles_df = jobs_df.select(lower("title").alias("folded")).distinct()
    queries_df = requests_df.select(lower("q").alias("q")).distinct()
    shared_trigrams_df = titles_df.select(explode(trigrams("folded"))).join(
        queries_df.select(explode(trigrams("q"))), "col"
    )
    assert (
        4
        * find_trigram_candidates(titles_df, queries_df, MIN_TRIGRAM_SIMILARITY).count()
        < shared_trigrams_df.count()
    )


def test_skew_join_salts_hot_key_when_other_side_is_too_large_to_broadcast(
    spark, as_if_large, set_conf
):
    set_conf("spark.sql.shuffle.partitions", 32)
    skewed_df = spark.range(60_000).withColumn("key", col("id") * (col("id") % 2))
    joined_df = partitioning.skew_join_with_size(
        skewed_df, spark.range(60_000).toDF("key"), 1, ["key"], "id"
    )
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 60_000 and max(partition_sizes) < 7_000


def test_attribute_filters_are_pushed_down_to_scan(spark, rough_dir):
    plan = get_executed_plan(QUERIES["filter_attributes"](spark, rough_dir))
    assert (
        "EqualTo(remote_allowed,true)" in plan
        and "GreaterThanOrEqual(listed_at," in plan
    )
    assert "description" not in plan


def test_anti_join_with_small_batch_does_not_shuffle_large_store(
    spark, set_conf, monkeypatch
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", 1_000)
    monkeypatch.setattr(partitioning, "BROADCAST_BYTES", 1_000)
    unmatched_df = anti_join(spark.range(-2, 2), spark.range(100_000), ["id"])
    assert re.search(r"BroadcastHashJoin .* LeftSemi", get_executed_plan(unmatched_df))
    assert sorted(row.id for row in unmatched_df.collect()) == [-2, -1]


def test_company_join_spreads_skewed_company_across_partitions(
    spark, as_if_large, set_conf
):
    set_conf("spark.sql.shuffle.partitions", 32)
    company_id = when(col("id") % 3 == 0, 1).when(col("id") % 3 == 1, col("id"))
    jobs_df = spark.range(90_000).withColumn("company_id", company_id)
    linked_df = repair_company_links(jobs_df, spark.range(60_000))
    partition_stats_df = linked_df.groupBy(spark_partition_id()).agg(
        F.count("*"), F.count("company_id")
    )
    _, job_counts, linked_counts = zip(*partition_stats_df.collect())
    assert (sum(job_counts), sum(linked_counts)) == (90_000, 50_000)
    assert max(job_counts) < 10_000


def test_large_star_spreads_giant_component_edges_across_partitions(
    spark, as_if_large, set_conf
):
    set_conf("spark.sql.shuffle.partitions", 32)
    forest_df = spark.range(2, 60_002).toDF("node").withColumn("root", col("node") % 2)
    partition_stats_df = (
        large_star(forest_df)
        .groupBy(spark_partition_id())
        .agg(F.count("*"), F.max("root"))
    )
    partition_sizes = [count for _, count, _ in partition_stats_df.collect()]
    assert sum(partition_sizes) == 60_000 and max(partition_sizes) < 10_000
