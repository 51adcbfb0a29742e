"""Recommend jobs to visitors based on the jobs opened by visitors with similar searches.

The model is a two-hop graph walk: from visitor to query word, weighted by search count, then from
word to job, weighted by the job's share of that word's total interest. Using words instead of full
queries also covers visitors who rephrase a search or have not opened any job yet.
There is no visitor self-join and no cross join of visitors with jobs.
"""

import math
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    asc_nulls_last,
    col,
    desc,
    desc_nulls_last,
    explode,
    floor,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    when,
)

from jobsift.functions.text import tokenize_for_search
from jobsift.operators.ordering import OrderedGroups, Running, top_k
from jobsift.operators.partitioning import salt_count_per_key, skew_join
from jobsift.schemas import INPUT_JOBS, RESULT_VIEWS, VIEW_HITS
from jobsift.sources.scratch import materialize

# Views from this time on are held out for evaluating the recommendations.
TRAINING_CUTOFF = datetime(2024, 7, 12, tzinfo=timezone.utc)

# Interest weights for an opened job and for an unopened top-ranked impression. Weights and scores
# are integers, so that their sums do not depend on summation order.
_OPENED = 1_000
_SHOWN_FIRST = 100
_WHOLE_SHARE = 10**6
# Additive smoothing: extra opens added to each word's total to down-weight rarely searched words.
_SMOOTHING_OPENS = 5
_RANKS_PER_ROW = 4_096

# Target number of rows per task for aggregations and sorts, regardless of their size on disk.
TASK_ROWS = 500_000


def recommend_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten jobs per visitor, trained on searches and opens before 12 July 2024."""
    jobs = spark.read.schema(INPUT_JOBS).parquet(f"{data_dir}/jobs.parquet")
    result_views = spark.read.schema(RESULT_VIEWS).parquet(
        f"{data_dir}/result_views.parquet"
    )
    view_hits = spark.read.schema(VIEW_HITS).parquet(f"{data_dir}/view_hits.parquet")
    train_views = result_views.where(col("viewed_at") < lit(TRAINING_CUTOFF))
    return build_recommendations(
        train_views, view_hits, jobs.where(~col("is_synthetic"))
    )


def build_recommendations(
    views: DataFrame,
    hits: DataFrame,
    jobs: DataFrame,
    count: int = 10,
    jobs_per_word: int = 50,
) -> DataFrame:
    """Return the ``id`` and ``rank`` of ``count`` unopened ``jobs`` per ``visitor_id`` in ``views``.

    The model keeps the top ``jobs_per_word`` jobs for each word. Visitors with too few candidates
    are backfilled with the jobs opened by the most visitors. Views with a null ``visitor_id`` and
    hits with no matching view are ignored, and duplicate rows count once.
    """
    valid_views = (
        views.dropna(subset="visitor_id")
        .select("view_id", "visitor_id", "q")
        .distinct()
    )
    words = array_distinct(tokenize_for_search("q")).alias("words")
    searches = materialize(
        valid_views.select("view_id", "visitor_id", words), "searches"
    )
    position_weight = floor(_SHOWN_FIRST / greatest("position", lit(1)))
    interest = when(col("opened"), _OPENED).otherwise(position_weight).alias("interest")
    impressions = skew_join(
        hits.withColumnRenamed("job_id", "id"), searches, ["view_id"], "hit_id"
    )
    impressions = skew_join(impressions, jobs.select("id"), ["id"], "hit_id")
    impressions = materialize(
        impressions.select("visitor_id", "id", "opened", "words", interest), "shown"
    )
    opened = impressions.where(col("opened")).select("visitor_id", "id")
    opened = materialize(
        _repartition_by_keys(opened, opened.count(), "visitor_id", "id").distinct(),
        "opened",
    )

    query_words = searches.select("visitor_id", explode("words").alias("word"))
    query_words = _repartition_by_keys(
        query_words, query_words.count(), "visitor_id", "word"
    ).groupBy("visitor_id", "word")
    query_words = materialize(query_words.count(), "asked")
    word_matches = skew_join(
        query_words, word_shares(impressions, jobs_per_word), ["word"], "visitor_id"
    )
    scores = word_matches.select(
        "visitor_id", "id", (col("count") * col("share")).alias("score")
    )
    visitors = materialize(searches.select("visitor_id").distinct(), "visitors")
    rows = (
        scores.unionByName(_get_popular_jobs(visitors, opened, jobs, count), True)
        .unionByName(opened.withColumn("is_opened", lit(True)), True)
        .withColumn(
            "part", pmod(F.hash("id"), salt_count_per_key(searches, ["visitor_id"]))
        )
    )
    estimated_rows = (
        query_words.count() * jobs_per_word
        + visitors.count() * count
        + 2 * opened.count()
    )
    is_opened = F.max("is_opened").alias("is_opened")
    candidates = (
        _repartition_by_keys(rows, estimated_rows, "visitor_id", "part")
        .groupBy("visitor_id", "part", "id")
        .agg(F.sum("score").alias("score"), F.min("place").alias("place"), is_opened)
        .where(isnull("is_opened"))
    )
    sort_order = [desc_nulls_last("score"), asc_nulls_last("place"), "id"]
    return top_k(candidates, ["visitor_id"], sort_order, count).select(
        "visitor_id", "rank", "id"
    )


def word_shares(impressions: DataFrame, jobs_per_word: int) -> DataFrame:
    """Return each ``word``'s top jobs and their ``share`` of its interest, counting visitors once."""
    word_impressions = impressions.select(
        explode("words").alias("word"), "id", "visitor_id", "interest"
    )
    totals = (
        _repartition_by_keys(word_impressions, word_impressions.count(), "word", "id")
        .groupBy("word", "id", "visitor_id")
        .agg(F.max("interest").alias("interest"))
        .groupBy("word", "id")
        .agg(F.sum("interest").alias("interest"))
    )
    totals = materialize(totals, "interests")
    repartitioned = _repartition_by_keys(totals, totals.count(), "word", "id")
    smoothed_total = (F.sum("interest") + _SMOOTHING_OPENS * _OPENED).alias("whole")
    top_jobs = top_k(repartitioned, ["word"], [desc("interest"), "id"], jobs_per_word)
    share = floor(col("interest") / col("whole") * _WHOLE_SHARE).alias("share")
    shares = top_jobs.join(totals.groupBy("word").agg(smoothed_total), "word").select(
        "word", "id", share
    )
    return materialize(shares, "word-shares")


def _repartition_by_keys(rows: DataFrame, row_count: int, *keys: str) -> DataFrame:
    """Repartition by ``keys`` so no single task aggregates all rows of a highly compressed file."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(max(parallelism, math.ceil(row_count / TASK_ROWS)), *keys)


def _get_popular_jobs(
    visitors: DataFrame, opened: DataFrame, jobs: DataFrame, count: int
) -> DataFrame:
    """Return enough popular jobs per visitor, ranked by ``place``, to include ``count`` unopened."""
    negated_open_counts = opened.groupBy("id").agg((-F.count("*")).alias("obscurity"))
    job_popularity = (
        jobs.select("id", lit(0).alias("board"))
        .join(negated_open_counts, "id", "left")
        .fillna(0)
    )
    ordered_jobs = OrderedGroups.of(job_popularity, ["board"], ["obscurity", "id"])
    ranked_jobs = ordered_jobs.with_running(place=Running(F.sum, lit(1))).rows.select(
        "place", "id"
    )
    opens_by_visitor = visitors.unionByName(opened, allowMissingColumns=True).groupBy(
        "visitor_id"
    )
    chunk_starts = sequence(lit(1), F.count("id") + count, lit(_RANKS_PER_ROW)).alias(
        "first"
    )
    chunk_end = least(col("first") + _RANKS_PER_ROW - 1, "needed")
    required_ranks = (
        opens_by_visitor.agg(chunk_starts, (F.count("id") + count).alias("needed"))
        .withColumn("first", explode("first"))
        .select("visitor_id", explode(sequence("first", chunk_end)).alias("place"))
    )
    return skew_join(required_ranks, ranked_jobs, ["place"], "visitor_id")
