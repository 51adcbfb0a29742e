"""Streaming jobs on the search log: sessionization and top queries."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count_distinct,
    count_if,
    desc,
    isnotnull,
    lit,
    struct,
    unix_seconds,
    when,
    window,
)
from pyspark.sql.streaming import DataStreamWriter

from jobsift.functions.text import rewrite_terms, spaced_tokens
from jobsift.functions.times import more_than, time_bucket
from jobsift.operators.integrity import semi_join
from jobsift.operators.ordering import top_k
from jobsift.schemas import SEARCH_LOG
from jobsift.settings import SYMBOL_TERMS, TermRules
from jobsift.sources.scratch import new_scratch_path
from jobsift.sources.table_folder import TableFolder
from jobsift.streaming.replay import Replay, play
from jobsift.streaming.sink import exactly_once

SESSION_GAP = timedelta(minutes=30)


def stream_top_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten search queries per 24-hour window, sliding every six hours."""
    search_log = spark.read.schema(SEARCH_LOG).parquet(f"{data_dir}/search_log.parquet")
    target = TableFolder(spark, new_scratch_path(spark, "queries"))
    replay = Replay(search_log, "log_id")
    play(track_top_queries(replay.stream, target), replay)
    top_queries = target.read("top_queries")
    return top_queries.select(
        "window_start", "rank", "query_text", "visitor_count", "request_count"
    )


def stream_search_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the search log to measure how much searching it takes to open a job."""
    search_log = spark.read.schema(SEARCH_LOG).parquet(f"{data_dir}/search_log.parquet")
    target = TableFolder(spark, new_scratch_path(spark, "sessions"))
    replay = Replay(search_log, "log_id")
    play(track_sessions(replay.stream, target), replay)
    sessions = target.read("sessions")
    return sessions.withColumn("last_query", col("last_request.q")).drop("last_request")


def deduplicate_log(log: DataFrame, watermark_delay: str | None = None) -> DataFrame:
    """Drop duplicate deliveries from the log stream.

    By default every ``log_id`` stays in the state store indefinitely. If lateness is bounded, set
    a ``watermark_delay`` such as ``"30 days"``. Rows that arrive later than that are dropped.
    """
    if watermark_delay:
        log = log.withWatermark("requested_at", watermark_delay)
    return log.dropDuplicates(["log_id", "requested_at"])


def track_sessions(
    log: DataFrame,
    target: TableFolder,
    gap: timedelta = SESSION_GAP,
    watermark_delay: str | None = None,
) -> DataStreamWriter:
    """Maintain the ``sessions`` table: each visitor's consecutive requests at most ``gap`` apart.

    A late request may extend an existing session or bridge two, so each micro-batch is merged with
    the existing sessions of its visitors.
    """
    was_opened = isnotnull("opened_job_id")
    requests = deduplicate_log(
        log.where(col("visitor_id").isNotNull()), watermark_delay
    ).select(
        "visitor_id",
        col("requested_at").alias("session_start"),
        col("requested_at").alias("session_end"),
        lit(1).alias("request_count"),
        was_opened.cast("int").alias("opened_count"),
        when(was_opened, col("requested_at")).alias("first_opened_at"),
        when(col("q") != "", struct("requested_at", "log_id", "q")).alias(
            "last_request"
        ),
    )

    def apply_batch(batch: DataFrame) -> None:
        # A visitor's requests in one gap-sized bucket always share a session. Pre-aggregating
        # them limits skew: even a crawler is reduced to one row per bucket.
        bucket = time_bucket("session_start", gap).alias("period")
        partials = (
            batch.groupBy("visitor_id", bucket)
            .agg(*_session_merge_aggregates())
            .drop("period")
        )
        visitors = batch.select("visitor_id").distinct()
        existing = semi_join(
            target.read("sessions", partials.schema), visitors, ["visitor_id"]
        )
        target.upsert(
            "sessions",
            merge_sessions(partials.unionByName(existing), gap),
            ["visitor_id"],
        )

    return exactly_once(requests, target, "sessions", apply_batch)


def merge_sessions(sessions: DataFrame, gap: timedelta) -> DataFrame:
    """Merge each visitor's sessions that overlap or are at most ``gap`` apart."""
    visitor_window = Window.partitionBy("visitor_id").orderBy(
        "session_start", "session_end"
    )
    latest_end = F.max("session_end").over(
        visitor_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        sessions.withColumn("follows_gap", more_than(gap, latest_end, "session_start"))
        .withColumn("session_no", count_if("follows_gap").over(visitor_window))
        .groupBy("visitor_id", "session_no")
        .agg(*_session_merge_aggregates())
        .drop("session_no")
    )


def track_top_queries(
    log: DataFrame,
    target: TableFolder,
    k: int = 10,
    length: str = "24 hours",
    slide: str = "6 hours",
    rules: TermRules = SYMBOL_TERMS,
    watermark_delay: str | None = None,
) -> DataStreamWriter:
    """Maintain ``top_queries``: the top ``k`` queries by distinct visitors per sliding window.

    Counts never decrease, so a window's new top ``k`` comes from its previous top ``k`` and the
    queries in the micro-batch. Only the batch's queries are recounted, using the stored partial
    counts of the affected windows.
    """
    key = ["window_start", "query_text"]
    requests = (
        deduplicate_log(log, watermark_delay)
        .withColumn("q", rewrite_terms("q", rules))
        .withColumn("query_text", spaced_tokens("q"))
        .select("query_text", "visitor_id", "requested_at")
    )

    def apply_batch(batch: DataFrame) -> None:
        window_start = window("requested_at", length, slide)["start"]
        windowed = batch.where(col("query_text") != "").withColumn(
            "window_start", window_start
        )
        counts = windowed.groupBy(*key, "visitor_id").count()
        counts = counts.withColumn("window", unix_seconds("window_start"))
        batch_counts = target.append("tallies", counts, layout=["window", "query_text"])
        [affected_windows] = batch_counts.agg(collect_set("window")).first()
        recounted = (
            target.read("tallies")
            .where(col("window").isin(affected_windows))
            .join(batch_counts, key, "left_semi")
            .groupBy(*key)
            .agg(
                count_distinct("visitor_id").alias("visitor_count"),
                F.sum("count").alias("request_count"),
            )
        )
        unchanged = (
            target.read("top_queries", recounted.schema)
            .join(batch_counts, "window_start", "left_semi")
            .join(batch_counts, key, "left_anti")
        )
        order_by = [desc("visitor_count"), desc("request_count"), "query_text"]
        candidates = recounted.union(unchanged.select(recounted.columns))
        target.upsert("top_queries", top_k(candidates, key[:1], order_by, k), key[:1])

    return exactly_once(requests, target, "top_queries", apply_batch)


def _session_merge_aggregates() -> list[Column]:
    agg_funcs = {
        "session_start": F.min,
        "session_end": F.max,
        "request_count": F.sum,
        "opened_count": F.sum,
        "first_opened_at": F.min,
        "last_request": F.max,
    }
    return [agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]
