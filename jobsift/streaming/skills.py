"""Join the skill stream to the posting stream, regardless of which side arrives first."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    least,
    lit,
    pmod,
    unix_micros,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from jobsift.functions.numbers import parse_long
from jobsift.functions.salary import with_annual_pay
from jobsift.functions.times import micros, time_bucket
from jobsift.operators.integrity import anti_join, semi_join
from jobsift.operators.lookups import prune_by_keys
from jobsift.operators.ordering import Frame, OrderedGroups, Running
from jobsift.queries.loading import typed_skills
from jobsift.schemas import INPUT_JOBS, JOB_SKILLS, POSTING_FEED, SKILL_FEED
from jobsift.sources.scratch import materialize, new_scratch_path
from jobsift.sources.table_folder import TableFolder, sorted_layout
from jobsift.streaming.replay import Replay, play
from jobsift.streaming.sink import exactly_once

MATCH_WINDOW = timedelta(hours=24)
_SKILL_ROW_COLUMNS = ("row_no", "job_id", "skill_name", "received_at")
# These tables grow without bound, so sort by job_id to let each batch look up only its own jobs.
_JOB_ID_LAYOUT = sorted_layout("job_id")


def stream_attach_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each streamed skill row to a stored job or streamed posting, or flag it unmatched."""
    jobs = with_annual_pay(
        spark.read.schema(INPUT_JOBS).parquet(f"{data_dir}/jobs.parquet")
    )
    posting_feed = spark.read.schema(POSTING_FEED).parquet(
        f"{data_dir}/posting_feed.parquet"
    )
    skill_feed = spark.read.schema(SKILL_FEED).parquet(f"{data_dir}/skill_feed.parquet")

    feeds = [Replay(skill_feed, "row_no"), Replay(posting_feed, "row_no")]
    target = TableFolder(spark, new_scratch_path(spark, "skills"))
    play(attach_skills(*(feed.stream for feed in feeds), jobs, target), *feeds)
    skill_rows = target.read("skill_rows")
    return skill_rows.select(
        "row_no", "job_id", "skill_name", "status", "posting_row_no"
    )


def attach_skills(
    skill_feed: DataFrame,
    posting_feed: DataFrame,
    stored_jobs: DataFrame,
    target: TableFolder,
    window: timedelta = MATCH_WINDOW,
) -> DataStreamWriter:
    """Maintain each skill row's ``status`` in ``skill_rows`` and job-skill pairs in ``job_skills``.

    The status is ``stored`` if the job is in ``stored_jobs``, ``matched`` if a posting for the job
    arrives within ``window`` of the row, and otherwise ``unmatched``, which excludes it from
    ``job_skills``. Rows are rematched whenever their job gets a new posting, so either stream may
    lag by any amount. A watermarked stream-stream join would drop rows that arrive too late.
    """
    postings = posting_feed.select(
        "row_no", "received_at", parse_long("job_id").alias("job_id")
    )
    postings = postings.where(col("job_id").isNotNull())
    events = typed_skills(skill_feed).unionByName(postings, allowMissingColumns=True)
    stored_ids = stored_jobs.select(
        col("id").alias("job_id"), lit("stored").alias("status")
    )

    def get_rows_to_match(batch: DataFrame, new_postings: DataFrame) -> DataFrame:
        new_skills = batch.where(col("skill_name").isNotNull())
        new_skills = new_skills.join(
            prune_by_keys(stored_ids, new_skills, ["job_id"]), "job_id", "left"
        )
        existing = target.read("skill_rows", new_skills.schema).where(
            col("status") != "stored"
        )
        affected = semi_join(
            existing.select(*_SKILL_ROW_COLUMNS), new_postings, ["job_id"]
        )
        return new_skills.unionByName(affected, allowMissingColumns=True)

    def apply_batch(batch: DataFrame) -> None:
        new_postings = batch.where(col("skill_name").isNull()).drop("skill_name")
        target.append("postings", new_postings, _JOB_ID_LAYOUT)
        skills = materialize(get_rows_to_match(batch, new_postings), "skills")
        pending = skills.where(col("status").isNull())
        candidate_postings = prune_by_keys(target.read("postings"), pending, ["job_id"])
        matches = find_first_posting_in_window(pending, candidate_postings, window)
        match_status = when(col("posting_row_no").isNull(), "unmatched").otherwise(
            "matched"
        )
        status = coalesce("status", match_status)
        skill_rows = skills.join(matches, "row_no", "left").withColumn("status", status)
        if target.has("skill_rows"):
            skill_rows = target.upsert("skill_rows", skill_rows, ["row_no"])
        else:
            skill_rows = target.replace("skill_rows", skill_rows, _JOB_ID_LAYOUT)
        pairs = (
            skill_rows.where(col("status") != "unmatched")
            .select(*JOB_SKILLS.key)
            .distinct()
        )
        existing_pairs = target.read("job_skills", JOB_SKILLS.schema)
        target.append(
            "job_skills",
            anti_join(pairs, existing_pairs, JOB_SKILLS.key),
            _JOB_ID_LAYOUT,
        )

    return exactly_once(
        events.select(*_SKILL_ROW_COLUMNS), target, "skills", apply_batch
    )


def find_first_posting_in_window(
    skills: DataFrame, postings: DataFrame, window: timedelta
) -> DataFrame:
    """Return, per skill ``row_no``, its job's lowest ``posting_row_no`` within +/- ``window``.

    Avoids a many-to-many join, since one job may have very many skills and postings. Time is split
    into buckets of length ``window``. A skill's range then covers the end of the previous bucket,
    all of its own and the start of the next, each of which is computed as a running minimum.
    """
    bucket = time_bucket("received_at", window)
    offset = pmod(unix_micros("received_at"), lit(micros(window)))
    posting_events = postings.join(skills, "job_id", "left_semi").select(
        "job_id",
        bucket.alias("period"),
        offset.alias("offset"),
        lit(0).alias("side"),
        col("row_no").alias("posting"),
    )
    # ``side`` sorts a skill before or after postings at the same offset, so bounds are inclusive.
    probes = skills.withColumn("side", explode(lit([-1, 0, 1]))).select(
        "job_id",
        (bucket + col("side")).alias("period"),
        offset.alias("offset"),
        "side",
        "row_no",
    )
    order_by = ["offset", "side", "posting", "row_no"]
    events = posting_events.unionByName(probes, allowMissingColumns=True)
    ordered_events = OrderedGroups.of(events, ["job_id", "period"], order_by)
    running_mins = ordered_events.with_running(
        earlier=Running(F.min, col("posting"), Frame.BEFORE),
        later=Running(F.min, col("posting"), Frame.AFTER),
    )
    side = col("side")
    min_in_range = least(when(side >= 0, col("earlier")), when(side <= 0, col("later")))
    probe_results = running_mins.rows.where(col("row_no").isNotNull())
    return probe_results.groupBy("row_no").agg(
        F.min(min_in_range).alias("posting_row_no")
    )
