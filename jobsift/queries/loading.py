"""Read, validate and load the raw feeds, in which every value is a string.

Loads are insert-only: existing rows are never modified, and new ids are deduplicated by keeping
the first row. Each feed is loaded in one transaction. Loads are therefore idempotent, and an
interrupted load can be resumed by rerunning it, with no state beyond the feeds and the store.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, fields
from datetime import datetime
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    get,
    isnotnull,
    isnull,
    lit,
    split,
    struct,
    to_json,
    when,
)

from jobsift.functions.numbers import parse_amount, parse_epoch_millis, parse_long
from jobsift.functions.salary import with_annual_pay
from jobsift.functions.text import null_to_empty, trim_whitespace
from jobsift.operators.documents import Corpus, aggregate_job_skills
from jobsift.operators.integrity import (
    anti_join,
    audit_constraints,
    differing_columns,
    drop_orphans,
    repair_company_links,
)
from jobsift.operators.lookups import prune_by_keys
from jobsift.operators.ordering import first_per_key
from jobsift.operators.partitioning import skew_join, repartition_if_small
from jobsift.queries import RUN_TIME
from jobsift.schemas import (
    ANNUAL_PAY_COLUMNS,
    COMPANIES,
    COMPANY_FEED,
    CSV_FILES,
    FEED_COLUMNS,
    ID,
    INPUT_JOBS,
    INT,
    JOBS,
    JOB_SKILLS,
    POSTING_FEED,
    RAW_PAY_COLUMNS,
    SKILL_FEED,
    TEXT,
    StoredTable,
    build_schema,
)
from jobsift.session import run_concurrently
from jobsift.sources.csv_feeds import FEED_PATTERNS, Delivery, unpack_delivery
from jobsift.sources.csv_text import parse_csv
from jobsift.sources.exports import export
from jobsift.sources.literals import create_literal_df
from jobsift.sources.scratch import materialize, new_scratch_path
from jobsift.sources.store import JobStore

log = logging.getLogger(__name__)

# Target table for each feed, in the required load order.
FEED_TABLES = {"companies": COMPANIES, "postings": JOBS, "skills": JOB_SKILLS}

# Columns compared between a discarded duplicate posting and the retained one.
CONTENT_COLUMNS = (
    "title",
    "description",
    "city",
    "state",
    "work_type",
    *RAW_PAY_COLUMNS,
)

# Defaults for missing values, and the strings that mark a job as remote.
UNKNOWN_COMPANY = "Unknown"
UNTITLED = "Untitled"
FEED_COUNTRY = "US"
DEFAULT_CURRENCY = "USD"
REMOTE_TRUE_VALUES = ("1", "true")

# Quarantined records are matched by their JSON, so it must not depend on the session config.
_RECORD_JSON_OPTIONS = {"ignoreNullFields": "false", "timeZone": "UTC"}


@dataclass(frozen=True)
class LoadReport:
    """Load metrics for one feed. ``orphan_refs`` counts valid rows with an unknown parent."""

    feed: str
    rows_read: int
    rows_rejected: int
    orphan_refs: int
    rows_inserted: int
    rows_stored: int


def read_posting_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the posting CSV files into string columns, with rows numbered in source order."""
    files = spark.read.schema(CSV_FILES).parquet(f"{data_dir}/csv_files.parquet")
    files = files.where(col("feed") == "postings").drop("feed")
    return parse_csv(repartition_if_small(files, "file_id"), FEED_COLUMNS["postings"])


def conform_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the ids, location, remote flag, amounts and timestamp of every posting feed row."""
    posting_feed = spark.read.schema(POSTING_FEED).parquet(
        f"{data_dir}/posting_feed.parquet"
    )
    feed = posting_feed.drop("received_at")
    return typed_postings(feed, RUN_TIME)


def quarantine_feed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine feed rows with an invalid key or skill and return them with the reason."""
    company_feed = spark.read.schema(COMPANY_FEED).parquet(
        f"{data_dir}/company_feed.parquet"
    )
    posting_feed = spark.read.schema(POSTING_FEED).parquet(
        f"{data_dir}/posting_feed.parquet"
    )
    skill_feed = spark.read.schema(SKILL_FEED).parquet(f"{data_dir}/skill_feed.parquet")

    feeds = {"companies": company_feed, "postings": posting_feed, "skills": skill_feed}
    store = JobStore(spark, new_scratch_path(spark, "store"))
    quarantine(store, feeds)
    return store.quarantine.select("feed", "row_no", "raw_key", "reason")


def feed_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the postings a load would skip as duplicate ids, with the columns that differ."""
    jobs = with_annual_pay(
        spark.read.schema(INPUT_JOBS).parquet(f"{data_dir}/jobs.parquet")
    )
    posting_feed = spark.read.schema(POSTING_FEED).parquet(
        f"{data_dir}/posting_feed.parquet"
    )
    return discarded_postings(posting_feed, jobs, RUN_TIME)


def unknown_parent_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return referenced but missing company and job ids, to request from the supplier."""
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

    feeds = {"companies": company_feed, "postings": posting_feed, "skills": skill_feed}
    return find_unknown_parents(feeds, Corpus(companies, jobs, job_skills))


def constraint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the violations that appending the raw feeds would cause; load only if there are none."""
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

    feeds = {"companies": company_feed, "postings": posting_feed, "skills": skill_feed}
    store = JobStore(spark, new_scratch_path(spark, "store"))
    store.copy_in(companies=companies, jobs=jobs, job_skills=job_skills)
    return load_if_valid(store, feeds, RUN_TIME)


def load_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the company feed and return all companies, flagging inserted rows with ``is_new``."""
    companies = spark.read.schema(COMPANIES.schema).parquet(
        f"{data_dir}/companies.parquet"
    )
    company_feed = spark.read.schema(COMPANY_FEED).parquet(
        f"{data_dir}/company_feed.parquet"
    )
    store = JobStore(spark, new_scratch_path(spark, "store"))
    store.copy_in(companies=companies)
    load_feeds(store, {"companies": company_feed}, RUN_TIME)
    existing_ids = companies.select("id", lit(False).alias("is_new"))
    return store.companies.join(existing_ids, "id", "left").fillna(True, ["is_new"])


def load_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the company feed, then the posting feed, and return the inserted jobs as stored."""
    companies = spark.read.schema(COMPANIES.schema).parquet(
        f"{data_dir}/companies.parquet"
    )
    jobs = with_annual_pay(
        spark.read.schema(INPUT_JOBS).parquet(f"{data_dir}/jobs.parquet")
    )
    company_feed = spark.read.schema(COMPANY_FEED).parquet(
        f"{data_dir}/company_feed.parquet"
    )
    posting_feed = spark.read.schema(POSTING_FEED).parquet(
        f"{data_dir}/posting_feed.parquet"
    )

    store = JobStore(spark, new_scratch_path(spark, "store"))
    store.copy_in(companies=companies, jobs=jobs)
    feeds = {"companies": company_feed, "postings": posting_feed}
    load_feeds(store, feeds, RUN_TIME)
    return store.jobs.join(jobs, "id", "left_anti")


def load_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the posting and skill feeds and return all job-skill pairs with an ``is_new`` flag."""
    jobs = with_annual_pay(
        spark.read.schema(INPUT_JOBS).parquet(f"{data_dir}/jobs.parquet")
    )
    job_skills = spark.read.schema(JOB_SKILLS.schema).parquet(
        f"{data_dir}/job_skills.parquet"
    )
    posting_feed = spark.read.schema(POSTING_FEED).parquet(
        f"{data_dir}/posting_feed.parquet"
    )
    skill_feed = spark.read.schema(SKILL_FEED).parquet(f"{data_dir}/skill_feed.parquet")

    store = JobStore(spark, new_scratch_path(spark, "store"))
    store.copy_in(jobs=jobs, job_skills=job_skills)
    feeds = {"postings": posting_feed, "skills": skill_feed}
    load_feeds(store, feeds, RUN_TIME)
    existing_skills = job_skills.withColumn("is_new", lit(False))
    all_skills = store.job_skills.join(
        existing_skills, ["job_id", "skill_name"], "left"
    )
    return all_skills.fillna(True, ["is_new"]).distinct()


def load_all_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all three feeds and report, for each, the rows read, rejected, orphaned and stored."""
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

    feeds = {"companies": company_feed, "postings": posting_feed, "skills": skill_feed}
    store = JobStore(spark, new_scratch_path(spark, "store"))
    store.copy_in(companies=companies, jobs=jobs, job_skills=job_skills)
    reports = load_feeds(store, feeds, RUN_TIME)
    columns = {
        field.name: TEXT if field.type is str else ID for field in fields(LoadReport)
    }
    return create_literal_df(spark, build_schema(**columns), map(asdict, reports))


def insert_checked_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Try to insert the raw feed rows and report which constraint, if any, rejects each one."""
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

    feeds = {"companies": company_feed, "postings": posting_feed, "skills": skill_feed}
    store = JobStore(spark, new_scratch_path(spark, "store"))
    store.copy_in(companies=companies, jobs=jobs, job_skills=job_skills)
    return insert_checked(store, feeds, RUN_TIME)


def load_csv_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivered CSV files into an empty store and return jobs with company and skills."""
    files = spark.read.schema(CSV_FILES).parquet(f"{data_dir}/csv_files.parquet")
    store = JobStore(spark, new_scratch_path(spark, "store"))
    delivery_dir = new_scratch_path(spark, "delivery")
    unpack_delivery(repartition_if_small(files, "file_id"), delivery_dir)
    load_delivery(store, delivery_dir, RUN_TIME)
    company_names = store.companies.select("id", "name").toDF(
        "company_id", "company_name"
    )
    return (
        skew_join(store.jobs, company_names, ["company_id"], "id", "left")
        .join(aggregate_job_skills(store.job_skills), "id", "left")
        .select(
            "id",
            "company_id",
            "company_name",
            "title",
            "description",
            "city",
            "state",
            "work_type",
            "remote_allowed",
            *ANNUAL_PAY_COLUMNS,
            "listed_at",
            coalesce("skills", array()).alias("skills"),
        )
    )


def load_delivery(store: JobStore, folder: str, run_time: datetime) -> list[LoadReport]:
    """Load a folder of CSV files whose layout matches ``FEED_PATTERNS``.

    Raises ``MalformedDelivery`` before writing anything if any file has malformed quoting.
    """
    return load_feeds(store, Delivery.scan(store.spark, folder).feeds(), run_time)


def check_delivery(
    spark: SparkSession,
    folder: str,
    output: str,
    patterns: Mapping[str, Sequence[str]] = FEED_PATTERNS,
) -> DataFrame:
    """Validate each file in a delivery, write the report to ``output`` and return it."""
    return export(Delivery.scan(spark, folder, patterns).report, output)


def load_feeds(
    store: JobStore, feeds: Mapping[str, DataFrame], run_time: datetime
) -> list[LoadReport]:
    """Load the given feeds in dependency order: ``companies``, ``postings``, then ``skills``."""
    for name, feed in feeds.items():
        check_feed_schema(name, feed)
    return [
        _load_feed(store, name, feeds[name], run_time)
        for name in FEED_TABLES
        if name in feeds
    ]


def load_if_valid(
    store: JobStore, feeds: Mapping[str, DataFrame], run_time: datetime
) -> DataFrame:
    """Audit constraints as if the raw feeds were appended, and load them only if all pass.

    Returns the ``violations`` count for every constraint, whether or not the feeds were loaded.
    """
    candidates = {}
    for name, table in FEED_TABLES.items():
        incoming = insert_candidates(name, feeds[name])
        candidates[table.name] = (
            getattr(store, table.name).select(incoming.columns).union(incoming)
        )
    audit = materialize(audit_constraints(candidates), "audit")
    if audit.where(col("violations") > 0).isEmpty():
        load_feeds(store, feeds, run_time)
    else:
        log.warning("the feeds break the store's rules, so nothing was written")
    return audit


def insert_checked(
    store: JobStore, feeds: Mapping[str, DataFrame], run_time: datetime
) -> DataFrame:
    """Insert the feed rows that pass the constraints as is, without defaults or foreign key repair.

    Returns each row's ``feed``, source order, ``id`` and ``outcome``; see ``insert_outcomes``. The
    ``refused_rows`` table is overwritten with the full rows rejected by this call.
    """
    outcomes, rejected_dfs = [], []
    with store.transaction():
        for name in filter(feeds.__contains__, FEED_TABLES):
            feed, table = feeds[name], FEED_TABLES[name]
            check_feed_schema(name, feed)
            order = source_order_columns(feed)
            feed_outcomes = insert_outcomes(
                table, insert_candidates(name, feed, order), store
            )
            columns = (
                lit(name).alias("feed"),
                *order,
                col(table.key[0]).alias("id"),
                "outcome",
            )
            outcomes.append(materialize(feed_outcomes.select(*columns), "outcomes"))
            is_inserted = col("outcome") == "inserted"
            accepted = feed.join(outcomes[-1].where(is_inserted), order, "left_semi")
            store.insert(table.name, to_raw_table_rows(name, accepted, run_time))
            rejected_dfs.append(outcomes[-1].where(~is_inserted).join(feed, order))
        rejected = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), rejected_dfs
        )
        store.replace("refused_rows", rejected)
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), outcomes)


def quarantine(store: JobStore, feeds: Mapping[str, DataFrame]) -> None:
    """Append invalid feed rows to the quarantine table, skipping those already quarantined."""
    rejected_dfs = (rejected_rows(name, feed) for name, feed in feeds.items())
    rejected = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), rejected_dfs
    )
    store.append(
        "quarantine", anti_join(rejected, store.quarantine, ["feed", "record"])
    )


def deduplicate_new_rows(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the first row, in source order, for each non-null id not in ``existing``."""
    new_rows = anti_join(incoming.where(col("id").isNotNull()), existing, ["id"])
    return first_per_key(new_rows, ["id"], source_order_columns(incoming))


def new_companies(feed: DataFrame, companies: DataFrame) -> DataFrame:
    """Return the companies to insert."""
    return deduplicate_new_rows(typed_companies(feed), companies)


def new_jobs(
    feed: DataFrame, jobs: DataFrame, companies: DataFrame, run_time: datetime
) -> DataFrame:
    """Return the jobs to insert, with all table columns plus the source order columns."""
    postings = deduplicate_new_rows(typed_postings(feed, run_time), jobs)
    return _postings_to_jobs(repair_company_links(postings, companies), run_time)


def new_skills(feed: DataFrame, job_skills: DataFrame, jobs: DataFrame) -> DataFrame:
    """Return the job-skill pairs to insert, dropping those that reference unknown jobs."""
    pairs = typed_skills(feed).select(*JOB_SKILLS.key).distinct()
    return drop_orphans(anti_join(pairs, job_skills, JOB_SKILLS.key), "job_id", jobs)


def insert_candidates(
    feed_name: str, feed: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Select the feed's constrained columns, parsing ids but applying no defaults or repairs."""
    company_id = parse_long("company_id")
    job_id = parse_long("job_id")
    columns_by_feed = {
        "companies": [company_id.alias("id"), "name"],
        "postings": [job_id.alias("id"), "title", company_id.alias("company_id")],
        "skills": [job_id.alias("job_id"), col("skill_abr").alias("skill_name")],
    }
    return feed.select(*keep, *columns_by_feed[feed_name])


def insert_outcomes(table: StoredTable, rows: DataFrame, corpus: Corpus) -> DataFrame:
    """Return each ``insert_candidates`` row's ``outcome``, as if inserted singly in source order.

    The outcome is the first that applies of ``not_null``, ``exists``, ``foreign_key`` and
    ``inserted``. For each key, the existing row or else the first valid candidate is retained, and
    later candidates count as duplicates of it.
    """
    key = list(table.key)
    order = source_order_columns(rows)
    has_null = reduce(
        or_, (isnull(name) for name in table.required if name in rows.columns)
    )
    is_orphan = lit(False)
    if foreign_key := table.foreign_key:
        parents = getattr(corpus, foreign_key.parent).select(
            col("id").alias(foreign_key.column), col("id").alias("parent")
        )
        rows = skew_join(rows, parents, [foreign_key.column], "row_no", "left")
        is_orphan = isnotnull(foreign_key.column) & isnull("parent")
    check_columns = {
        "has_null": has_null,
        "is_orphan": is_orphan,
        "place": struct(*order),
    }
    rows = materialize(
        rows.withColumns(check_columns).select(*key, *check_columns), "offered"
    )
    # Existing rows have a null ``place`` (source position), so they sort before every candidate.
    existing_keys = getattr(corpus, table.name).select(key).join(rows, key, "left_semi")
    valid_rows = rows.where(~(col("has_null") | col("is_orphan")))
    combined = valid_rows.unionByName(existing_keys, allowMissingColumns=True)
    first_positions = combined.groupBy(key).agg(F.min(struct("place")).alias("holder"))
    outcome = (
        when(col("has_null"), "not_null")
        .when(col("holder") < struct("place"), "exists")
        .when(col("is_orphan"), "foreign_key")
        .otherwise("inserted")
    )
    joined = skew_join(rows, first_positions, key, "place", "left")
    return joined.select("place.*", *key, outcome.alias("outcome"))


def to_raw_table_rows(feed_name: str, feed: DataFrame, run_time: datetime) -> DataFrame:
    """Map feed rows to all columns of the target table, without repairing foreign keys."""
    if feed_name == "companies":
        return typed_companies(feed)
    if feed_name == "skills":
        return insert_candidates(feed_name, feed)
    return _postings_to_jobs(typed_postings(feed, run_time), run_time)


def find_unknown_parents(feeds: Mapping[str, DataFrame], corpus: Corpus) -> DataFrame:
    """Find company and job ids that valid feed rows reference but a load would leave missing.

    Returns each ``parent_id`` with the referencing ``feed``, a ``rows`` count and ``first_row_no``.
    """
    company_ids = typed_companies(feeds["companies"]).select("id")
    postings = feeds["postings"].withColumns(
        {"id": parse_long("job_id"), "company_id": parse_long("company_id")}
    )
    skills = typed_skills(feeds["skills"])

    def find_missing(
        feed: str, rows: DataFrame, fk_column: str, *parents: DataFrame
    ) -> DataFrame:
        grouped = rows.dropna(subset=fk_column).groupBy(col(fk_column).alias("id"))
        ref_counts = grouped.agg(
            F.count("*").alias("rows"), F.min("row_no").alias("first_row_no")
        )
        parent_ids = reduce(DataFrame.unionByName, (df.select("id") for df in parents))
        missing = anti_join(ref_counts, parent_ids, ["id"])
        return missing.select(lit(feed).alias("feed"), "*").withColumnRenamed(
            "id", "parent_id"
        )

    valid_rows = postings.where(col("id").isNotNull())
    return find_missing(
        "postings", valid_rows, "company_id", corpus.companies, company_ids
    ).union(find_missing("skills", skills, "job_id", corpus.jobs, postings))


def discarded_postings(
    feed: DataFrame, jobs: DataFrame, run_time: datetime
) -> DataFrame:
    """Return the postings a load skips as duplicate ids, with the columns that differ.

    ``kept_row_no`` is the feed row retained for the id, or null if the job already exists.
    """
    content = struct(*CONTENT_COLUMNS).alias("content")
    postings = typed_postings(feed, run_time).where(col("id").isNotNull())
    postings = postings.select("id", "row_no", content)
    # Existing jobs have a null row number, so they sort before every feed row.
    existing = jobs.join(postings.select("id").distinct(), "id", "left_semi")
    combined = postings.unionByName(
        existing.select("id", content), allowMissingColumns=True
    )
    retained = first_per_key(combined, ["id"], ["row_no"]).toDF(
        "id", "kept_row_no", "kept"
    )
    return (
        skew_join(postings, retained, ["id"], "row_no")
        .where(~col("row_no").eqNullSafe(col("kept_row_no")))
        .select(
            "row_no",
            "id",
            "kept_row_no",
            differing_columns("content", "kept", CONTENT_COLUMNS).alias("differing"),
        )
    )


def check_feed_schema(feed_name: str, feed: DataFrame) -> None:
    """Raise ``ValueError`` unless the feed has a bigint ``row_no`` and all its string columns."""
    expected = {"row_no": "bigint", **dict.fromkeys(FEED_COLUMNS[feed_name], "string")}
    actual = dict(feed.dtypes)
    missing = [
        f"{name} {dtype}"
        for name, dtype in expected.items()
        if actual.get(name) != dtype
    ]
    if missing:
        raise ValueError(f"the {feed_name} feed lacks: {', '.join(missing)}")


def source_order_columns(feed: DataFrame) -> list[str]:
    """Return the columns that sort a feed's rows into source order."""
    return [name for name in ("source_file", "row_no") if name in feed.columns]


def rejection_reason(feed_name: str) -> Column:
    """Build an expression for a raw row's rejection reason, which is null for valid rows."""
    key = FEED_COLUMNS[feed_name][0]
    reason = when(null_to_empty(key) == "", "missing_key")
    if feed_name == "skills":
        reason = reason.when(null_to_empty("skill_abr") == "", "missing_skill")
    return reason.when(parse_long(key).isNull(), "bad_key")


def rejected_rows(feed_name: str, feed: DataFrame) -> DataFrame:
    """Return the invalid rows, each with its rejection reason and the full record as JSON."""
    source_file = col("source_file") if "source_file" in feed.columns else lit("")
    return feed.select(
        lit(feed_name).alias("feed"),
        source_file.alias("source_file"),
        "row_no",
        col(FEED_COLUMNS[feed_name][0]).alias("raw_key"),
        rejection_reason(feed_name).alias("reason"),
        to_json(struct(*feed.columns), _RECORD_JSON_OPTIONS).alias("record"),
    ).where(col("reason").isNotNull())


def typed_companies(feed: DataFrame) -> DataFrame:
    """Parse feed rows into company and source order columns. Invalid ids become null."""
    return feed.select(
        *source_order_columns(feed),
        parse_long("company_id").alias("id"),
        coalesce("name", lit(UNKNOWN_COMPANY)).alias("name"),
        "city",
        "state",
        "country",
        lit(None).cast(INT).alias("employee_count"),
    )


def typed_postings(
    feed: DataFrame,
    run_time: datetime,
    remote_true_values: tuple[str, ...] = REMOTE_TRUE_VALUES,
) -> DataFrame:
    """Parse feed rows into typed job columns. Extra columns pass through.

    Unparseable ids and amounts become null; an unparseable listing time defaults to ``run_time``.
    """
    location_parts = split("location", ",")
    return feed.select(
        *_extra_columns("postings", feed),
        parse_long("job_id").alias("id"),
        parse_long("company_id").alias("company_id"),
        coalesce("title", lit(UNTITLED)).alias("title"),
        "description",
        trim_whitespace(get(location_parts, 0)).alias("city"),
        trim_whitespace(get(location_parts, 1)).alias("state"),
        col("formatted_work_type").alias("work_type"),
        null_to_empty("remote_allowed")
        .isin(*remote_true_values)
        .alias("remote_allowed"),
        parse_amount("min_salary").alias("raw_salary_min"),
        parse_amount("max_salary").alias("raw_salary_max"),
        parse_amount("med_salary").alias("raw_salary_median"),
        col("pay_period").alias("raw_pay_period"),
        coalesce(parse_epoch_millis("listed_time"), lit(run_time)).alias("listed_at"),
    )


def typed_skills(feed: DataFrame) -> DataFrame:
    """Return the valid rows as ``job_id`` and ``skill_name``. Extra columns pass through."""
    skills = feed.select(
        *_extra_columns("skills", feed),
        parse_long("job_id").alias("job_id"),
        col("skill_abr").alias("skill_name"),
    )
    return skills.where(col("job_id").isNotNull() & (col("skill_name") != ""))


def fill_job_defaults(rows: DataFrame, run_time: datetime) -> DataFrame:
    """Add any missing jobs table columns with their default values, and derive annual pay."""
    defaults = {
        "remote_allowed": False,
        "raw_currency": DEFAULT_CURRENCY,
        "is_synthetic": False,
        "created_at": run_time,
        "updated_at": run_time,
    }
    existing_columns = set(rows.columns)
    missing_columns = {
        field.name: lit(defaults.get(field.name)).cast(field.dataType.simpleString())
        for field in JOBS.schema
        if field.name not in existing_columns
    }
    return with_annual_pay(rows.withColumns(missing_columns))


def _load_feed(
    store: JobStore, name: str, feed: DataFrame, run_time: datetime
) -> LoadReport:
    table = FEED_TABLES[name]
    if name == "companies":
        new_rows = new_companies(feed, store.companies)
    elif name == "postings":
        new_rows = new_jobs(feed, store.jobs, store.companies, run_time)
    else:
        new_rows = new_skills(feed, store.job_skills, store.jobs)
    existing = getattr(store, table.name)
    with store.transaction():
        n_inserted, _, (n_read, n_rejected, n_orphans), n_existing = run_concurrently(
            store.spark,
            lambda: store.insert(table.name, new_rows).count(),
            lambda: quarantine(store, {name: feed}),
            lambda: _feed_counts(store, name, feed),
            existing.count,
        )
    report = LoadReport(
        name, n_read, n_rejected, n_orphans, n_inserted, n_existing + n_inserted
    )
    log.info("%s", report)
    return report


def _feed_counts(store: JobStore, name: str, feed: DataFrame) -> list[int]:
    """Count the rows read, rejected rows and valid but orphaned rows in one scan of the keys."""
    flagged = feed.withColumn("rejected", rejection_reason(name).isNotNull())
    foreign_key = FEED_TABLES[name].foreign_key
    if foreign_key is None:
        return [*flagged.agg(F.count("*"), count_if("rejected")).first(), 0]
    candidates = insert_candidates(name, flagged, ["rejected"])
    ref_counts = candidates.groupBy(
        col(foreign_key.column).alias("id"), "rejected"
    ).count()
    parents = getattr(store, foreign_key.parent).select("id", col("id").alias("parent"))
    count = col("count")
    is_rejected = col("rejected")
    is_orphan = ~is_rejected & col("id").isNotNull() & col("parent").isNull()
    totals = [
        F.sum(count),
        F.sum(when(is_rejected, count)),
        F.sum(when(is_orphan, count)),
    ]
    joined = ref_counts.join(prune_by_keys(parents, ref_counts, ["id"]), "id", "left")
    return [total or 0 for total in joined.agg(*totals).first()]


def _postings_to_jobs(postings: DataFrame, run_time: datetime) -> DataFrame:
    return fill_job_defaults(
        postings.withColumn("country", lit(FEED_COUNTRY)), run_time
    )


def _extra_columns(feed_name: str, feed: DataFrame) -> list[str]:
    known_columns = {*FEED_COLUMNS[feed_name], *JOBS.schema.names, "skill_name"}
    return [name for name in feed.columns if name not in known_columns]
