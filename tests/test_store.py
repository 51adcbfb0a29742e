"""Tests for JobStore loads and updates: idempotency, failure recovery and constraints."""

from dataclasses import astuple
from functools import partial

import pytest
from pyspark.sql.functions import col, lit

from jobsift.operators.documents import Corpus
from jobsift.operators.integrity import ConstraintError, reconcile
from jobsift.queries.loading import insert_checked, load_feeds, load_if_valid
from jobsift.queries.maintenance import apply_updates, delete_jobs
from jobsift.queries.padding import pad_to_target
from jobsift.schemas import ANNUAL_MAX, STORED_TABLES
from jobsift.sources.store import JobStore, publish_tables
from tests.builders import (
    RUN_TIME,
    corpus,
    deletion_row,
    job,
    pay,
    posting_row,
    rows_of,
    skill_row,
    table,
    job_skill_rows,
    update,
)


def create_store(spark, path, jobs=None) -> JobStore:
    default_jobs = [
        job(1, "Stored", city="Austin", **pay(35, 35, None, "HOURLY")),
        job(2, "Other"),
    ]
    store = JobStore(spark, path)
    tables = corpus(
        spark,
        jobs or default_jobs,
        [],
        [*job_skill_rows(1, "C#"), *job_skill_rows(2, "C#")],
    )
    store.copy_in(**tables._asdict())
    return store


def read_store_contents(store: JobStore) -> dict:
    reopened_store = JobStore(store.spark, store.path)
    return {
        name: rows_of(getattr(reopened_store, name))
        for name in (*STORED_TABLES, "quarantine")
    }


def inject_write_failure(monkeypatch, method_name: str, failing_table: str) -> None:
    """Patch a JobStore method to raise InterruptedError after writing files for `failing_table`."""
    original_method = getattr(JobStore, method_name)

    def write_then_fail(store, table_name, *args):
        result = original_method(store, table_name, *args)
        if table_name == failing_table:
            raise InterruptedError
        return result

    monkeypatch.setattr(JobStore, method_name, write_then_fail)


@pytest.fixture
def store(spark, tmp_path):
    return create_store(spark, tmp_path / "store")


@pytest.fixture
def feeds(spark):
    postings = [
        posting_row(4, "3", title="Second", company_id="12"),
        posting_row(3, "3.0", company_id="12.0", location="Austin, TX"),
        posting_row(5, "1", title="Overwrites nothing"),
        posting_row(6, "4", title="", company_id="99"),
        posting_row(7, "n/a", title="Unusable", company_id="99"),
    ]
    skills = [
        skill_row(1, "3", "IT"),
        skill_row(2, "03", "IT"),
        skill_row(3, "1", "C#"),
    ]
    return {
        "companies": table(spark, "company_feed", [{"row_no": 1, "company_id": "12"}]),
        "postings": table(spark, "posting_feed", postings),
        "skills": table(
            spark,
            "skill_feed",
            [*skills, skill_row(4, "9", "IT"), skill_row(5, "3", "")],
        ),
    }


def test_load_inserts_only_new_rows_and_is_idempotent(store, feeds, set_conf):
    reports = [astuple(report) for report in load_feeds(store, feeds, RUN_TIME)]
    assert reports == [
        ("companies", 1, 0, 0, 1, 1),
        ("postings", 5, 1, 1, 2, 4),
        ("skills", 5, 1, 1, 1, 3),
    ]
    assert rows_of(store.companies, "id", "name") == [(12, "Unknown")]
    expected_jobs = [
        (1, "Stored", None),
        (2, "Other", None),
        (3, "Untitled", 12),
        (4, "", None),
    ]
    assert rows_of(store.jobs, "id", "title", "company_id") == expected_jobs
    bad_keys_df = store.quarantine.where(col("reason") == "bad_key")
    assert '"title":"Unusable"' in bad_keys_df.first().record

    after_first_load = read_store_contents(store)
    set_conf("spark.sql.session.timeZone", "Asia/Tokyo")
    assert [report.rows_inserted for report in load_feeds(store, feeds, RUN_TIME)] == [
        0,
        0,
        0,
    ]
    assert read_store_contents(store) == after_first_load


def test_interrupted_load_keeps_committed_data_and_resumes(
    spark, store, feeds, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        inject_write_failure(patch, "insert", "jobs")
        load_feeds(store, feeds, RUN_TIME)
    reopened_store = JobStore(spark, store.path)
    counts = [
        df.count()
        for df in (
            reopened_store.companies,
            reopened_store.jobs,
            reopened_store.quarantine,
        )
    ]
    assert counts == [1, 2, 0]
    assert [
        report.rows_stored for report in load_feeds(reopened_store, feeds, RUN_TIME)
    ] == [1, 4, 3]


def test_schema_mismatch_fails_load_before_any_write(store, feeds):
    feeds["skills"] = feeds["skills"].select("row_no", lit(1).alias("job_id"))
    with pytest.raises(ValueError, match="job_id string, skill_abr string"):
        load_feeds(store, feeds, RUN_TIME)
    assert store.version == 1


@pytest.mark.parametrize(
    "rows, rule",
    [
        ([job(1)], "primary_key"),
        ([job(5), job(5)], "primary_key"),
        ([job(5, "")], "not_null:title"),
        ([job(5, company_id=404)], "foreign_key"),
    ],
)
def test_insert_rejects_constraint_violations(spark, store, rows, rule):
    with pytest.raises(ConstraintError, match=rule):
        store.insert("jobs", table(spark, "jobs", rows).replace("", None, "title"))
    assert store.jobs.count() == 2


def test_insert_rejects_orphan_job_skills(spark, store):
    with pytest.raises(ConstraintError, match=r"foreign_key \(1 rows\)"):
        store.insert(
            "job_skills",
            table(
                spark,
                "job_skills",
                [*job_skill_rows(1, "Go"), *job_skill_rows(404, "Go")],
            ),
        )
    assert store.job_skills.count() == 2


def test_all_write_methods_enforce_constraints(spark, store):
    orphan_skills_df = table(spark, "job_skills", job_skill_rows(404, "Go"))
    orphan_job = job(1, company_id=404)
    invalid_writes = [
        partial(store.append, "job_skills", orphan_skills_df),
        partial(store.append, "job_skills", store.job_skills),
        partial(store.upsert, "job_skills", orphan_skills_df, orphan_skills_df.columns),
        partial(store.upsert, "jobs", table(spark, "jobs", [orphan_job]), ["id"]),
        partial(store.upsert, "jobs", table(spark, "jobs", [job(1), job(1)]), ["id"]),
        partial(store.upsert, "jobs", store.jobs.limit(0), ["id"], store.jobs),
        partial(store.replace, "job_skills", orphan_skills_df),
    ]
    before = read_store_contents(store)
    with store.transaction():
        for write in invalid_writes:
            with pytest.raises(ValueError, match="refused to write|only"):
                write()
    assert read_store_contents(store) == before


def test_delete_restricts_referenced_companies_and_cascades_to_job_skills(spark, store):
    store.append("companies", table(spark, "companies", [{"id": 1, "name": "Acme"}]))
    store.upsert("jobs", table(spark, "jobs", [job(1, company_id=1)]), ["id"])
    with pytest.raises(ConstraintError, match="foreign_key"):
        store.delete("companies", spark.range(1, 2))
    for table_name in ("jobs", "companies"):
        store.delete(table_name, spark.range(1, 2))
    assert store.companies.isEmpty() and rows_of(store.job_skills) == [(2, "C#")]


def test_insert_checked_stores_valid_rows_and_retains_full_rejected_rows(store, feeds):
    feeds["postings"] = feeds["postings"].replace("99", "none", "company_id")
    inserted_df = insert_checked(store, feeds, RUN_TIME).where(
        col("outcome") == "inserted"
    )
    assert rows_of(inserted_df, "feed", "id") == [("postings", 4)]
    new_jobs_df = store.jobs.where(col("id") > 2)
    assert rows_of(new_jobs_df, "id", "company_id", "country") == [(4, None, "US")]
    rejected_df = store.read("refused_rows").where(col("title") == "Second")
    assert rows_of(rejected_df, "row_no", "outcome") == [(4, "foreign_key")]
    after_first_insert = read_store_contents(store)
    insert_checked(store, {"postings": feeds["postings"]}, RUN_TIME)
    assert read_store_contents(store) == after_first_insert


def test_load_if_valid_loads_only_when_audit_finds_no_violations(store, feeds):
    assert (
        load_if_valid(store, feeds, RUN_TIME).where(col("violations") > 0).count() == 7
    )
    assert store.version == 1
    valid_feeds = {name: feed_df.limit(0) for name, feed_df in feeds.items()}
    valid_feeds["postings"] = table(
        store.spark, "posting_feed", [posting_row(1, "7", title="Fine")]
    )
    assert (
        load_if_valid(store, valid_feeds, RUN_TIME)
        .where(col("violations") == 0)
        .count()
        == 11
    )
    assert store.jobs.count() == 3


def test_republishing_creates_no_duplicates(spark, store, tmp_path):
    target_store = JobStore(spark, tmp_path / "copy")
    corpus_with_duplicates = Corpus(
        store.companies, store.jobs, store.job_skills.union(store.job_skills)
    )
    publish_tables(corpus_with_duplicates, target_store)
    publish_tables(store, target_store)
    assert read_store_contents(target_store) == read_store_contents(store)


def test_reconcile_reports_target_counts_and_missing_extra_and_changed_rows(spark):
    def create_companies_df(*rows: tuple):
        return spark.createDataFrame(rows, "id long, city string")

    source_df = create_companies_df(
        (1, "Same"), (1, "Same"), (2, ""), (3, None), (4, "Lost")
    )
    target_df = create_companies_df(
        (1, "Same"), (1, "Same"), (2, None), (3, None), (5, "")
    )
    assert rows_of(reconcile(source_df, target_df, ["id"])) == [
        ("city", 5, 2, 1, 3),
        ("id", 5, 0, 0, 2),
    ]


def test_updates_recompute_annual_pay_and_preserve_other_columns(spark, store):
    valid_updates = [
        update(1, 1, 2, raw_pay_period="WEEKLY"),
        update(2, 1, 1, raw_pay_period="ONCE", city=None),
    ]
    changes_df = table(
        spark,
        "job_changes",
        [*valid_updates, *[update(3, 1, 3, title=None, city="No")] * 2],
    )
    original_values = rows_of(store.jobs, "id", "title", "listed_at", "updated_at")
    for _ in range(2):
        assert rows_of(apply_updates(store, changes_df), "change_id") == [(3,)]
        assert rows_of(store.jobs, "id", "city", ANNUAL_MAX) == [
            (1, None, 1820),
            (2, None, None),
        ]
    assert (
        rows_of(store.jobs, "id", "title", "listed_at", "updated_at") == original_values
    )
    assert store.read("rejected_updates").count() == 1


def test_deletes_job_and_skills_atomically(spark, store, monkeypatch):
    changes_df = table(spark, "job_changes", [deletion_row(1, 1, 0)])
    before = read_store_contents(store)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        inject_write_failure(patch, "delete", "job_skills")
        delete_jobs(store, changes_df)
    assert read_store_contents(store) == before
    assert [delete_jobs(store, changes_df).count() for _ in range(2)] == [1, 0]
    assert rows_of(store.jobs, "id") == rows_of(store.job_skills, "job_id") == [(2,)]


def test_padding_fills_to_target_count_and_handles_empty_sampling_pools(
    spark, tmp_path
):
    store = create_store(spark, tmp_path, [job(1, city=""), job(2)])
    synthetic_df = pad_to_target(store, RUN_TIME, 4)
    sampled_values = rows_of(
        synthetic_df,
        "title",
        "city",
        "work_type",
        "company_id",
        "description",
        ANNUAL_MAX,
    )
    assert sampled_values == [("Clerk", "", "FULL_TIME", None, None, None)] * 2
    assert rows_of(pad_to_target(store, RUN_TIME, 5), "id", "is_synthetic") == [
        (5, True)
    ]
    assert pad_to_target(store, RUN_TIME, 5).isEmpty()
    assert (store.jobs.count(), store.job_skills.count()) == (5, 2)


def test_padding_raises_on_missing_location_or_id_overflow(spark, tmp_path):
    with pytest.raises(ValueError, match="has a place"):
        pad_to_target(create_store(spark, tmp_path / "a", [job(1)]), RUN_TIME, 2)
    with pytest.raises(OverflowError):
        pad_to_target(
            create_store(spark, tmp_path / "b", [job(2**63 - 1)]), RUN_TIME, 2
        )
