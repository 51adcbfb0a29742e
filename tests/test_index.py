"""Tests for index maintenance: every incremental update must match a full rebuild."""

from functools import partial

import pytest
from pyspark.sql.functions import col

from jobsift.operators.bitmaps import explode_members
from jobsift.operators.documents import search_documents
from jobsift.queries import indexing
from jobsift.queries.indexing import (
    IndexFolder,
    IndexReport,
    RepairReport,
    build_index,
    extend_dictionary,
    refresh_index,
    repair_index,
    upsert_index,
    write_documents,
)
from jobsift.queries.searching import search
from jobsift.session import run_concurrently
from jobsift.settings import SearchSettings
from jobsift.sources.store import JobStore
from tests.builders import corpus, job, rows_of, table, job_skill_rows

JOBS = [
    job(0, "CI/CD Engineer", description="builds"),
    job(2, "Nurse", description="night care"),
]
SKILLS = job_skill_rows(0, "C#", "Go")


def collect_index_tables(index: IndexFolder) -> list:
    """Collect all five index tables, resolving bitmap positions to document IDs."""
    opened_index = IndexFolder(index.spark, index.path).open()
    members_df = explode_members(opened_index.bitmaps).join(
        opened_index.documents, ["block", "bit"]
    )
    dfs = [
        opened_index.documents.drop("block", "bit"),
        members_df.select("term", "attr", "id"),
    ]
    dfs += [opened_index.postings, opened_index.vocabulary, opened_index.typo_keys]
    return run_concurrently(index.spark, *(partial(rows_of, df) for df in dfs))


def collect_rebuilt_tables(index: IndexFolder, jobs: list[dict]) -> list:
    rebuilt_index = IndexFolder(index.spark, f"{index.path}-rebuilt-{index.version}")
    build_index(
        rebuilt_index, corpus(index.spark, jobs, job_skills=SKILLS), index.settings
    )
    return collect_index_tables(rebuilt_index)


def stop(*_):
    raise InterruptedError


@pytest.fixture
def index(spark, tmp_path):
    folder = IndexFolder(spark, tmp_path / "index")
    assert build_index(folder, corpus(spark, JOBS, job_skills=SKILLS)) == IndexReport(
        2, 2
    )
    return folder


def test_settings_are_stored_before_any_document(spark, tmp_path, monkeypatch):
    settings = SearchSettings(max_total_hits=7)
    store = corpus(spark, JOBS)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(indexing, "typo_keys", stop)
        build_index(IndexFolder(spark, tmp_path), store, settings)
    interrupted_index = IndexFolder(spark, tmp_path)
    assert interrupted_index.settings == settings and not interrupted_index.has(
        "documents"
    )
    assert [build_index(interrupted_index, store, settings) for _ in range(2)] == [
        IndexReport(2, 2)
    ] * 2


def test_refresh_indexes_jobs_above_high_water_mark_exactly_once(
    spark, index, monkeypatch
):
    store = corpus(
        spark, [*JOBS, job(1, "Late"), job(5, "Night Nurse")], job_skills=SKILLS
    )
    tables_before = collect_index_tables(index)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(indexing, "adjust_vocabulary", stop)
        refresh_index(index, store)
    assert index.mark == 2 and collect_index_tables(index) == tables_before

    assert rows_of(refresh_index(index, store), "id") == [(5,)]
    assert index.mark == 5 and refresh_index(index, store).isEmpty()
    assert collect_index_tables(index) == collect_rebuilt_tables(
        index, [*JOBS, job(5, "Night Nurse")]
    )


def test_upsert_rewrites_changed_documents_and_deletes_nothing(spark, index):
    changed_jobs = [job(2, "?!"), job(1, "Late Engineer")]
    assert rows_of(upsert_index(index, corpus(spark, changed_jobs)), "id") == [
        (1,),
        (2,),
    ]
    assert upsert_index(index, corpus(spark, changed_jobs)).isEmpty()
    assert collect_index_tables(index) == collect_rebuilt_tables(
        index, [JOBS[0], *changed_jobs]
    )


def test_upsert_rebuilds_only_jobs_in_store_change_log(spark, tmp_path, monkeypatch):
    def spy_search_documents(changed_corpus, rules):
        rebuilt_ids.append([job_id for (job_id,) in rows_of(changed_corpus.jobs, "id")])
        return search_documents(changed_corpus, rules)

    store = JobStore(spark, tmp_path / "store")
    index = IndexFolder(spark, tmp_path / "index")
    store.copy_in(jobs=table(spark, "jobs", [job(n, company_id=n) for n in range(6)]))
    build_index(index, store, with_terms=False)
    store.upsert(
        "jobs", table(spark, "jobs", [job(1, "Nurse"), job(2, company_id=2)]), ["id"]
    )
    store.insert("job_skills", table(spark, "job_skills", job_skill_rows(3, "Go")))
    store.insert("companies", table(spark, "companies", [{"id": 4, "name": "Acme"}]))
    rebuilt_ids = []
    monkeypatch.setattr(indexing, "search_documents", spy_search_documents)
    written_rows = rows_of(
        upsert_index(index, store), "id", "title", "skills", "company_name"
    )
    assert written_rows == [
        (1, "Nurse", [], ""),
        (3, "Clerk", ["Go"], ""),
        (4, "Clerk", [], "Acme"),
    ]
    assert upsert_index(
        IndexFolder(spark, index.path), JobStore(spark, store.path)
    ).isEmpty()

    store.copy_in(jobs=table(spark, "jobs", [job(0, "Cook"), job(5, company_id=5)]))
    assert rows_of(upsert_index(IndexFolder(spark, index.path), store), "id") == [(0,)]
    assert rebuilt_ids == [[1, 2, 3, 4], [], [0, 5]]


def test_superseded_documents_never_match_and_stale_bits_are_purged(spark, index):
    def count_set_bits(term: str) -> int:
        return explode_members(index.open().bitmaps.where(col("term") == term)).count()

    upsert_index(index, corpus(spark, [job(0, "Cook"), job(2, "Baker")]))
    assert count_set_bits("nurse") == 1 and search(index.open(), "nu").isEmpty()
    upsert_index(index, corpus(spark, [job(0, "Baker"), job(2, "Cook")]))
    assert (count_set_bits("nurse"), count_set_bits("cook")) == (0, 1)
    assert rows_of(search(index.open(), "bakre"), "id", "typos") == [(0, 1)]


def test_deleting_document_removes_its_terms(spark, index):
    write_documents(index, index.documents.limit(0), removed_ids=spark.range(2, 4))
    assert collect_index_tables(index) == collect_rebuilt_tables(index, JOBS[:1])


def test_repair_matches_rebuild_and_writes_only_affected_terms(spark, index):
    current_jobs = [{**JOBS[0], "description": "ships"}, job(1, "Late")]
    store = corpus(spark, current_jobs, job_skills=SKILLS)
    original_files = index.read("vocabulary").inputFiles()
    assert repair_index(index, store) == RepairReport(1, 1, 1)
    assert collect_index_tables(index) == collect_rebuilt_tables(index, current_jobs)
    written_df = spark.read.parquet(
        *{*index.read("vocabulary").inputFiles()} - {*original_files}
    )
    affected_terms = {"builds", "ships", "late", "nurse", "night", "care"}
    assert {term for (term,) in rows_of(written_df, "term")} == affected_terms


def test_dictionary_size_is_limited_only_by_settings(spark, tmp_path):
    store = corpus(spark, [job(1, "x+5001 lead")])
    folder = IndexFolder(spark, tmp_path)
    build_index(
        folder, store, SearchSettings(max_dictionary_terms=5_012), with_terms=False
    )
    rules = [{"term": f"x+{n}", "token": f"xplus{n}"} for n in range(5_002)]
    extra_terms_df = table(
        spark, "extra_terms", [*rules, *rules, {"term": "", "token": "ignored"}]
    )
    assert rows_of(extend_dictionary(folder, store, extra_terms_df), "title") == [
        ("xplus5001 lead",)
    ]
    with pytest.raises(ValueError, match="maxDictionaryTerms"):
        extend_dictionary(
            folder, store, table(spark, "extra_terms", [{"term": "+", "token": "y"}])
        )


def test_added_terms_apply_to_documents_and_to_later_queries(spark, index):
    extra_terms_df = table(spark, "extra_terms", [{"term": "ci/cd", "token": "cicd"}])
    changed_df = extend_dictionary(
        index, corpus(spark, JOBS, job_skills=SKILLS), extra_terms_df
    )
    assert rows_of(changed_df, "title") == [("cicd Engineer",)]
    assert collect_index_tables(index) == collect_rebuilt_tables(index, JOBS)
    hits_df = search(IndexFolder(spark, index.path).open(), "CI/CD ")
    assert rows_of(hits_df, "id", "words") == [(0, 1)]
