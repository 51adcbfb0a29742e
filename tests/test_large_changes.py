"""Tests that change sets too large for an IN list or a broadcast do not shuffle stored text."""

import re

import pytest
from pyspark.sql.functions import lit

from jobsift.operators import lookups
from jobsift.operators.documents import changed_documents, search_documents
from jobsift.queries.indexing import IndexFolder, build_index, upsert_index
from jobsift.queries.maintenance import apply_updates
from jobsift.sources.store import JobStore
from jobsift.sources.table_folder import TableFolder, sorted_layout
from tests.builders import corpus, job, rows_of, table, update
from tests.test_index import collect_index_tables
from tests.test_search_pruning import get_executed_plan, plans

__all__ = ["plans"]

JOBS = [job(n, f"Nurse {n}", description="night care") for n in range(12)]


@pytest.fixture
def many_keys(as_if_large, monkeypatch):
    monkeypatch.setattr(lookups, "MAX_LISTED", 1)


def get_shuffled_columns(*plans: str) -> set[str]:
    """Return the columns referenced by the direct child of any hash-partitioning Exchange."""
    child_nodes = re.findall(r"Exchange hashpartitioning.*\n(.*)", "\n".join(plans))
    return set(re.findall(r"(\w+)#\d+", " ".join(child_nodes)))


def test_read_filters_out_many_replaced_and_deleted_rows_without_shuffle(
    spark, tmp_path, many_keys
):
    def make_notes(step: int, text: str):
        return spark.range(0, 5_000, step).withColumn("text", lit(text))

    folder = TableFolder(spark, tmp_path)
    folder.replace("notes", make_notes(1, "first"), sorted_layout("id"))
    folder.upsert("notes", make_notes(2, "second"), ["id"])
    folder.delete("notes", make_notes(3, "").select("id"))
    folder.upsert("notes", make_notes(5, "third"), ["id"])
    rows_after_delete = {
        n: "first" if n % 2 else "second" for n in range(5_000) if n % 3
    }
    expected = sorted(
        (rows_after_delete | dict.fromkeys(range(0, 5_000, 5), "third")).items()
    )
    for depth in (2, 1, 0):
        notes_df = TableFolder(spark, tmp_path).read("notes")
        assert rows_of(notes_df) == expected and not get_shuffled_columns(
            get_executed_plan(notes_df)
        )
        folder.compact("notes", depth)


def test_change_detection_compares_single_hash_of_all_fields(spark):
    def make_documents(*locations: tuple):
        jobs = [
            job(n, city=city, state=state) for n, (city, state) in enumerate(locations)
        ]
        return search_documents(corpus(spark, jobs))

    indexed_df = make_documents(("a", None), ("a", None), ("a", "bc"), (None, None))
    incoming_df = make_documents(
        (None, "a"), ("a", ""), ("ab", "c"), (None, None), (None, None)
    )
    changed_df = changed_documents(incoming_df, indexed_df)
    assert rows_of(changed_df, "id") == [(0,), (1,), (2,), (4,)]
    assert re.search(r"unhex\(sha2\(.* AS indexed#", get_executed_plan(changed_df))


def test_large_upsert_finds_changed_jobs_without_shuffling_unchanged_jobs(
    spark, tmp_path, many_keys, plans
):
    store = JobStore(spark, tmp_path / "store")
    index = IndexFolder(spark, tmp_path / "index")
    store.copy_in(jobs=table(spark, "jobs", JOBS))
    build_index(index, store)
    store.upsert(
        "jobs", table(spark, "jobs", [job(1, "Cook"), JOBS[4], job(9, "Baker")]), ["id"]
    )
    plans.clear()
    assert rows_of(upsert_index(index, store), "id") == [(1,), (9,)]
    lookup_plans = [plan for plan in plans if "/store/jobs/" in plan]
    assert lookup_plans and "description" not in get_shuffled_columns(
        *lookup_plans, get_executed_plan(index.documents)
    )
    rebuilt_index = IndexFolder(spark, tmp_path / "rebuilt")
    build_index(rebuilt_index, store)
    assert collect_index_tables(index) == collect_index_tables(rebuilt_index)


def test_large_update_prefilters_jobs_with_broadcast_semi_join(
    spark, tmp_path, many_keys, plans
):
    store = JobStore(spark, tmp_path)
    store.copy_in(jobs=table(spark, "jobs", JOBS))
    updates = [update(n, n, 1, city="Austin") for n in (0, 7, 11, 99)]
    apply_updates(store, table(spark, "job_changes", updates))
    update_plans = "\n".join(plan for plan in plans if "city_edit" in plan)
    assert re.search(r"BroadcastHashJoin .*marked_file.* LeftSemi", update_plans)
    assert rows_of(store.jobs, "id", "city") == [
        (n, "Austin" if n in (0, 7, 11) else None) for n in range(12)
    ]
