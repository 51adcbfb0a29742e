"""End-to-end tests from CSV files to search hits, via the CLI and the single-call pipelines."""

import json
from dataclasses import astuple
from fractions import Fraction

import pytest

from jobsift.cli import main
from jobsift.queries import end_to_end
from jobsift.queries.indexing import IndexFolder, build_index
from jobsift.queries.searching import search
from jobsift.sources.store import JobStore
from jobsift.sources.table_folder import TableFolder
from tests.builders import (
    RUN_TIME,
    deletion_row,
    job,
    search_log_row,
    posting_row,
    request_row,
    rows_of,
    table,
    update,
)

POSTINGS_CSV = """job_id,company_id,title,location,med_salary,pay_period
1,7,C# Developer,"Austin, TX",35,HOURLY
2,7,C++ Developer,"Boston, MA",90000,YEARLY
3,,C# Intern,"Austin, TX",15,HOURLY
"""


@pytest.fixture
def delivery(tmp_path):
    (tmp_path / "csv" / "companies").mkdir(parents=True)
    (tmp_path / "csv" / "companies" / "companies.csv").write_text(
        "company_id,name\n7,Acme\n"
    )
    (tmp_path / "csv" / "postings.csv").write_text(POSTINGS_CSV)
    return tmp_path / "csv"


def test_cli_workflow_from_csv_files_to_search_hits(spark, delivery, tmp_path, capsys):
    def run_cli(*args) -> list[dict]:
        main([str(arg) for arg in args], spark)
        return [json.loads(line) for line in capsys.readouterr().out.splitlines()]

    store_args = ["--store", tmp_path / "store"]
    index_args = ["--index", tmp_path / "index"]
    with pytest.raises(SystemExit, match="holds no index"):
        run_cli("search", *index_args)
    assert [
        report["rows_inserted"]
        for report in run_cli("load", "--csv", delivery, *store_args)
    ] == [1, 3]
    (tmp_path / "settings.json").write_text(
        '{"_note": "", "faceting": {"maxValuesPerFacet": 1}}'
    )
    index_output = run_cli(
        "index", *store_args, *index_args, "--settings", tmp_path / "settings.json"
    )
    assert index_output == [{"documents_written": 3, "jobs_stored": 3}]
    with pytest.raises(SystemExit, match="holds no store"):
        run_cli("index", "--store", tmp_path / "mistyped", *index_args)
    [response] = run_cli("search", "c#", "--min-salary", 60_000, *index_args)
    [hit] = response.pop("hits")
    assert (hit["displayTitle"], hit["companyName"]) == ("C# Developer", "Acme")
    assert response == {
        "totalHits": 1,
        "totalIndexedJobs": 3,
        "page": 1,
        "pageSize": 20,
    }
    assert run_cli("cities", *index_args) == [{"cities": ["Austin"]}]

    assert run_cli("pad", *store_args, "--target", 5, "--run-time", "2024-07-15") == [
        {"jobs_added": 2}
    ]
    assert run_cli("refresh", *store_args, *index_args) == [{"documents_written": 2}]
    changes_df = table(
        spark, "job_changes", [update(1, 1, 0, city="Denver"), deletion_row(2, 2, 0)]
    )
    changes_df.write.parquet(str(tmp_path / "changes"))
    change_output = run_cli("change", *store_args, "--changes", tmp_path / "changes")
    assert change_output == [{"updates_rejected": 0, "jobs_deleted": 1}]
    assert run_cli("refresh", "--edits", *store_args, *index_args) == [
        {"documents_written": 1}
    ]
    [repair_report] = run_cli("repair", *store_args, *index_args)
    assert repair_report == {
        "documents_added": 0,
        "documents_replaced": 0,
        "documents_removed": 1,
    }

    click_rows = [
        search_log_row(n, 1, 0, "c#", city="Denver", opened_job_id=n) for n in (1, 2)
    ]
    table(spark, "search_log", click_rows).write.parquet(str(tmp_path / "log"))
    [report] = run_cli(
        "evaluate",
        *index_args,
        "--log",
        tmp_path / "log",
        "--output",
        tmp_path / "ranks",
    )
    assert report["mean_reciprocal_rank"] == 0.5
    assert (report["outcomes"]["found"], report["outcomes"]["unknown_job"]) == (1, 1)


def test_interrupted_bootstrap_completes_on_rerun(
    spark, delivery, tmp_path, monkeypatch
):
    def interrupt(*_):
        raise InterruptedError

    requests_df = table(spark, "search_requests", [request_row(1, "developer")])
    args = str(delivery), requests_df, str(tmp_path / "system"), RUN_TIME, Fraction(3)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(end_to_end, "answer_requests", interrupt)
        end_to_end.bootstrap(*args)
    hits_df = end_to_end.bootstrap(*args)
    assert rows_of(hits_df, "rank", "id", "total_indexed_jobs") == [
        (1, 1, 9),
        (2, 2, 9),
    ]


def test_refresh_recovers_from_interruption_at_every_stage(
    spark, tmp_path, monkeypatch
):
    def interrupt(*_):
        raise InterruptedError

    def fail_before_publish(stage):
        """Wrap a stage so that it fails after writing all its files but before publishing them."""

        def wrapper(*args):
            patch.setattr(TableFolder, "_publish", interrupt)
            stage(*args)

        return wrapper

    def open_store_and_index() -> tuple[JobStore, IndexFolder]:
        return JobStore(spark, tmp_path / "store"), IndexFolder(
            spark, tmp_path / "index"
        )

    store, index = open_store_and_index()
    store.copy_in(jobs=table(spark, "jobs", [job(1, "Nurse"), job(2, "Cook")]))
    build_index(index, store)
    feeds = {
        "postings": table(
            spark, "posting_feed", [posting_row(1, "3", title="Night Nurse")]
        )
    }
    changes_df = table(
        spark, "job_changes", [update(1, 2, 0, title="Nurse"), deletion_row(2, 1, 0)]
    )
    for name in ("load_feeds", "apply_updates", "delete_jobs", "repair_index"):
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(
                end_to_end, name, fail_before_publish(getattr(end_to_end, name))
            )
            end_to_end.refresh_store_and_index(
                feeds, changes_df, *open_store_and_index(), RUN_TIME
            )
    report = end_to_end.refresh_store_and_index(
        feeds, changes_df, *open_store_and_index(), RUN_TIME
    )
    assert astuple(report) == (1, 1, 1)
    assert rows_of(search(open_store_and_index()[1].open(), "nurse"), "id") == [
        (2,),
        (3,),
    ]
