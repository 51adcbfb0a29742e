"""Load, pad, index and search job postings from the command line."""

import json
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import datetime, timezone

from pyspark.sql import SparkSession

from jobsift.operators.facets import city_list
from jobsift.queries.catalog import QUERIES
from jobsift.queries.evaluation import replay_log
from jobsift.queries.indexing import (
    IndexFolder,
    build_index,
    refresh_index,
    repair_index,
    upsert_index,
)
from jobsift.queries.loading import check_delivery, load_delivery
from jobsift.queries.maintenance import apply_updates, delete_jobs
from jobsift.queries.padding import DEFAULT_SEED, DEFAULT_TARGET, pad_to_target
from jobsift.queries.searching import (
    NEWEST_FIRST,
    Sort,
    answer_requests,
    export_answers,
    execute_search,
)
from jobsift.schemas import INPUT_TABLES, SEARCH_REQUESTS
from jobsift.session import build_session
from jobsift.settings import DEFAULT_SETTINGS, SearchSettings
from jobsift.sources.exports import export
from jobsift.sources.files import Location
from jobsift.sources.store import (
    JobStore,
    open_target_store,
    publish_tables,
    reconcile_tables,
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command. Reports and hits go to standard output, one JSON object per line."""
    options = _build_parser().parse_args(argv)
    try:
        options.command(spark or build_session(), options)
    except (FileNotFoundError, ValueError) as error:
        raise SystemExit(f"jobsift: {error}") from error


def _check(spark: SparkSession, options: Namespace) -> None:
    """Write a report on the quoting of every CSV file in a folder, and count them by status."""
    report = check_delivery(spark, options.csv, options.output)
    _print_json(dict(sorted(report.groupBy("status").count().collect())))


def _load(spark: SparkSession, options: Namespace) -> None:
    """Load a folder of CSV files into a store."""
    for report in load_delivery(
        JobStore(spark, options.store), options.csv, options.run_time
    ):
        _print_json(asdict(report))


def _pad(spark: SparkSession, options: Namespace) -> None:
    """Add synthetic jobs until a store holds the target number."""
    store = _open_existing_store(spark, options)
    added = pad_to_target(store, options.run_time, options.target, options.seed)
    _print_json({"jobs_added": added.count()})


def _change(spark: SparkSession, options: Namespace) -> None:
    """Apply a Parquet table of edits and deletions to a store."""
    store = _open_existing_store(spark, options)
    changes = spark.read.schema(INPUT_TABLES["job_changes"]).parquet(options.changes)
    with store.transaction():
        rejected = apply_updates(store, changes)
        deleted = delete_jobs(store, changes)
    _print_json({"updates_rejected": rejected.count(), "jobs_deleted": deleted.count()})


def _publish(spark: SparkSession, options: Namespace) -> None:
    """Copy a store's new rows to another folder or to a JDBC URL, and compare the two."""
    store = _open_existing_store(spark, options)
    jdbc_options = (
        _read_json(spark, options.jdbc_options) if options.jdbc_options else None
    )
    target = open_target_store(spark, options.to, jdbc_options)
    publish_tables(store, target)
    _print_json(
        {
            "mismatches": sum(
                row.mismatches for row in reconcile_tables(store, target).collect()
            )
        }
    )


def _index(spark: SparkSession, options: Namespace) -> None:
    """Build an index of all jobs in a store."""
    index = IndexFolder(spark, options.index)
    settings = index.settings if index.has("documents") else DEFAULT_SETTINGS
    if options.settings:
        settings = SearchSettings.from_json(_read_json(spark, options.settings))
    _print_json(
        asdict(build_index(index, _open_existing_store(spark, options), settings))
    )


def _refresh(spark: SparkSession, options: Namespace) -> None:
    """Index the jobs that were loaded since the last build or refresh."""
    update = upsert_index if options.edits else refresh_index
    written = update(
        IndexFolder(spark, options.index), _open_existing_store(spark, options)
    )
    _print_json({"documents_written": written.count()})


def _repair(spark: SparkSession, options: Namespace) -> None:
    """Add, replace and remove the documents in which an index departs from its store."""
    _print_json(
        asdict(
            repair_index(
                IndexFolder(spark, options.index), _open_existing_store(spark, options)
            )
        )
    )


def _search(spark: SparkSession, options: Namespace) -> None:
    """Print one page of one search, with both totals and the paging values."""
    index = IndexFolder(spark, options.index).open()
    request = (
        options.q,
        options.city,
        options.min_salary,
        options.page,
        options.page_size,
    )
    _print_json(
        execute_search(index, *request, Sort(options.sort, not options.ascending))
    )


def _evaluate(spark: SparkSession, options: Namespace) -> None:
    """Replay a Parquet search log, and report where the jobs that were opened rank."""
    log = spark.read.schema(INPUT_TABLES["search_log"]).parquet(options.log)
    _, report = replay_log(
        IndexFolder(spark, options.index).open(), log, options.output
    )
    _print_json(asdict(report))


def _answer(spark: SparkSession, options: Namespace) -> None:
    """Answer a Parquet table of requests, and write the hits or the whole answers."""
    requests = spark.read.schema(SEARCH_REQUESTS).parquet(options.requests)
    write = export_answers if options.json else answer_requests
    written = write(IndexFolder(spark, options.index).open(), requests, options.output)
    _print_json({"rows_written": written.count()})


def _cities(spark: SparkSession, options: Namespace) -> None:
    """Print the choices of the city filter."""
    index = IndexFolder(spark, options.index)
    choices = sorted(city_list(index.documents, index.settings).collect())
    _print_json({"cities": [choice.city for choice in choices]})


def _query(spark: SparkSession, options: Namespace) -> None:
    """Run a ready-made query on a folder of input tables."""
    result = QUERIES[options.name](spark, options.data)
    if options.output:
        _print_json({"rows_written": export(result, options.output).count()})
    else:
        result.show(truncate=40)


def _open_existing_store(spark: SparkSession, options: Namespace) -> JobStore:
    """A mistyped path would otherwise read as an empty store, and an index of it as empty too."""
    store = JobStore(spark, options.store)
    if not store.version:
        raise FileNotFoundError(f"{store.path} holds no store")
    return store


def _read_json(spark: SparkSession, path: str) -> dict:
    file = Location(spark, path)
    if not file.exists():
        raise FileNotFoundError(f"{path} does not exist")
    return json.loads(file.read_text())


def _print_json(values: dict) -> None:
    print(json.dumps(values, ensure_ascii=False))


def _utc_time(text: str) -> datetime:
    time = datetime.fromisoformat(text)
    return time if time.tzinfo else time.replace(tzinfo=timezone.utc)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="jobsift", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(command: Callable, *paths: str, timed: bool = False) -> ArgumentParser:
        name = command.__name__.lstrip("_")
        summary = command.__doc__
        subparser = commands.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(command=command)
        for path in paths:
            subparser.add_argument(f"--{path}", required=True, metavar="PATH")
        if timed:
            now = datetime.now(timezone.utc)
            subparser.add_argument(
                "--run-time", type=_utc_time, default=now, metavar="ISO_TIME"
            )
        return subparser

    add(_check, "csv", "output")
    add(_load, "csv", "store", timed=True)
    pad = add(_pad, "store", timed=True)
    pad.add_argument("--target", type=int, default=DEFAULT_TARGET)
    pad.add_argument("--seed", type=int, default=DEFAULT_SEED)
    add(_change, "store", "changes")
    add(_publish, "store", "to").add_argument("--jdbc-options", metavar="JSON_FILE")
    add(_index, "store", "index").add_argument("--settings", metavar="JSON_FILE")
    refresh = add(_refresh, "store", "index")
    refresh.add_argument(
        "--edits", action="store_true", help="follow edits and late ids too"
    )
    add(_repair, "store", "index")
    find = add(_search, "index")
    find.add_argument("q", nargs="?")
    find.add_argument("--city")
    find.add_argument("--min-salary", type=float)
    find.add_argument("--page", type=int)
    find.add_argument("--page-size", type=int)
    find.add_argument("--sort", default=NEWEST_FIRST.field, metavar="FIELD")
    find.add_argument("--ascending", action="store_true")
    add(_answer, "index", "requests", "output").add_argument(
        "--json", action="store_true"
    )
    add(_evaluate, "index", "log", "output")
    add(_cities, "index")
    query = add(_query, "data")
    query.add_argument("name", choices=sorted(QUERIES), metavar="name")
    query.add_argument("--output", metavar="PATH")
    return parser
