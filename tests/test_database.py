"""Tests for the database store, with Spark's JDBC reader and writer mocked by in-memory tables."""

import re

import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter
from pyspark.sql import functions as F

from jobsift.sources.database import DatabaseStore
from jobsift.sources.store import open_target_store, publish_tables, reconcile_tables
from tests.builders import corpus, job, pay, rows_of, job_skill_rows

# Dummy URL and credentials; no connection is ever opened.
URL = "jdbc:example://nowhere/board"
OPTIONS = {"user": "loader", "password": "made-up"}


@pytest.fixture
def calls(spark, monkeypatch):
    tables, recorded_calls = {}, []

    def mock_read(self, url, table, properties, **partitioning):
        recorded_calls.append(("read", table, {**properties, **partitioning}))
        if table in tables:
            return tables[table]
        name = re.search(r"FROM (\w+)", table)[1]
        return spark.sql(
            "SELECT * FROM " + table.replace(f"FROM {name}", "FROM {t}"), t=tables[name]
        )

    def mock_write(self, url, table, mode, properties):
        recorded_calls.append((mode, table, properties))
        tables[table] = (
            tables[table].unionByName(self._df) if table in tables else self._df
        )

    monkeypatch.setattr(DataFrameReader, "jdbc", mock_read)
    monkeypatch.setattr(DataFrameWriter, "jdbc", mock_write)
    return recorded_calls


def test_publish_is_idempotent_and_writes_parent_tables_first(spark, calls):
    jobs = [job(3, company_id=1, **pay(1, 2000)), job(8)]
    source = corpus(spark, jobs, [{"id": 1, "name": ""}], job_skill_rows(3, "C#"))
    database = open_target_store(spark, URL, OPTIONS)
    calls.clear()
    publish_tables(source, database)
    assert [table for mode, table, _ in calls if mode == "append"] == list(
        source._fields
    )
    publish_tables(source, database)
    report = reconcile_tables(source, database).groupBy("table_name")
    totals = rows_of(
        report.agg(F.max("row_count").alias("rows"), F.sum("mismatches").alias("wrong"))
    )
    assert totals == [("companies", 1, 0), ("job_skills", 1, 0), ("jobs", 2, 0)]
    partition_options = {
        "column": "id",
        "lowerBound": 3,
        "upperBound": 8,
        "numPartitions": 16,
        **OPTIONS,
    }
    assert any(
        table == "jobs" and partition_options.items() <= options.items()
        for _, table, options in calls
    )


def test_repr_does_not_expose_credentials(spark):
    assert "made-up" not in repr(DatabaseStore(spark, URL, OPTIONS))
