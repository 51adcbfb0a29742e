"""Tests for job and document filters and their match counts."""

import pytest
from pyspark.sql.functions import col

from jobsift.operators.documents import search_documents
from jobsift.operators.facets import facet_distribution
from jobsift.operators.filters import Range, filter_counts, filter_jobs
from jobsift.settings import SearchSettings
from tests.builders import time_at, corpus, job, pay, request_row, rows_of, table

JOBS = [
    job(
        1,
        city="Austin",
        remote_allowed=True,
        listed_at=time_at(days=1),
        **pay(35, 35, None, "HOURLY"),
    ),
    job(
        2,
        city="AUSTIN",
        remote_allowed=False,
        listed_at=time_at(days=2),
        **pay(1, 59_999.99),
    ),
    job(3, city="Austin ", remote_allowed=True, listed_at=time_at(days=3)),
    job(4, city=None, listed_at=time_at(days=4), **pay(1, 60_000)),
]


@pytest.mark.parametrize(
    "conditions, floor, expected",
    [
        ({"city": None}, None, [1, 2, 3, 4]),
        ({}, 60_000, [1, 3, 4]),
        ({}, 10**9, [3]),
        ({"city": "austin"}, None, [1, 2]),
        ({"city": ["Austin ", "Boston"], "remote_allowed": True}, None, [3]),
        ({"remote_allowed": False}, None, [2]),
        ({"state": []}, None, []),
        (
            {"listed_at_timestamp": Range(time_at(days=2), time_at(days=4))},
            None,
            [2, 3],
        ),
        (
            {
                "listed_at_timestamp": Range(
                    high=int(time_at(days=2).timestamp() * 1000)
                )
            },
            None,
            [1],
        ),
    ],
)
def test_filters_apply_consistently_to_jobs_and_documents(
    spark, conditions, floor, expected
):
    store = corpus(spark, JOBS)
    for df in (store.jobs, search_documents(store)):
        assert rows_of(filter_jobs(df, conditions, floor), "id") == [
            (n,) for n in expected
        ]


def test_filters_and_facets_reject_non_filterable_fields(spark):
    jobs_df = table(spark, "jobs", JOBS)
    with pytest.raises(ValueError, match="'country' is not filterable"):
        filter_jobs(jobs_df, {"country": "US"})
    with pytest.raises(ValueError, match="'city' is not filterable"):
        facet_distribution(
            jobs_df, ["city"], SearchSettings(filterable_fields=("state",))
        )


def test_extra_filters_apply_to_all_counts(spark):
    requests_df = table(
        spark, "search_requests", [request_row(1, city="austin", floor=80_000)]
    )
    extra_filters = [col("remote_allowed"), col("id") < 4]
    assert rows_of(
        filter_counts(table(spark, "jobs", JOBS), requests_df, extra_filters)
    ) == [(1, 1, 1, 0, 0)]
