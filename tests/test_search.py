"""Tests for matching, ranking and pagination, using a fixed corpus and a brute-force ranker."""

import random
from dataclasses import replace

import pytest
from pyspark.sql.functions import col

from jobsift.operators.matching import FEATURES, SearchBatch
from jobsift.queries.indexing import IndexFolder, build_index
from jobsift.queries.searching import (
    Sort,
    page_hits,
    get_pageable_hits,
    build_search_responses,
    search,
)
from jobsift.schemas import ANNUAL_MAX
from jobsift.settings import SearchSettings
from tests import brute_force
from tests.builders import (
    time_at,
    corpus,
    job,
    pay,
    request_row,
    rows_of,
    table,
    job_skill_rows,
)

COMPANIES = ["Acme", "Globex", "Initech", "C# Shop"]

# (title, skill, company ID, description, city, annual salary, listing day); job IDs start at 1.
POSTINGS = [
    ("C# Developers", "IT", 0, "Build services", "Austin", 72_800, 1),
    ("C++ Developer", "ENG", 0, "Build engines", "Austin", 120_000, 2),
    ("Office Manager", None, 1, "Supports a C# developer team", "Boston", None, 9),
    ("Senior C# Developer", "IT", 2, "Lead work", "Boston", 50_000, 5),
    ("C# Backend Developer", None, None, "Write APIs", "Austin", 90_000, 8),
    ("C# Develper", None, 0, "Fix bugs", "Denver", 60_000, 7),
    ("C# Tester", None, 1, "Find bugs", "Austin", None, 10),
    ("Java Developer", "IT", 2, "Build services", None, 100_000, 6),
    ("Developer C#", None, 0, None, "Denver", 40_000, 4),
    ("C# Developer", "IT", 0, "Build services", "Austin", 72_800, 1),
    ("Analyst", "C#", 1, "Write reports", "Boston", 80_000, 11),
    ("Clerk", None, 3, "File papers", "Denver", None, 12),
]

# Maps (query text, city, minimum salary, page, page size) to the expected job IDs in rank order.
EXPECTED_HITS = {
    ("C# developer",): [4, 10, 1, 3, 5, 9, 6, 7, 11],
    ("c# DEVELOPER", None, 60_000): [10, 1, 3, 5, 6, 7, 11],
    ("C# developer", "AUSTIN", 60_000): [10, 1, 5, 7],
    ("C# developer", "", None, 2, 4): [5, 9, 6, 7],
    ("C# developer", None, None, 3, 4): [11],
    ("C# developer", None, None, 0, 4): [],
    ("C++ developer",): [2],
    ("C#",): [7, 5, 6, 4, 9, 1, 10, 11, 3],
    ("dev",): [5, 6, 8, 4, 9, 2, 1, 10, 3],
    ("dev ",): [],
    ("jaav",): [8],
    ("jva",): [],
    ("zzzz developer",): [],
    (None,): [12, 11, 7, 3, 5, 6, 8, 4, 9, 2, 1, 10],
    ("?!", None, 100_000): [12, 7, 3, 8, 2],
}


def write_and_open_index(spark, path, store, settings=SearchSettings()):
    folder = IndexFolder(spark, path)
    build_index(folder, store, settings)
    return folder.open()


def prepare(index, *searches: tuple) -> SearchBatch:
    rows = [
        request_row(request_id, *parameters)
        for request_id, parameters in enumerate(searches)
    ]
    return SearchBatch.prepare(
        index, table(index.documents.sparkSession, "search_requests", rows)
    )


@pytest.fixture(scope="module")
def store(spark):
    jobs, skills = [], []
    for job_id, (title, skill, company_id, description, city, salary, day) in enumerate(
        POSTINGS, 1
    ):
        columns = {
            "company_id": company_id,
            "description": description,
            "city": city,
            **pay(salary, salary),
        }
        jobs.append(job(job_id, title, listed_at=time_at(days=day), **columns))
        skills += job_skill_rows(job_id, skill) if skill else []
    return corpus(
        spark,
        jobs,
        [{"id": n, "name": name} for n, name in enumerate(COMPANIES)],
        skills,
    )


@pytest.fixture(scope="module")
def index(spark, store, tmp_path_factory):
    return write_and_open_index(spark, tmp_path_factory.mktemp("index"), store)


@pytest.fixture(scope="module")
def answers(index):
    return rows_of(
        page_hits(prepare(index, *EXPECTED_HITS), []), "request_id", "rank", "id"
    )


@pytest.mark.parametrize("parameters", EXPECTED_HITS, ids=repr)
def test_returns_hits_in_expected_order(answers, parameters):
    case_id = list(EXPECTED_HITS).index(parameters)
    assert [
        job_id for request_id, _, job_id in answers if request_id == case_id
    ] == EXPECTED_HITS[parameters]


def test_single_search_matches_batch_search(index):
    hits = search(index, "C# developer", page=2, page_size=4).collect()
    assert [(hit.rank, hit.id) for hit in hits] == [(5, 5), (6, 9), (7, 6), (8, 7)]


def test_sorts_by_salary_and_rejects_unsortable_field(index):
    hits = search(
        index, city="boston", sort=Sort(ANNUAL_MAX, descending=False)
    ).collect()
    assert [hit.id for hit in hits] == [4, 11, 3]
    with pytest.raises(ValueError, match="'city' is not sortable"):
        search(index, sort=Sort("city"))


def test_max_total_hits_limits_results_after_ranking(index):
    limited_index = replace(
        index, settings=SearchSettings(max_total_hits=5, default_page_size=2)
    )
    batch = prepare(limited_index, ("", None, None, 3), ("", None, None, 4))
    pages = rows_of(
        get_pageable_hits(batch).where(col("request_id") == 0),
        "page_no",
        "position_on_page",
        "id",
    )
    assert pages == [(1, 1, 12), (1, 2, 11), (2, 1, 7), (2, 2, 3), (3, 1, 5)]
    responses_df = build_search_responses(batch).select(
        "page", "hits.id", "totalHits", "totalIndexedJobs"
    )
    assert rows_of(responses_df) == [(3, [5], 5, 12), (4, [], 5, 12)]


def test_uses_stored_searchable_fields_and_ranking_rules(spark, store, tmp_path):
    settings = SearchSettings(
        searchable_fields=("description", "skills"), ranking_rules=("attribute",)
    )
    hits = search(
        write_and_open_index(spark, tmp_path, store, settings), "C#"
    ).collect()
    assert [(hit.id, hit.attribute) for hit in hits] == [(3, 0), (11, 1)]


def test_empty_batch_returns_no_responses(index):
    assert build_search_responses(prepare(index)).isEmpty()


def test_deep_pagination_has_no_gaps_or_overlaps(spark, tmp_path):
    jobs = [
        job(job_id, "Night Nurse", listed_at=time_at(seconds=-job_id))
        for job_id in range(1, 1061)
    ]
    index = write_and_open_index(spark, tmp_path, corpus(spark, jobs))
    page_requests = [("night nurse", None, None, page, 50) for page in (21, 22)]
    hits_df = page_hits(
        prepare(index, ("nurse", None, None, 20, 50), *page_requests), []
    )
    assert rows_of(hits_df, "rank", "id") == [(rank, rank) for rank in range(951, 1061)]


def test_ranking_features_match_brute_force_on_random_queries(spark, tmp_path):
    rng = random.Random(7)
    words = [
        "ab",
        "abc",
        "abcd",
        "abdc",
        "abcde",
        "xbcd",
        "abcdefgh",
        "bacdefhg",
        "Ábcd",
        "zz",
        "-",
    ]

    def random_phrase(max_words: int) -> str:
        return " ".join(rng.choices(words, k=rng.randint(0, max_words)))

    skills = {
        job_id: sorted({random_phrase(2) for _ in range(3)}) for job_id in range(25)
    }
    fields = {
        job_id: [
            [random_phrase(3)],
            skills[job_id],
            [random_phrase(1)],
            [random_phrase(14)],
        ]
        for job_id in skills
    }
    store = corpus(
        spark,
        [
            job(job_id, title, description=description, company_id=job_id)
            for job_id, ([title], _, _, [description]) in fields.items()
        ],
        [
            {"id": company_id, "name": values[2][0]}
            for company_id, values in fields.items()
        ],
        [
            row
            for job_id, names in skills.items()
            for row in job_skill_rows(job_id, *names)
        ],
    )
    queries = [random_phrase(4) + rng.choice(["", " "]) for _ in range(30)] + [
        " ".join(words * 2)
    ]
    batch = prepare(
        write_and_open_index(spark, tmp_path, store), *((query,) for query in queries)
    )
    expected = [
        (request_id, job_id, *features)
        for request_id, query in enumerate(queries)
        for job_id in fields
        if (features := brute_force.features(query, fields[job_id]))
    ]
    assert (
        rows_of(batch.per_request(batch.scored_hits()), "request_id", "id", *FEATURES)
        == expected
    )
    assert rows_of(batch.per_request(batch.hits())) == [hit[:2] for hit in expected]
