"""Tests for the ML models, using synthetic jobs and logs with known patterns."""

import random

import pytest
from pyspark.sql.functions import col

from jobsift.functions.salary import with_annual_pay
from jobsift.learning.pay import estimate_pay, infer_pay_periods
from jobsift.learning.synonyms import propose_synonyms
from jobsift.learning.tagging import job_clusters, skill_suggestions
from jobsift.operators.documents import Corpus
from jobsift.queries.padding import POOL_LIMITS, sample_pools, synthetic_jobs
from jobsift.session import run_concurrently
from tests.builders import (
    RUN_TIME,
    time_at,
    corpus,
    job,
    search_log_row,
    pay,
    rows_of,
    table,
    job_skill_rows,
)


def test_pay_estimates_use_only_training_split(spark):
    salaries = {"Cook": 30_000, "Surgeon": 300_000}
    titles = {
        job_id: "Cook" if job_id % 2 else "Surgeon"
        for job_id in range(1, 60)
        if job_id % 5
    }
    train_jobs = [
        job(job_id, title, **pay(1, salaries[title]))
        for job_id, title in titles.items()
    ]
    eval_jobs = [job(100, "Cook", **pay(1, 900_000)), job(101, "Surgeon"), job(102, "")]
    estimates_df = estimate_pay(corpus(spark, train_jobs + eval_jobs)).where(
        col("id") >= 100
    )
    [held_out, unlabeled, unseen] = rows_of(
        estimates_df, "id", "split_name", "estimated_annual_max"
    )
    assert held_out == (100, "test", pytest.approx(30_000, rel=0.05))
    assert unlabeled == (101, "unlabeled", pytest.approx(300_000, rel=0.05))
    assert 30_000 < unseen[2] < 300_000


def test_rare_words_remain_features_despite_many_more_frequent_words(spark):
    filler = " ".join(f"w{n}" for n in range(1_100))
    salaries = {"Cook": 30_000, "Surgeon": 300_000}
    titles = enumerate(["Cook", "Surgeon"] * 15)
    store = corpus(
        spark, [job(n, f"{filler} {t}", **pay(1, salaries[t])) for n, t in titles]
    )
    estimates, clusters = run_concurrently(
        spark,
        lambda: dict(rows_of(estimate_pay(store), "id", "estimated_annual_max")),
        lambda: dict(
            rows_of(job_clusters(store.jobs, store.job_skills, 2), "id", "cluster_id")
        ),
    )
    assert [estimates[0], estimates[5]] == pytest.approx(
        list(salaries.values()), rel=0.15
    )
    assert clusters[0] == clusters[2] != clusters[1] == clusters[3]


def test_models_fit_with_single_training_job(spark):
    store = corpus(
        spark,
        [job(1, **pay(1, 50_000)), job(2, "", **pay(-3, None, 0))],
        [],
        job_skill_rows(1, "A"),
    )
    estimates, periods, skills, clusters = run_concurrently(
        spark,
        lambda: rows_of(estimate_pay(store), "estimated_annual_max"),
        lambda: rows_of(infer_pay_periods(store.jobs), "inferred_period"),
        lambda: rows_of(
            skill_suggestions(store.jobs, store.job_skills), "suggested_skills"
        ),
        lambda: rows_of(job_clusters(store.jobs, store.job_skills), "id"),
    )
    assert estimates == [(pytest.approx(50_000, rel=0.01),)] * 2
    assert (periods, skills, clusters) == (
        [("YEARLY",)] * 2,
        [(["A"],)] * 2,
        [(1,), (2,)],
    )


def test_skill_suggestions_do_not_leak_held_out_labels(spark):
    titles = {
        job_id: "Cook" if job_id % 3 else "Nurse"
        for job_id in range(1, 80)
        if job_id % 5
    }
    jobs = [
        *(job(job_id, title) for job_id, title in titles.items()),
        job(100, "Nurse"),
        job(101, ""),
    ]
    skills = [
        row
        for job_id, title in titles.items()
        for row in job_skill_rows(job_id, title.upper())
    ]
    store = corpus(spark, jobs, [], [*skills, *job_skill_rows(100, "SECRET")])
    suggestions = rows_of(
        skill_suggestions(store.jobs, store.job_skills).where(col("id") >= 100)
    )
    assert suggestions == [
        (100, "test", ["NURSE", "COOK"]),
        (101, "unlabeled", ["COOK", "NURSE"]),
    ]


def test_seeded_results_are_independent_of_input_partitioning(
    spark, rough_dir, monkeypatch
):
    monkeypatch.setitem(POOL_LIMITS, "description", 50)
    data = Corpus(
        spark.read.parquet(f"{rough_dir}/companies.parquet"),
        with_annual_pay(spark.read.parquet(f"{rough_dir}/jobs.parquet")),
        spark.read.parquet(f"{rough_dir}/job_skills.parquet"),
    )

    def collect_results(jobs_df) -> list:
        def collect_synthetic_jobs() -> list:
            return rows_of(
                synthetic_jobs(
                    sample_pools(jobs_df, data.companies, 42), range(99), 42, RUN_TIME
                )
            )

        return run_concurrently(
            spark,
            collect_synthetic_jobs,
            lambda: rows_of(estimate_pay(corpus(spark)._replace(jobs=jobs_df))),
            lambda: rows_of(job_clusters(jobs_df, data.job_skills)),
        )

    assert collect_results(data.jobs) == collect_results(
        data.jobs.repartition(5).sortWithinPartitions("title")
    )


def test_synonyms_require_more_than_shared_title_context(spark):
    levels = [
        ("Senior", 90_000, 40),
        ("Sr", 90_000, 5),
        ("Junior", 50_000, 20),
        ("Veteran", 90_000, 30),
    ]
    role_pay_factors = {
        "Cook": 0.6,
        "Nurse": 0.8,
        "Clerk": 1,
        "Pilot": 1.3,
        "Dentist": 1.7,
        "Chemist": 2.2,
    }
    title_salaries = [
        (f"{level} {role} {suffix}", round(salary * factor))
        for level, salary, copies in levels
        for role, factor in role_pay_factors.items()
        for suffix in ("", "x") * copies
    ]
    jobs = [
        job(job_id, title, **pay(1, salary))
        for job_id, (title, salary) in enumerate(title_salaries)
    ]
    search_log = [
        search_log_row(99, 99, 0, "pilot"),
        search_log_row(100, 99, 30, "cook"),
    ]
    for visitor_id in range(6):
        search_log += [
            search_log_row(visitor_id, visitor_id, 0, "night chef"),
            search_log_row(-1 - visitor_id, visitor_id, 30, "night cook"),
        ]
    synonyms_df = propose_synonyms(
        table(spark, "jobs", jobs), table(spark, "search_log", search_log)
    )
    top_synonyms = rows_of(synonyms_df.where(col("rank") == 1), "term", "synonym")
    assert top_synonyms == [("chef", "cook"), ("sr", "senior")]
