"""Tests for approximate, sampling and ML queries against exact results and held-out jobs."""

from collections import Counter, defaultdict
from math import ceil, floor, sqrt

import numpy as np
import pytest

from jobsift.queries.sql import expand_sql
from tests import brute_force


def parametrize_query(name: str):
    return pytest.mark.parametrize("name", [name])


@pytest.fixture(scope="module")
def results(run_ahead, sample_dir):
    return run_ahead(sample_dir)


@pytest.fixture
def ask(name, results, sample_db):
    """Return a SQL runner with the output of the query under test registered as ``result``."""
    sample_db.register("result", results[name].result())
    return lambda sql: sample_db.sql(expand_sql(sql)).fetchall()


@parametrize_query("approx_salary_percentiles")
def test_salary_percentile_rank_error_is_within_one_percent(ask):
    groups = ask("""
        SELECT pays, job_count, [p10, p50, p90] FROM result FULL JOIN (
          SELECT city_key, list_sort(list(normalized_salary_max_annual::DOUBLE)) AS pays
          FROM {{scoped_jobs}} WHERE has_salary_data AND NOT is_synthetic GROUP BY city_key
        ) USING (city_key)""")
    for salaries, count, estimates in groups:
        assert count == len(salaries) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.1, 0.5, 0.9), estimates):
            low = floor((quantile - 0.01) * count)
            high = ceil((quantile + 0.01) * count) + 1
            assert (
                salaries[max(low, 1) - 1] <= estimate <= salaries[min(high, count) - 1]
            )


@parametrize_query("approx_common_terms")
def test_reports_all_common_terms_and_no_rare_terms(ask):
    terms_sql = (
        "SELECT unnest({{tokens: description}}) AS term FROM {{normalize_terms}}"
    )
    exact = dict(ask(f"SELECT term, count(*) FROM ({terms_sql}) GROUP BY term"))
    total = sum(exact.values())
    reported = dict(ask("SELECT term, estimated_count FROM result"))
    assert ask("SELECT DISTINCT total_tokens FROM result") == [(total,)]
    assert {term for term, count in exact.items() if count >= 0.002 * total} <= set(
        reported
    )
    for term, estimate in reported.items():
        assert (
            exact[term] >= 0.001 * total
            and abs(estimate - exact[term]) <= 0.0005 * total
        )


@parametrize_query("estimate_total_hits")
def test_hit_estimates_are_within_five_percent(ask):
    requests = ask("""
        SELECT any_value(estimated_hits), any_value(total_indexed_jobs), count(id)
        FROM search_requests LEFT JOIN result USING (request_id)
        LEFT JOIN {{match_words}} USING (request_id) GROUP BY request_id""")
    [(job_count,)] = ask("SELECT count(*) FROM jobs")
    for estimate, indexed_count, exact in requests:
        assert estimate <= indexed_count == job_count and estimate == pytest.approx(
            exact, rel=0.05
        )


@parametrize_query("approx_similar_titles")
def test_similar_titles_have_high_recall_and_exact_similarities(ask):
    titles = sorted({title.lower() for (title,) in ask("SELECT title FROM jobs")})
    trigram_sets = [brute_force.trigrams(title) for title in titles]
    vocabulary = sorted(set().union(*trigram_sets))
    vectors = np.array(
        [[trigram in trigrams for trigram in vocabulary] for trigrams in trigram_sets],
        float,
    )
    overlap = vectors @ vectors.T
    jaccard = overlap / np.maximum(
        overlap.diagonal()[:, None] + overlap.diagonal() - overlap, 1
    )
    np.fill_diagonal(jaccard, 0)
    title_index = {title: n for n, title in enumerate(titles)}
    reported = defaultdict(list)
    sorted_rows = ask("FROM result ORDER BY similarity DESC, similar_title")
    for title, rank, similar_title, similarity in sorted_rows:
        reported[title_index[title]].append(similarity)
        assert rank == len(reported[title_index[title]]) <= 5
        assert (
            similarity == jaccard[title_index[title], title_index[similar_title]] >= 0.5
        )
    exact_top_k = [np.sort(row[row >= 0.5])[-5:] for row in jaccard]
    true_positives = sum(
        similarity >= exact_top_k[n][0] for n in reported for similarity in reported[n]
    )
    assert true_positives >= 0.97 * sum(map(len, exact_top_k))


@parametrize_query("sampling_pools")
def test_each_pool_contains_all_candidates_up_to_its_limit(ask):
    pools = {
        "title": ("text_value", "SELECT DISTINCT title FROM jobs", 5000),
        "description": (
            "text_value",
            "SELECT description FROM jobs WHERE description NOT NULL",
            5000,
        ),
        "place": (
            "text_value, state",
            "SELECT DISTINCT city, state FROM jobs WHERE city NOT NULL",
            500,
        ),
        "company": ("company_id", "SELECT id FROM companies", 5000),
        "work_type": (
            "text_value",
            "SELECT DISTINCT work_type FROM jobs WHERE work_type NOT NULL",
            1e9,
        ),
        "salary": (
            "raw_salary_min, raw_salary_max, text_value",
            "SELECT raw_salary_min, raw_salary_max, raw_pay_period FROM {{annualized: jobs}} "
            "WHERE has_salary_data",
            5000,
        ),
    }
    for pool, (columns, candidates_sql, limit) in pools.items():
        entries = ask(
            f"SELECT slot, {columns} FROM result WHERE pool = '{pool}' ORDER BY slot"
        )
        candidates = ask(candidates_sql)
        assert [entry[0] for entry in entries] == list(
            range(min(len(candidates), int(limit)))
        )
        assert Counter(entry[1:] for entry in entries) <= Counter(candidates)


@parametrize_query("augment_to_target")
def test_synthetic_jobs_reach_target_count_with_existing_values_and_expected_rates(ask):
    [(missing_count, max_id)] = ask(
        "SELECT (4 * count(*) FILTER (NOT is_synthetic) + 2) // 3 - count(*), max(id) FROM jobs"
    )
    assert ask("SELECT id FROM result ORDER BY id") == [
        (max_id + 1 + n,) for n in range(missing_count)
    ]
    for columns in ("title", "description", "city, state", "work_type"):
        assert not ask(
            f"SELECT {columns} FROM result EXCEPT SELECT {columns} FROM jobs"
        )
    expected_rates = {"raw_pay_period IS NULL": 0.15, "remote_allowed": 0.3}
    expected_rates[" AND ".join(expected_rates)] = 0.15 * 0.3
    for condition, rate in expected_rates.items():
        [(observed,)] = ask(f"SELECT avg(({condition})::INT) FROM result")
        assert abs(observed - rate) <= 4 * sqrt(rate * (1 - rate) / missing_count)
    ages = ask(
        "SELECT DISTINCT (epoch({{run_time}}) - epoch(listed_at)) / 86400 FROM result"
    )
    assert sorted(ages) == [(days,) for days in range(60)]
    constant_values = ask(
        "SELECT DISTINCT is_synthetic, country, raw_salary_median FROM result"
    )
    assert constant_values == [(True, None, None)]


@parametrize_query("estimate_missing_salary")
def test_salary_estimates_halve_median_baseline_error_on_held_out_jobs(ask):
    assert ask(
        "SELECT id FROM result WHERE estimated_annual_max > 0 ORDER BY id"
    ) == ask("SELECT id FROM jobs WHERE NOT is_synthetic ORDER BY id")
    [(error, baseline)] = ask("""
        SELECT median(abs(ln(estimated_annual_max / annual_max))),
               median(abs(ln(typical / annual_max)))
        FROM result, (SELECT median(annual_max) AS typical FROM result WHERE split_name = 'train')
        WHERE split_name = 'test' AND id % 5 = 0""")
    assert error <= 0.5 * baseline


@parametrize_query("infer_pay_period")
def test_inferred_pay_periods_match_stated_periods_on_held_out_jobs(ask):
    assert not ask("FROM result WHERE inferred_period IS NULL")
    [(accuracy,)] = ask(
        "SELECT avg((inferred_period = stated_period)::INT) FROM result WHERE split_name = 'test'"
    )
    assert accuracy >= 0.97


@parametrize_query("suggest_skills")
def test_skill_suggestions_double_popularity_baseline_precision(ask):
    assert ask("SELECT DISTINCT list_unique(suggested_skills) FROM result") == [(3,)]
    [(correct_count, baseline)] = ask("""
        WITH tagged AS (FROM result JOIN job_skills ON job_id = id)
        SELECT count(*) FILTER (list_contains(suggested_skills, skill_name)),
               count(*) FILTER (skill_name IN (
                 SELECT skill_name FROM tagged WHERE split_name = 'train'
                 GROUP BY skill_name ORDER BY count(*) DESC LIMIT 3))
        FROM tagged WHERE split_name = 'test'""")
    assert correct_count >= 2 * baseline


@parametrize_query("cluster_jobs")
def test_cluster_labels_are_top_skills_and_double_single_cluster_coverage(ask):
    clusters = ask("""
        SELECT cluster_size, count(DISTINCT id), cluster_skills, list(skill_name)
        FROM result LEFT JOIN job_skills ON job_id = id
        GROUP BY cluster_id, cluster_size, cluster_skills""")
    total_counts, coverage = Counter(), 0
    for size, member_count, top_skills, skills in clusters:
        counts = Counter(sorted(filter(None, skills)))
        assert size == member_count and top_skills == [
            skill for skill, _ in counts.most_common(3)
        ]
        total_counts, coverage = total_counts + counts, coverage + sum(
            counts[skill] for skill in top_skills
        )
    assert len(clusters) <= 20 and coverage >= 2 * sum(
        count for _, count in total_counts.most_common(3)
    )


@parametrize_query("learn_synonyms")
def test_learns_synonyms_and_excludes_related_terms(ask):
    pairs = set(ask("SELECT term, synonym FROM result"))
    assert {("sr", "senior"), ("dev", "developer"), ("lawyer", "attorney")} <= pairs
    related = {
        "geriatric",
        "outside",
        "inside",
        "iii",
        "ii",
        "remote",
        "pharmacist",
        "junior",
        "q",
    }
    assert [pair for pair in pairs if pair[0] in related] == []
