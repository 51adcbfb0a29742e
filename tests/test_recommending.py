"""Tests for job recommendations, using synthetic history and a backtest against later opens."""

import re

from jobsift.learning.recommending import (
    TRAINING_CUTOFF,
    recommend_jobs,
    build_recommendations,
)
from tests.builders import job, rows_of, view_hit_row, table, view
from tests.comparison import connect


def test_recommends_by_query_terms_then_falls_back_to_most_opened_jobs(spark):
    views = [
        view(1, 1, 0, "Night nurse"),
        view(2, 2, 0, "nurse"),
        view(3, 3, 0),
        view(4, None, 0),
    ]
    views += [view(5, 5, 0, "cook"), view(5, 5, 0, "cook"), view(6, 6, 0, "cook")]
    opens = [(1, 4), (4, 1), (5, 1), (5, 2), (5, 3), (5, 404), (6, 3), (6, 3), (99, 2)]
    hits = [
        view_hit_row(n, view_id, 1, job_id, True)
        for n, (view_id, job_id) in enumerate(opens)
    ]
    history_dfs = table(spark, "result_views", views), table(spark, "view_hits", hits)
    jobs_by_visitor = {}
    for visitor_id, rank, job_id in rows_of(
        build_recommendations(
            *history_dfs, table(spark, "jobs", map(job, range(1, 6))), count=3
        )
    ):
        jobs_by_visitor.setdefault(visitor_id, []).append(job_id)
        assert rank == len(jobs_by_visitor[visitor_id])
    assert jobs_by_visitor == {
        1: [3, 1, 2],
        2: [4, 3, 1],
        3: [3, 1, 2],
        5: [4, 5],
        6: [1, 2, 4],
    }


def test_recommendations_outperform_popularity_baseline_on_later_opens(
    spark, data_root
):
    connection = connect(data_root / "sf0.1")
    connection.register(
        "made", recommend_jobs(spark, str(data_root / "sf0.1")).toArrow()
    )
    [
        (
            recommendation_count,
            visitor_count,
            already_opened_count,
            model_hits,
            baseline_hits,
        )
    ] = connection.sql(
        f"""
        WITH views AS (SELECT *, viewed_at < '{TRAINING_CUTOFF}' AS past FROM result_views),
        visitors AS (SELECT DISTINCT visitor_id FROM views WHERE past AND visitor_id IS NOT NULL),
        opens AS (
          SELECT DISTINCT visitor_id, job_id AS id, past
          FROM view_hits JOIN views USING (view_id) JOIN visitors USING (visitor_id) WHERE opened
        ), unopened AS (
          FROM visitors CROSS JOIN (
            SELECT id, count(*) AS n FROM opens JOIN jobs USING (id)
            WHERE past AND NOT is_synthetic GROUP BY id ORDER BY n DESC, id LIMIT 200
          ) ANTI JOIN (FROM opens WHERE past) USING (visitor_id, id)
        ), popular AS (
          FROM unopened
          QUALIFY row_number() OVER (PARTITION BY visitor_id ORDER BY n DESC, id) <= 10
        )
        SELECT (SELECT count(DISTINCT (visitor_id, id)) FROM made), (SELECT count(*) FROM visitors),
               (SELECT count(*) FROM made NATURAL JOIN opens WHERE past),
               (SELECT count(*) FROM made NATURAL JOIN opens WHERE NOT past),
               (SELECT count(*) FROM popular NATURAL JOIN opens WHERE NOT past)
    """
    ).fetchall()
    assert (recommendation_count, already_opened_count) == (10 * visitor_count, 0)
    assert model_hits >= 3 * baseline_hits >= 150


def test_partition_count_scales_with_rows_without_changing_recommendations(
    spark, monkeypatch
):
    views = [view(n, n % 9, 0, f"nurse w{n % 4}") for n in range(40)]
    hits = [view_hit_row(n, n % 40, 1 + n % 3, n % 23, n % 5 == 0) for n in range(200)]
    history_dfs = table(spark, "result_views", views), table(spark, "view_hits", hits)
    jobs_df = table(spark, "jobs", map(job, range(23)))
    few_partitions_df = build_recommendations(*history_dfs, jobs_df)
    monkeypatch.setattr("jobsift.learning.recommending.TASK_ROWS", 100)
    many_partitions_df = build_recommendations(*history_dfs, jobs_df)
    plan = many_partitions_df._jdf.queryExecution().executedPlan().toString()
    [num_partitions] = re.findall(
        r"hashpartitioning\(visitor_id#\w+, part#\w+, (\d+)\)", plan
    )
    assert int(num_partitions) > 20 and rows_of(many_partitions_df) == rows_of(
        few_partitions_df
    )
