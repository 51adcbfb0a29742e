"""Tests for computing title similarity and skill co-occurrence without enumerating all pairs."""

import random
from fractions import Fraction
from itertools import combinations

import pytest

from jobsift.queries.similar_titles import build_similarity_edges
from jobsift.queries.skill_network import SkillGraph, find_top_related_skills
from tests import brute_force
from tests.builders import rows_of, table, job_skill_rows


def collect_similarity_edges(
    spark, sets: list[frozenset], threshold: Fraction, tile_size: int
) -> list[tuple]:
    rows = [(node, sorted(map(str, elements))) for node, elements in enumerate(sets)]
    df = spark.createDataFrame(rows, "node long, elements array<string>")
    return [
        tuple(edge)
        for edge in build_similarity_edges(df, threshold, tile_size).collect()
    ]


@pytest.mark.parametrize("threshold", [Fraction(4, 5), Fraction(2, 3)])
def test_connected_components_match_brute_force(spark, threshold):
    rng = random.Random(8)
    base_sets = [
        frozenset(rng.sample(range(40), rng.randint(0, 15))) for _ in range(40)
    ]
    sets = [
        base_set ^ frozenset(rng.sample(range(40), rng.randint(0, 5)))
        for base_set in base_sets * 8
    ]
    pairs = combinations(range(len(sets)), 2)
    similar_pairs = [
        (a, b) for a, b in pairs if brute_force.jaccard(sets[a], sets[b]) >= threshold
    ]
    assert any(
        brute_force.jaccard(sets[a], sets[b]) == threshold for a, b in similar_pairs
    )
    assert brute_force.find_component_roots(
        collect_similarity_edges(spark, sets, threshold, 5)
    ) == brute_force.find_component_roots(similar_pairs)


def test_near_duplicates_produce_linear_edge_count(spark):
    near_duplicates = [frozenset([*range(30), 1000 + i]) for i in range(2000)]
    edges = collect_similarity_edges(spark, near_duplicates, Fraction(4, 5), 100)
    assert len(edges) < 10 * len(near_duplicates)
    assert set(edges) == {(node, 0) for node in range(1, 2000)}


def test_large_skill_list_avoids_pair_explosion(spark):
    unique_skills = [f"skill {i:04d}" for i in range(3000)]
    job_skills_df = table(
        spark,
        "job_skills",
        [*job_skill_rows(1, "Team", *unique_skills), *job_skill_rows(2, "TEAM")],
    )
    assert SkillGraph.of(job_skills_df).shared.count() == 4
    related_skills = rows_of(
        find_top_related_skills(job_skills_df, k=2),
        "skill",
        "rank",
        "related_skill",
        "similarity",
    )
    assert len(related_skills) == 2 * 3001
    assert related_skills[:2] == [
        ("skill 0000", 1, "skill 0001", 1),
        ("skill 0000", 2, "skill 0002", 1),
    ]
    assert related_skills[-1] == ("team", 2, "skill 0001", 0.5)


def test_slicing_skill_lists_preserves_cooccurrence_counts(spark):
    rng = random.Random(9)
    rows = [
        row
        for job_id in range(30)
        for row in job_skill_rows(job_id, *rng.sample("abcdefghijkl", 7))
    ]
    job_skills_df = table(spark, "job_skills", rows)
    assert rows_of(SkillGraph.of(job_skills_df, 3).shared) == rows_of(
        SkillGraph.of(job_skills_df).shared
    )
