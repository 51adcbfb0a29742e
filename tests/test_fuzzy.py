"""Tests for edit distance and the fuzzy term join."""

import random
from itertools import product

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from jobsift.functions.spelling import max_allowed_typos, typo_distance
from jobsift.operators.fuzzy import find_fuzzy_matches
from jobsift.settings import DEFAULT_SETTINGS, SearchSettings
from tests import brute_force
from tests.builders import evaluate_expression, rows_of


def test_max_typos_grows_with_length_except_for_protected_words(spark):
    words = ["jva", "java", "analyst", "engineer", "csharp", "objectivec"]
    max_typos = evaluate_expression(
        spark, max_allowed_typos(col("text"), DEFAULT_SETTINGS), words
    )
    assert max_typos == [0, 1, 1, 2, 0, 0]
    strict_settings = SearchSettings(tolerate_typos=False)
    assert (
        evaluate_expression(
            spark, max_allowed_typos(col("text"), strict_settings), words
        )
        == [0] * 6
    )


@pytest.mark.parametrize("half_typed", [False, True])
def test_typo_distance_matches_brute_force_for_all_short_pairs(spark, half_typed):
    texts = [
        "".join(letters)
        for length in range(1, 5)
        for letters in product("ab𝒜", repeat=length)
    ]
    words, terms = zip(*product(texts, texts))
    pairs_df = spark.createDataFrame(pa.table({"word": words, "term": terms}))
    distance = typo_distance(col("word"), col("term"), lit(2), lit(half_typed))
    for word, term, actual in pairs_df.select("*", distance).collect():
        expected = brute_force.damerau_levenshtein_distance(word, term, half_typed)
        assert actual == (expected if expected <= 2 else None), (word, term)


def misspell(word: str, rng: random.Random) -> str:
    for _ in range(rng.randrange(4)):
        pos = rng.randrange(len(word))
        segment = word[pos : pos + 2]
        edits = [segment[1:], segment[::-1], "e" + segment, "e" + segment[1:]]
        word = word[:pos] + rng.choice(edits) + word[pos + 2 :] or "e"
    return word


@pytest.mark.parametrize("is_large", [False, True])
def test_find_fuzzy_matches_returns_exactly_the_pairs_within_max_typos(
    spark, request, is_large
):
    if is_large:
        request.getfixturevalue("as_if_large")
    rng = random.Random(3)
    stems = ["".join(rng.choices("abcd", k=length)) for length in (*range(1, 17), 33)]
    terms = {misspell(stem, rng) + rng.choice(["", "", "ab"]) for stem in stems * 8}
    query_words = {misspell(stem, rng) for stem in stems * 3}
    word_rows = [
        (word, brute_force.budget(word), is_prefix)
        for word in query_words
        for is_prefix in (False, True)
    ]
    matches_df = find_fuzzy_matches(
        spark.createDataFrame(
            word_rows + word_rows[:5], "token string, budget int, half_typed boolean"
        ),
        spark.createDataFrame([(term,) for term in terms], "term string"),
    )
    expected = [
        (word, is_prefix, term, distance)
        for (word, max_typos, is_prefix), term in product(word_rows, terms)
        if (distance := brute_force.damerau_levenshtein_distance(word, term, is_prefix))
        <= max_typos
    ]
    assert {distance for *_, distance in expected} == {0, 1, 2}
    assert rows_of(matches_df, "token", "half_typed", "term", "distance") == sorted(
        expected
    )


def test_very_long_words_are_compared_without_truncation(spark):
    stem = "ab" * 1500
    words_df = spark.createDataFrame(
        [(stem + "xyz", 2, False)], "token string, budget int, half_typed boolean"
    )
    terms_df = spark.createDataFrame([(stem + "yxz",), (stem + "uvw",)], "term string")
    assert rows_of(find_fuzzy_matches(words_df, terms_df), "term", "distance") == [
        (stem + "yxz", 1)
    ]
