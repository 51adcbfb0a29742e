"""Find all indexed terms within a word's typo budget, without a cross join.

If a word and a term are within edit distance k, deleting up to k characters from each yields the
same string (Bocek, Hunt and Stiller, "Fast Similarity Search in Large Dictionaries", 2007). These
deletion variants serve as join keys. They produce no false negatives, and each candidate pair is
then verified with the exact edit distance.

An index stores the ``typo_keys`` of its terms, so a search only generates and looks up keys for
the query words. ``find_fuzzy_matches`` generates keys for both sides, for single-use vocabularies.
"""

from collections.abc import Sequence
from math import comb

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    arrays_zip,
    col,
    explode,
    inline,
    lit,
    octet_length,
    overlay,
    sequence,
    substring,
    when,
    xxhash64,
)

from jobsift.functions.spelling import max_allowed_typos, typo_distance
from jobsift.operators.lookups import Keys
from jobsift.operators.ordering import first_per_key
from jobsift.operators.partitioning import broadcast_if_small, scanned_bytes, task_count
from jobsift.settings import SearchSettings
from jobsift.sources.scratch import materialize

# Prefix lengths for key generation; a word uses the longest one that fits. Skipping the larger odd
# lengths halves the keys per term, and the maximum length caps the keys per word at 496.
_PREFIX_SPANS = (*range(1, 8), *range(8, 33, 2))
_BYTES_PER_KEY = 96

# Stored vocabulary bytes per task. The generated keys are many times larger than the input.
_TASK_BYTES = 1024 * 1024

# Longest span with stored keys, indexed by typo budget. By default a term has at most 31 keys.
_STORED_SPANS = (3, 5, 7)


def find_fuzzy_matches(words: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Pair each word with every ``term`` within its typo budget, adding the edit ``distance``.

    ``words`` must have ``token``, ``budget`` and ``half_typed``. It is read twice, and duplicate
    rows are ignored. Other columns from both sides are passed through.
    """
    bounded_words = _with_length_bounds(words, lit(list(_PREFIX_SPANS)))
    # At most one row per span and budget.
    key_specs = bounded_words.groupBy("span", "budget").agg(
        F.min("shortest").alias("shortest"),
        F.max("longest").alias("longest"),
        F.sum(octet_length("token") + _BYTES_PER_KEY).alias("bytes"),
    )
    key_specs = sorted(key_specs.collect())
    key_bytes = sum(spec.bytes * comb(spec.span, spec.budget) for spec in key_specs)
    word_keys = broadcast_if_small(
        _explode_deletion_keys(bounded_words.distinct(), "token"), key_bytes
    )
    term_keys = _term_keys(vocabulary, [spec[:4] for spec in key_specs])
    candidates = term_keys.join(word_keys, "key").where(_is_length_in_bounds())
    return filter_by_edit_distance(
        candidates.select(*words.columns, *vocabulary.columns)
    )


def typo_keys(vocabulary: DataFrame, settings: SearchSettings) -> DataFrame:
    """Generate every lookup ``key`` for each ``term`` under the given settings."""
    key_specs = [
        (span, budget, span - budget, 2**31 - 1)
        for budget, spans in enumerate(_stored_spans(settings))
        for span in spans
    ]
    return _term_keys(vocabulary.select("term"), key_specs).select("key", "term")


def find_typo_candidates(
    words: DataFrame, stored_keys: DataFrame, settings: SearchSettings
) -> DataFrame:
    """Pair each word with every candidate ``term`` found in the stored typo keys.

    Each word's budget must match the settings. Words with a zero budget need at least three letters.
    """
    spans = array(
        *(
            lit(budget_spans).cast("array<int>")
            for budget_spans in _stored_spans(settings)
        )
    )
    word_keys = _explode_deletion_keys(
        _with_length_bounds(words, spans[col("budget")]), "token"
    )
    term_keys = Keys.of(word_keys, "key").find(stored_keys, "key")
    # The explode stops the optimizer from inlining the hash into every comparison of that lookup.
    word_keys = word_keys.withColumn("key", explode(array("key")))
    # A word has at most three keys per letter.
    key_bytes = 3 * _BYTES_PER_KEY * scanned_bytes(words)
    candidates = term_keys.join(broadcast_if_small(word_keys, key_bytes), "key")
    return candidates.where(_is_length_in_bounds()).select(*words.columns, "term")


def filter_by_edit_distance(candidates: DataFrame) -> DataFrame:
    """Return the distinct word-term pairs within the typo budget, with their edit ``distance``."""
    distance = typo_distance(
        col("token"), col("term"), col("budget"), col("half_typed")
    )
    # The explode keeps this expensive check after deduplication; a filter would be pushed below it.
    with_distance = candidates.distinct().withColumn(
        "distance", explode(array(distance))
    )
    return with_distance.dropna(subset="distance")


def spelling_suggestions(
    tokens: DataFrame, vocabulary: DataFrame, settings: SearchSettings
) -> DataFrame:
    """Suggest a correction for each distinct ``token`` that is not a prefix of any term.

    The suggestion is the closest term within the typo budget, with ties broken by highest document
    frequency. It is null if no term qualifies.
    """
    tokens = materialize(tokens, "typed")
    # Look up each token twice: as an exact prefix, and as a whole word with typo tolerance.
    words = tokens.select(
        "token", explode(lit([True, False])).alias("half_typed")
    ).withColumn(
        "budget",
        when(col("half_typed"), 0).otherwise(max_allowed_typos(col("token"), settings)),
    )
    matches = find_fuzzy_matches(
        words, vocabulary.select("term", "doc_freq")
    ).withColumns({"is_correction": ~col("half_typed"), "rarity": -col("doc_freq")})
    best_matches = first_per_key(
        matches, ["token"], ["is_correction", "distance", "rarity", "term"]
    )
    unknown_tokens = tokens.join(best_matches, "token", "left").where(
        ~col("is_correction").eqNullSafe(False)
    )
    return unknown_tokens.select(
        *tokens.columns, col("term").alias("suggestion"), "distance", "doc_freq"
    )


def _stored_spans(settings: SearchSettings) -> list[list[int]]:
    """Return each budget's stored spans: the maximum span and that of its shortest word."""
    if not settings.tolerate_typos:
        return [[_STORED_SPANS[0]]]
    min_lengths = _STORED_SPANS[0], settings.one_typo_length, settings.two_typos_length
    return [
        sorted({min(min_len, max_span), max_span})
        for min_len, max_span in zip(min_lengths, _STORED_SPANS)
    ]


def _with_length_bounds(words: DataFrame, spans: Column) -> DataFrame:
    """Add the longest of ``spans`` that fits each word, and the range of matching term lengths."""
    length = F.length("token")
    budget = col("budget")
    return words.select(
        "*",
        array_max(F.filter(spans, lambda span: span <= length)).alias("span"),
        (length - budget).alias("shortest"),
        when(col("half_typed"), 2**31 - 1).otherwise(length + budget).alias("longest"),
    )


def _term_keys(
    vocabulary: DataFrame, key_specs: Sequence[tuple[int, int, int, int]]
) -> DataFrame:
    """Generate each term's deletion keys for every key spec whose length bounds it satisfies."""
    names = ("span", "budget", "shortest", "longest")
    values = np.array(key_specs or [(0, 0, 0, 0)], np.int32)
    spec_array = arrays_zip(
        *(lit(column).alias(name) for column, name in zip(values.T, names))
    )
    terms = vocabulary.repartition(task_count(vocabulary, _TASK_BYTES))
    terms = terms.select("*", inline(spec_array).alias(*names)).where(
        _is_length_in_bounds()
    )
    return _explode_deletion_keys(terms, "term").select(*vocabulary.columns, "key")


def _is_length_in_bounds() -> Column:
    return F.length("term").between(col("shortest"), col("longest"))


def _explode_deletion_keys(df: DataFrame, text_col: str) -> DataFrame:
    """Emit one ``key`` per way of deleting ``budget`` of the text's first ``span`` characters."""
    span = col("span")
    budget = col("budget")
    remaining = col("remaining")
    # Deleting past the end is a no-op, so a shorter string's missing characters count as deletions.
    past_end, empty_str = array(span + 1), lit("")
    first_positions = when(budget > 0, sequence(lit(1), span - budget + 1)).otherwise(
        past_end
    )
    second_positions = when(budget > 1, sequence("first_drop", span - 1)).otherwise(
        past_end
    )
    return (
        df.withColumn("first_drop", explode(first_positions))
        .withColumn(
            "kept", overlay(substring(text_col, 1, span), empty_str, "first_drop", 1)
        )
        .withColumn("remaining", F.length("kept"))
        .withColumn("second_drop", explode(second_positions))
        .where(
            remaining - (col("second_drop") <= remaining).cast("int") == span - budget
        )
        .withColumn(
            "key", xxhash64(span, budget, overlay("kept", empty_str, "second_drop", 1))
        )
    )
