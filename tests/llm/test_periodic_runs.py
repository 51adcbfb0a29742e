"""Tests for detecting and collapsing periodic runs. All texts are synthetic."""

from hashlib import sha256
from itertools import groupby
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from jobsift.llm import periodic_runs
from jobsift.llm.periodic_runs import (
    EnhancedSuffixArray,
    collapse_runs,
    find_runs,
    build_run_report,
)
from tests.llm.builders import (
    EDGE_CASE_TEXTS,
    documents,
    sort_nulls_first,
    collect_retained_rows,
    random_text,
)

SYMBOL_SEQUENCES = st.integers(1, 3).flatmap(
    lambda max_symbol: st.lists(st.integers(0, max_symbol), max_size=70)
)


def reference_runs(words: list, min_words: int = 0) -> list[tuple[int, int, int]]:
    """Return (start, length, period) for each run by brute force over all periods and positions."""
    word_ids = np.unique(np.array(words, object), return_inverse=True)[1]
    min_periods = {}
    for period in range(1, len(words) // 2 + 1):
        match_mask = word_ids[period:] == word_ids[:-period]
        start = 0
        for is_match, group in groupby(
            match_mask.tolist() if match_mask.sum() >= period else []
        ):
            count = len(list(group))
            if is_match and count + period >= max(min_words, 2 * period):
                min_periods.setdefault((start, count + period), period)
            start += count
    return sorted(
        ((*span, period) for span, period in min_periods.items()),
        key=lambda run: run[::2],
    )


def reference_report(text: str | None) -> tuple:
    words = (text or "").encode().split()
    runs = reference_runs(words, 12)
    dropped = {
        pos
        for start, length, period in runs
        for pos in range(start + period, start + length)
    }
    longest = max(runs, key=lambda run: run[1], default=None)
    return (
        len(runs),
        *((*longest, 1000 * longest[1] // longest[2]) if runs else [None] * 4),
        sha256("".join("%d,%d,%d\n" % run for run in runs).encode()).hexdigest(),
        sha256(
            b" ".join(w for pos, w in enumerate(words) if pos not in dropped)
        ).hexdigest(),
        len(words),
        len(dropped),
    )


def compute_sorted_runs(symbols: list[int]) -> list[tuple[int, int, int]]:
    starts, ends, periods = (
        EnhancedSuffixArray(np.array(symbols, np.int64)).runs().tolist()
    )
    runs = [
        (start, end - start, period)
        for start, end, period in zip(starts, ends, periods)
    ]
    return sorted(runs, key=lambda run: run[::2])


def fibonacci_word(length: int) -> list[int]:
    """Return a Fibonacci word prefix, which has a near-maximal number of squares for its length."""
    previous, current = [0], [0, 1]
    while len(current) < length:
        previous, current = current, current + previous
    return current[:length]


@given(SYMBOL_SEQUENCES)
@settings(deadline=None)
def test_suffix_and_lcp_arrays_match_brute_force(symbols):
    suffix_array = EnhancedSuffixArray(np.array(symbols, np.int64))
    expected_suffixes = sorted(range(len(symbols) + 1), key=lambda pos: symbols[pos:])
    expected_lcp = [
        [*(a == b for a, b in zip(symbols[left:], symbols[right:])), False].index(False)
        for left, right in zip(expected_suffixes, expected_suffixes[1:])
    ]
    assert (
        suffix_array.suffixes.tolist() == expected_suffixes
        and suffix_array.lcp.tolist() == [0, *expected_lcp, 0]
    )


@given(SYMBOL_SEQUENCES)
@settings(deadline=None, max_examples=300)
def test_finds_each_branching_square_and_run_exactly_once(symbols):
    expected_squares = [
        (end, period)
        for end in range(len(symbols) + 1)
        for period in range(1, end // 2 + 1)
        if symbols[end - 2 * period : end - period] == symbols[end - period : end]
        and symbols[end : end + 1] != [symbols[end - period]]
    ]
    actual_squares = EnhancedSuffixArray(
        np.array(symbols, np.int64)
    ).branching_squares()
    assert sorted(zip(*actual_squares.tolist())) == expected_squares
    assert compute_sorted_runs(symbols) == reference_runs(symbols)


def test_results_are_independent_of_block_size(monkeypatch):
    monkeypatch.setattr(periodic_runs, "_BLOCK", 7)
    assert compute_sorted_runs(fibonacci_word(900)) == reference_runs(
        fibonacci_word(900)
    )


@pytest.mark.parametrize("period", [1, 7, 150_000])
def test_long_run_is_not_split(period):
    assert compute_sorted_runs([n % period for n in range(300_000)]) == [
        (0, 300_000, period)
    ]


def test_report_matches_brute_force_reference(spark):
    rng, texts = Random(3), list(EDGE_CASE_TEXTS)
    for seed in range(120):
        periodic_text = f"{random_text(seed, rng.randint(1, 9))}\t\n" * rng.randint(
            1, 14
        )
        noise = " ".join(rng.choices(["ab", "Ab", "é"], k=rng.randint(0, 90)))
        texts.append(
            f" {random_text(-seed, rng.randint(0, 5))} {periodic_text}{noise} "
            * rng.randint(1, 3)
        )
    texts.append(" ".join(map(str, fibonacci_word(400))))
    report_df = build_run_report(documents(spark, enumerate(texts)))
    assert sort_nulls_first(report_df.collect()) == [
        (n, *reference_report(t)) for n, t in enumerate(texts)
    ]
    assert {dtype for _, dtype in report_df.dtypes} == {"bigint", "string"}


def test_run_requires_twelve_words_and_two_periods_within_one_document(spark):
    phrase = "a b c d e f g "
    rows = enumerate(
        [
            "x " * 11,
            "x " * 11,
            "x " * 12,
            phrase + phrase[:-2],
            f"go {phrase * 2}a stop",
        ]
    )
    runs_df = find_runs(documents(spark, rows).coalesce(1)).select("doc_id", "runs")
    assert dict(runs_df.collect()) == {
        0: [],
        1: [],
        2: [(0, 12, 1)],
        3: [],
        4: [(1, 15, 7)],
    }


def test_collapse_preserves_whitespace_other_columns_and_all_rows(spark):
    unchanged_rows = [
        (None, "no  id\n"),
        (1, None),
        (2, ""),
        (3, "twice"),
        (3, "twice"),
    ]
    periodic_text = "Intro:\n\n" + "and  so on " * 9 + "\nthe end "
    collapsed_df = collapse_runs(
        documents(spark, [*unchanged_rows, (4, periodic_text)])
    )
    assert collect_retained_rows(collapsed_df) == [
        *unchanged_rows,
        (4, "Intro:\n\nand  so on \nthe end "),
    ]


def test_handles_empty_input(spark):
    assert build_run_report(documents(spark, [])).collect() == []
    assert collect_retained_rows(collapse_runs(documents(spark, []))) == []
