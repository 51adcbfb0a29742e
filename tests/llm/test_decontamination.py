"""Tests for benchmark decontamination, using brute-force search and SQL as references."""

import re
from collections import defaultdict
from hashlib import sha256
from itertools import product

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from jobsift.llm.decontamination import (
    CONTAMINATION_REPORT_SQL,
    ContaminationRule,
    WuManber,
    compute_benchmark_overlap,
    contamination_report,
    drop_contaminated,
)
from tests.comparison import assert_same_result, run_sql
from tests.llm.builders import (
    documents,
    sort_nulls_first,
    collect_retained_rows,
    random_text,
    table,
)

QUESTION_WORDS = random_text(1, 20).split()
BENCHMARK_ITEMS = [
    (10, " ".join(QUESTION_WORDS)),
    (9, " ".join(QUESTION_WORDS[:13])),
    (3, "Short item"),
    (3, "Short item"),
    (None, "nameless"),
    (4, None),
    (5, "?!"),
]


def make_benchmark_df(spark, rows=BENCHMARK_ITEMS):
    return table(spark, "item_id long, text string", rows)


@given(st.integers(1, 8), st.integers(0, 700), st.integers(0, 1_000))
@settings(deadline=None, max_examples=60)
def test_wu_manber_finds_all_occurrences(pattern_length, sequence_length, seed):
    rng = np.random.default_rng(seed)
    patterns = np.unique(rng.integers(3, size=(12, pattern_length)), axis=0)
    sequence = rng.integers(-1, 3, size=sequence_length)
    index_by_pattern = {tuple(pattern): index for index, pattern in enumerate(patterns)}
    windows = [
        (n, tuple(sequence[n : n + pattern_length])) for n in range(sequence_length)
    ]
    expected = [
        (n, index_by_pattern[window])
        for n, window in windows
        if window in index_by_pattern
    ]
    assert sorted(zip(*WuManber(patterns).find(sequence))) == expected


def test_wu_manber_skips_most_positions():
    rng = np.random.default_rng(0)
    matcher = WuManber(rng.integers(5_000, size=(2_000, 13)))
    assert matcher.shifts.mean() > 9
    assert len(matcher.stops(rng.integers(5_000, size=100_000))) < 500


def test_report_matches_sql_reference(spark, corpus_dir):
    connection = duckdb.connect()
    for name in ("documents", "benchmark"):
        connection.execute(f"CREATE VIEW {name} AS FROM '{corpus_dir}/{name}.parquet'")
    expected = run_sql(connection, CONTAMINATION_REPORT_SQL)
    assert any(expected["n_hit"].to_pylist())
    assert_same_result(contamination_report(spark, corpus_dir), expected)


def test_report_matches_brute_force_search(spark, corpus_dir, corpus_texts):
    def tokenize(text: str) -> tuple[bytes, ...]:
        return tuple(re.findall(rb"[0-9a-z\x80-\xff]+", text.encode().lower()))

    item_ids_by_ngram, expected = defaultdict(set), []
    for item in pq.read_table(f"{corpus_dir}/benchmark.parquet").to_pylist():
        if words := tokenize(item["text"] or ""):
            for start in range(max(len(words) - 12, 1)):
                item_ids_by_ngram[words[start : start + 13]].add(str(item["item_id"]))
    ngram_lengths = set(map(len, item_ids_by_ngram))
    for doc_id, text in corpus_texts.items():
        words = tokenize(text)
        hit_positions = set()
        item_ids = set()
        for start, length in product(range(len(words)), ngram_lengths):
            if (ngram := words[start : start + length]) in item_ids_by_ngram:
                hit_positions.update(range(start, start + len(ngram)))
                item_ids |= item_ids_by_ngram[ngram]
        digest = sha256(",".join(sorted(item_ids)).encode()).hexdigest()
        is_contaminated = 20 * len(hit_positions) >= max(len(words), 1)
        expected.append(
            (
                doc_id,
                len(words),
                len(hit_positions),
                len(item_ids),
                digest,
                is_contaminated,
            )
        )
    assert (
        sort_nulls_first(contamination_report(spark, corpus_dir).collect()) == expected
    )


@pytest.mark.parametrize("table_bytes", [1 << 20, 150])
def test_overlap_matches_hand_computed_hits_in_one_or_multiple_passes(
    spark, table_bytes
):
    rows = [
        (1, "x " + ",\n".join(QUESTION_WORDS[:14]).replace("a", "A") + " y short_ITEM"),
        (2, " ".join(QUESTION_WORDS[:12])),
        (3, " ".join(QUESTION_WORDS[12:]) + " short"),
        (4, "item, nameless"),
        (5, None),
        (5, None),
        (None, "short item short item"),
    ]
    rule = ContaminationRule(table_bytes=table_bytes)
    overlap_df = compute_benchmark_overlap(
        documents(spark, rows), make_benchmark_df(spark), rule
    )
    assert sort_nulls_first(overlap_df.collect()) == [
        (None, 4, 4, [(0, 4)], ["3"], True),
        (1, 18, 16, [(1, 15), (16, 18)], ["10", "3", "9"], True),
        (2, 12, 0, [], [], False),
        (3, 9, 0, [], [], False),
        (4, 2, 1, [(1, 2)], [], True),
        (5, 0, 0, [], [], False),
        (5, 0, 0, [], [], False),
    ]


def test_five_percent_contamination_threshold_is_inclusive(spark):
    rows = [
        (1, random_text(2, 38) + " short item"),
        (2, random_text(2, 39) + " short item"),
        (3, None),
    ]
    assert (
        collect_retained_rows(
            drop_contaminated(documents(spark, rows), make_benchmark_df(spark))
        )
        == rows[1:]
    )


def test_handles_empty_inputs(spark):
    rows = [(1, "short item")]
    assert (
        collect_retained_rows(
            drop_contaminated(documents(spark, rows), make_benchmark_df(spark, []))
        )
        == rows
    )
    assert (
        compute_benchmark_overlap(
            documents(spark, []), make_benchmark_df(spark)
        ).collect()
        == []
    )
