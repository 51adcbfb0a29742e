"""Tests for quality rule counts and cutoff calibration with a bounded false rejection rate."""

import math
import re
from collections import Counter
from itertools import pairwise, product
from random import Random

import pandas as pd
import pytest
from pyspark.sql.functions import avg, col, lit
from xxhash import xxh64_digest

from jobsift.llm.quality_rules import (
    RiskLimit,
    apply_cutoffs,
    binomial_upper_bound,
    calibrate_cutoffs,
    compute_quality_signals,
    rule_verdicts,
)
from tests.llm.builders import documents, sort_nulls_first, labels, random_text, table


def reference_counts(text: str) -> tuple:
    word_pattern = re.compile(r"[^\x20\x09-\x0D]+")
    words = word_pattern.findall(text)
    lines = [line for line in text.split("\n") if word_pattern.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeated_words = len(
        {
            n + k
            for n, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for k in range(3)
        }
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text))
    base_failed = len(words) < 50 or 100 * n_repeated_words > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated_words,
        base_failed,
    )


def test_counts_match_reference_implementation(spark, corpus_dir, corpus_texts):
    rows = rule_verdicts(spark, corpus_dir).collect()
    expected = [
        (doc_id, *reference_counts(text)) for doc_id, text in corpus_texts.items()
    ]
    assert sort_nulls_first(row[:7] for row in rows) == expected
    assert not any(row.kept and row.base_failed for row in rows)


def plain_signals(text: str) -> dict[str, float] | None:
    n_words, n_chars, n_symbols, n_duplicate_lines, n_repeated_words, base_failed = (
        reference_counts(text)
    )
    if base_failed:
        return None
    lines = [line for line in text.encode().split(b"\n") if line.split()]
    ratios = {
        "symbols": n_symbols / n_chars,
        "capitals": len(re.findall("[A-Z]", text)) / n_chars,
        "digits": len(re.findall("[0-9]", text)) / n_chars,
        "duplicate_lines": n_duplicate_lines / len(lines),
        "repeated_words": n_repeated_words / n_words,
        "short_words": n_words / n_chars,
        "long_words": 1 - n_words / n_chars,
    }
    return {rule: math.ceil(ratio * 500) / 500 for rule, ratio in ratios.items()}


def reference_cutoffs(
    labelled_signals: dict[tuple[str, int], dict], alpha: float
) -> dict[str, float]:
    """Calibrate the cutoffs for one stratum from signals keyed by (text, label)."""
    train = []
    holdout = []
    steps = []
    validated_cutoffs = {}
    for (text, label), signals in labelled_signals.items():
        if int.from_bytes(xxh64_digest(text, 42), signed=True) % 3 == 0:
            train.append((signals, label))
        elif label:
            holdout.append(signals)
    for penalty, rule in product((1e9, 100, 20, 4), holdout[0]):
        values = sorted({signals[rule] for signals, _ in train})
        candidates = [
            (
                sum(
                    -penalty if label else 1
                    for doc_signals, label in train
                    if doc_signals[rule] > cutoff
                ),
                cutoff,
            )
            for cutoff in ((low + high) / 2 for low, high in pairwise(values))
        ]
        gain, cutoff = max(candidates, default=(0, 0))
        steps += [(-penalty, -gain, rule, cutoff)] * (gain > 0)
    for *_, rule, cutoff in sorted(steps):
        cutoffs = validated_cutoffs | {
            rule: min(cutoff, validated_cutoffs.get(rule, 1))
        }
        false_rejections = sum(
            any(doc_signals[rule] > cutoffs[rule] for rule in cutoffs)
            for doc_signals in holdout
        )
        if binomial_upper_bound(false_rejections, len(holdout), alpha) > 0.05:
            break
        validated_cutoffs = cutoffs
    return validated_cutoffs


def test_per_language_cutoffs_match_reference_calibration(spark, data_root):
    data_dir, expected = data_root / "sf0.1", {}
    labels_by_id = (
        pd.read_parquet(data_dir / "labels.parquet")
        .set_index("doc_id")
        .quality.to_dict()
    )
    for _, docs in pd.read_parquet(data_dir / "documents.parquet").groupby("lang"):
        rows = list(zip(docs.doc_id, docs.text, map(plain_signals, docs.text)))
        labelled_signals = {
            (text, labels_by_id[doc_id]): signals
            for doc_id, text, signals in rows
            if signals and doc_id in labels_by_id
        }
        cutoffs = reference_cutoffs(labelled_signals, 0.05 / 4).items()
        for doc_id, _, signals in rows:
            expected[doc_id] = bool(signals) and all(
                signals[rule] <= cutoff for rule, cutoff in cutoffs
            )
    verdicts = rule_verdicts(spark, str(data_dir)).collect()
    assert {row.doc_id: row.kept for row in verdicts} == expected
    assert all(row.calibrated for row in verdicts)
    low_quality_kept = [
        row.kept
        for row in verdicts
        if labels_by_id.get(row.doc_id) == 0 and not row.base_failed
    ]
    assert sum(low_quality_kept) < 0.1 * len(low_quality_kept)


@pytest.mark.parametrize(("failures", "trials"), [(0, 1), (0, 59), (3, 40), (400, 900)])
def test_binomial_upper_bound_is_exact(failures, trials):
    rate = binomial_upper_bound(failures, trials, 0.05)
    counts = range(failures + 1)
    terms = (
        math.comb(trials, k) * rate**k * (1 - rate) ** (trials - k) for k in counts
    )
    assert sum(terms) == pytest.approx(0.05)
    assert binomial_upper_bound(trials, trials, 0.05) == 1


def test_per_stratum_cutoffs_keep_good_documents_and_reject_bad(spark, as_if_large):
    """Good code has more symbols than bad prose; in ``mixed`` the classes overlap widely."""
    rng, rows = Random(0), []
    symbol_ranges = {
        ("prose", 1): (0, 10),
        ("prose", 0): (40, 60),
        ("code", 1): (70, 100),
        ("code", 0): (200, 300),
        ("mixed", 1): (0, 100),
        ("mixed", 0): (85, 110),
        (None, 1): (0, 10),
        (None, 0): (40, 60),
    }
    for (lang, label), symbol_range in symbol_ranges.items():
        for _ in range(900 if lang else 30):
            text = random_text(len(rows), 60) + "#" * rng.randint(*symbol_range)
            rows.append((len(rows), text, lang, label))
    docs = table(spark, "doc_id long, text string, lang string, label int", rows)
    signals_df = compute_quality_signals(docs, col("lang"))
    calibration_df = docs.where(col("doc_id") % 2 == 0)
    cutoffs_df = calibrate_cutoffs(signals_df, calibration_df, RiskLimit(0.05, 0.9))

    cutoffs_by_stratum = {row.stratum.value: row for row in cutoffs_df.collect()}
    assert cutoffs_by_stratum.keys() == {"prose", "code", "mixed"}
    for row in cutoffs_by_stratum.values():
        bonferroni_bound = binomial_upper_bound(
            row.falsely_rejected, row.holdout_good, 0.1 / 4
        )
        assert (
            row.risk_bound == pytest.approx(bonferroni_bound) and row.risk_bound <= 0.05
        )

    eval_df = (
        apply_cutoffs(signals_df, cutoffs_df)
        .join(docs, "doc_id")
        .where(col("doc_id") % 2 == 1)
    )
    rate_rows = (
        eval_df.groupBy("lang", "label").agg(avg(col("kept").cast("int"))).collect()
    )
    retention_rates = {(lang, label): rate for lang, label, rate in rate_rows}
    assert all(
        rate >= 0.95 for (_, label), rate in retention_rates.items() if label == 1
    )
    assert retention_rates["prose", 0] == retention_rates["code", 0] == 0
    assert 0 < retention_rates["mixed", 0] < 0.9
    assert retention_rates[None, 0] == 1
    assert eval_df.where(~col("calibrated")).select("lang").distinct().collect() == [
        (None,)
    ]


def test_base_rule_boundaries_without_labels(spark):
    distinct_words = [f"w{n}" for n in range(50)]
    half_repeated = " ".join(["a"] * 25 + distinct_words[:25])
    rows = [
        (1, " ".join(distinct_words)),
        (2, " ".join(distinct_words[1:])),
        (3, half_repeated),
        (4, "a " + half_repeated),
    ]
    docs = documents(spark, [*rows, rows[0], (None, None)])
    signals_df = compute_quality_signals(docs, lit("all"))
    verdicts_df = apply_cutoffs(
        signals_df, calibrate_cutoffs(signals_df, labels(spark, [(1, None)]))
    )
    actual = sort_nulls_first(verdicts_df.select("doc_id", "kept").collect())
    assert actual == [
        (None, False),
        (1, True),
        (1, True),
        (2, False),
        (3, True),
        (4, False),
    ]


def test_handles_empty_input(spark):
    signals_df = compute_quality_signals(documents(spark, []), lit("all"))
    assert (
        apply_cutoffs(
            signals_df, calibrate_cutoffs(signals_df, labels(spark, []))
        ).collect()
        == []
    )
