"""Tests for the attention-based quality classifier."""

import math
import re
import shutil
import string
import zlib
from collections import Counter
from itertools import pairwise

import numpy as np
import pandas as pd
import pytest
from xxhash import xxh3_64_intdigest

from jobsift.llm.quality_classifier import (
    Bags,
    GatedAttention,
    drop_low_quality,
    fit_quality_model,
    initialize_weights,
    quality_scores,
    score_quality,
)
from tests.llm.builders import (
    EDGE_CASE_TEXTS,
    documents,
    sort_nulls_first,
    collect_retained_rows,
    labels,
    random_text,
)

PROSE_PUNCTUATION = ".,;:'\"()-"
CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    PROSE_PUNCTUATION,
    {*string.punctuation} - {*PROSE_PUNCTUATION},
)


def make_corrupted_text(seed: int, n_passages: int, corrupted_idx: int) -> str:
    """Generate synthetic text with one deliberately corrupted passage."""
    words = random_text(seed, 48 * n_passages).split()
    words[48 * corrupted_idx : 48 * (corrupted_idx + 1)] = [
        f"{word}$$$" for word in words[:48]
    ]
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, random_text(n, 48 * 6) if n % 2 else make_corrupted_text(n, 6, n % 5))
        for n in range(120)
    ]
    labels_df = labels(spark, [(n, n % 2) for n in range(120)])
    return fit_quality_model(documents(spark, rows), labels_df)


def reference_passage_features(text: bytes) -> list[list[float]]:
    """Compute each passage's features with non-vectorized loops over words and bytes."""
    matches = list(re.finditer(rb"\S+", text))
    words = [match[0] for match in matches]
    n_passages = max(math.ceil(len(matches) / 48), 1)
    bigrams = list(pairwise([None, *words]))
    flags = [
        (
            prev_word == word,
            word in words[:n],
            (prev_word, word) in bigrams[:n],
            size <= 3,
            size >= 16,
        )
        for n, ((prev_word, word), size) in enumerate(zip(bigrams, map(len, words)))
    ]
    word_offsets = [n * len(words) // n_passages for n in range(n_passages + 1)]
    features = []
    byte_offsets = [
        0,
        *(matches[start_word].start() for start_word in word_offsets[1:-1]),
        len(text),
    ]
    for (start_word, end_word), (start, end) in zip(
        pairwise(word_offsets), pairwise(byte_offsets)
    ):
        byte_counts = Counter(
            byte if byte < 128 else 112 + byte // 8 for byte in text[start:end]
        )
        byte_freqs = [byte_counts[n] / max(end - start, 1) for n in range(144)]
        bucket_counts = Counter(
            xxh3_64_intdigest(word) % 128 for word in words[start_word:end_word]
        )
        size = max(end_word - start_word, 1)
        features.append(
            [freq**0.5 for freq in byte_freqs]
            + [
                2 * sum(byte_freqs[ord(char)] for char in char_class) ** 0.5
                for char_class in CHARACTER_CLASSES
            ]
            + [(bucket_counts[n] / size) ** 0.5 for n in range(128)]
            + [
                sum(word_flags[n] for word_flags in flags[start_word:end_word]) / size
                for n in range(5)
            ]
            + [(end_word - start_word) / 48]
        )
    return features


def test_scores_match_reference_forward_pass(spark, model):
    texts = [*EDGE_CASE_TEXTS[:-1], make_corrupted_text(7, 5, 2), random_text(8, 130)]
    weights, expected = model.weights, []
    for text in texts:
        pooled, total_weight = 0, 0
        for features in (
            reference_passage_features((text or "").encode()) - model.centre
        ):
            encoded = np.tanh(features @ weights["encoder"] + weights["encoder_bias"])
            gated = np.tanh(encoded @ weights["content"]) / (
                1 + np.exp(-encoded @ weights["gate"])
            )
            attention_weight = math.exp(gated @ weights["attention"])
            pooled = pooled + attention_weight * encoded
            total_weight = total_weight + attention_weight
        [log_odds] = pooled / total_weight @ weights["output"] + weights["output_bias"]
        expected.append(1 / (1 + math.exp(-log_odds)))
    scored_rows = sort_nulls_first(
        score_quality(documents(spark, enumerate(texts)), model).collect()
    )
    assert [score for _, score, _ in scored_rows] == pytest.approx(expected, abs=1e-5)


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    bags = Bags(rng.normal(size=(7, 5)), np.array([0, 1, 4, 7]))
    targets = np.array([1, 0, 1])
    shapes = {
        name: initial.shape for name, initial in initialize_weights(5, rng).items()
    }
    weights = {name: rng.normal(0, 0.4, shape) for name, shape in shapes.items()}

    def compute_loss(overrides: dict) -> float:
        scores = GatedAttention(weights | overrides, 0, bags).scores
        return -np.mean(np.log(np.where(targets, scores, 1 - scores)))

    for name, grad in GatedAttention(weights, 0, bags).gradient(targets).items():
        step = 1e-6 * rng.normal(size=grad.shape)
        loss_delta = compute_loss({name: weights[name] + step}) - compute_loss(
            {name: weights[name] - step}
        )
        assert loss_delta / 2 == pytest.approx((grad * step).sum(), rel=1e-4), name


def test_attention_locates_single_corrupted_passage_in_long_text(spark, model):
    rows = [(1, make_corrupted_text(1_000, 40, 39)), (2, random_text(1_001, 48 * 40))]
    corrupted_row, clean_row = sorted(
        score_quality(documents(spark, rows), model).collect()
    )
    assert corrupted_row.score < 0.3 < 0.9 < clean_row.score
    assert len(corrupted_row.attention) == 40 and corrupted_row.attention[39] > 0.5
    assert (
        collect_retained_rows(drop_low_quality(documents(spark, rows), model, 0.3))
        == rows[1:]
    )


def test_scores_all_edge_case_rows(spark, model):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "one"), (3, "one")]
    scores = sort_nulls_first(score_quality(documents(spark, rows), model).collect())
    assert len(scores) == len(rows) and all(0 <= score <= 1 for _, score, _ in scores)
    assert len({score for doc_id, score, _ in scores if doc_id in (None, 3)}) == 1
    assert score_quality(documents(spark, []), model).collect() == []


def test_score_defaults_to_one_half_without_usable_labels(spark):
    docs = documents(spark, [(1, "some text"), (2, None)])
    model = fit_quality_model(docs, labels(spark, [(1, None), (None, 1), (7, 0)]))
    assert [row.score for row in score_quality(docs, model).collect()] == [0.5, 0.5]


def test_predicts_holdout_accurately_without_label_leakage(spark, sample_dir, tmp_path):
    labels_pdf = pd.read_parquet(f"{sample_dir}/labels.parquet")
    scores_pdf = (
        quality_scores(spark, sample_dir).toPandas().set_index("doc_id").sort_index()
    )
    assert list(scores_pdf.held_out) == [
        zlib.crc32(b"%d" % n) % 5 == 0 for n in scores_pdf.index
    ]
    eval_pdf = labels_pdf.join(scores_pdf, "doc_id")
    assert (eval_pdf.predicted == eval_pdf.quality)[eval_pdf.held_out].mean() >= 0.97

    shutil.copyfile(f"{sample_dir}/documents.parquet", tmp_path / "documents.parquet")
    labels_pdf.assign(
        quality=labels_pdf.quality ^ eval_pdf.held_out.astype("int32")
    ).to_parquet(tmp_path / "labels.parquet")
    rescored_pdf = (
        quality_scores(spark, str(tmp_path)).toPandas().set_index("doc_id").sort_index()
    )
    assert rescored_pdf.equals(scores_pdf)
