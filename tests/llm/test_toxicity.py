"""Tests for the string kernel and the toxicity classifier built on it. All text is synthetic."""

import math
import re
import shutil
import string
import zlib
from collections import Counter
from functools import cache, reduce
from itertools import combinations, pairwise, product

import numpy as np
import pandas as pd
import pytest

from jobsift.llm.batches import Texts
from jobsift.llm.toxicity import (
    GAP_DECAY,
    NystroemFeatureMap,
    MiningConfig,
    ToxicityModel,
    WordTokenizer,
    fit_toxicity_model,
    kernel_norms,
    project,
    score_toxicity,
    toxicity_scores,
    train_model,
)
from tests.llm.builders import (
    EDGE_CASE_TEXTS,
    documents,
    sort_nulls_first,
    labels,
    random_text,
)

INSULTS = ["nitwit", "blockhead", "numbskull", "dimwit"]
WORDS = ["banana", "bandana", "a", "nab", "cabana", "aaaaaaaaaaaaaaaa", "xyz"]
ALPHABET = f" ^{string.ascii_lowercase}{string.digits}"


@pytest.fixture(scope="module")
def read():
    tokenizer = WordTokenizer()
    return lambda *texts: tokenizer(Texts.of(list(texts)))[0]


@pytest.fixture(scope="module")
def model(spark):
    insults = [INSULTS[n // 5 % 4] * (n % 5 == 0) for n in range(400)]
    rows = [
        (n, f"{random_text(n, 6)} {insult} {random_text(~n, 3)}.")
        for n, insult in enumerate(insults)
    ]
    labels_df = labels(spark, [(n, int(n % 5 == 0)) for n in range(400)])
    return fit_toxicity_model(documents(spark, rows), labels_df, landmark_count=128)


@cache
def plain_vector(word: str) -> dict[str, float]:
    """Return the L2-normalized weights of a word's subsequences."""
    word, weights = f"^{word}^", Counter()
    for size in (2, 3):
        for indices in combinations(range(len(word)), size):
            gap_count = indices[-1] - indices[0] + 1 - size
            weights["".join(word[n] for n in indices)] += GAP_DECAY**gap_count
    norm = math.hypot(*weights.values())
    return {key: weight / norm for key, weight in weights.items()}


def reference_kernel(left: str, right: str) -> float:
    return sum(
        value * plain_vector(right).get(key, 0)
        for key, value in plain_vector(left).items()
    )


def reference_score(text: str, model: ToxicityModel) -> float:
    """Compute the expected toxicity score of a Latin-script text, word by word."""

    def compute_margins(words: list[str]) -> list[float]:
        starts = (
            (w, n)
            for w in words
            for n in [*range(0, len(w) - 16, 8), max(len(w) - 16, 0)]
        )
        vectors = map(plain_vector, {word[n : n + 16] for word, n in starts})
        return [
            sum(model.table[encode(key)] * v for key, v in vector.items()) - 1
            for vector in vectors
        ]

    @cache
    def encode(subsequence: str) -> int:
        return reduce(lambda acc, char: 80 * acc + ALPHABET.index(char), subsequence, 0)

    text = text.lower().replace("é", "e")
    tokens = list(re.finditer("[a-z0-9]+", text))
    merged_words = []
    for previous, token in pairwise([None, *tokens]):
        at_word_boundary = not previous or re.search(
            r"\s", text[previous.end() : token.start()]
        )
        if at_word_boundary and not (previous and len(previous[0] + token[0]) == 2):
            merged_words.append("")
        merged_words[-1] += token[0]
    *other_margins, max_margin = sorted(
        [-1, *compute_margins([*merged_words, *(token[0] for token in tokens)])]
    )
    toxic_fraction = sum(
        min(max(margin + 0.5, 0), 1) for margin in other_margins
    ) / max(len(other_margins), 50)
    pair_margins = compute_margins(
        [left[0] + right[0] for left, right in pairwise(tokens)]
    )
    log_odds = max(
        model.slopes @ [max_margin, min(50 * toxic_fraction, 1)] + model.intercept,
        12 * (max_margin - model.alarm),
        12
        * (
            max([margin for margin in pair_margins if margin > 0], default=-1)
            - model.pair_alarm
        ),
    )
    return 1 / (1 + math.exp(-log_odds))


def test_scores_match_reference_implementation(spark, model):
    edge_cases = [
        "",
        "n.i.t.w.i.t",
        "d i m w i t",
        "nit wit",
        "blok",
        "x" * 21 + "Numbskull!",
        "dimwt",
    ]
    texts = [
        *edge_cases,
        *(
            f"{random_text(n, 30)} {words}, {random_text(~n, 9)}"
            for n, words in enumerate(edge_cases)
        ),
    ]
    scored_df = score_toxicity(documents(spark, enumerate(texts)), model)
    scores = [score for _, score in sort_nulls_first(scored_df.collect())]
    assert scores == pytest.approx(
        [reference_score(text, model) for text in texts], abs=1e-3
    )


def test_rare_ideographs_are_not_encoded_as_latin_letters(read, model):
    ideographs = "".join(chr(0x20000 + ord(letter)) for letter in "nitwit")
    assert read(ideographs)[0, :6].min() >= len(ALPHABET)
    assert model.scores(Texts.of([ideographs, "\U000e0061\U0010ffff"])).max() < 0.3


def test_training_includes_every_confirmed_insult(monkeypatch):
    insults = ["".join(letters) for letters in product("qxj", repeat=7)]
    batch_sizes = []
    texts = Texts.of([*insults, *(random_text(seed, 5) for seed in range(3_000))])
    original_features = NystroemFeatureMap.features
    monkeypatch.setattr(
        NystroemFeatureMap,
        "features",
        lambda *args: batch_sizes.append(len(args[1])) or original_features(*args),
    )
    mining_config = MiningConfig(disguises=10, passes=1, harmless_pairs=300)
    train_model(
        texts,
        np.arange(len(texts)) < len(insults),
        16,
        mining_config,
        np.random.default_rng(0),
    )
    assert max(batch_sizes) == 3**7 + 10


def test_held_out_labels_do_not_leak_into_training(spark, corpus_dir, tmp_path):
    labels_pdf = pd.read_parquet(f"{corpus_dir}/labels.parquet")
    held_out = labels_pdf.doc_id.map(lambda n: zlib.crc32(b"%d" % n) % 4 == 2).astype(
        "int32"
    )
    labels_pdf.assign(toxic=labels_pdf.toxic ^ held_out).to_parquet(
        tmp_path / "labels.parquet"
    )
    shutil.copyfile(f"{corpus_dir}/documents.parquet", tmp_path / "documents.parquet")
    original, relabeled = (
        toxicity_scores(spark, data_dir).collect()
        for data_dir in (corpus_dir, tmp_path)
    )
    assert held_out.any() and sort_nulls_first(original) == sort_nulls_first(relabeled)


def test_kernel_counts_all_gap_weighted_subsequences(read):
    expected = [
        [reference_kernel(word, landmark) for landmark in WORDS[:4]] for word in WORDS
    ]
    actual = NystroemFeatureMap(read(*WORDS[:4])).kernel(read(*WORDS))
    assert actual == pytest.approx(np.array(expected), 1e-4)


def test_features_reproduce_kernel_and_folded_weights_preserve_predictions(read):
    feature_map = NystroemFeatureMap(read(*WORDS[:4]))
    words = read(*WORDS)
    features = feature_map.features(words)
    weights = np.array([1.0, -2.0, 0.5, 3.0])
    assert features @ features[:4].T == pytest.approx(
        feature_map.kernel(words), abs=1e-4
    )
    folded_scores = project(words, feature_map.fold(weights)) / kernel_norms(words)
    assert folded_scores == pytest.approx(features @ weights, abs=1e-4)


def test_detects_obfuscated_insults(spark, model):
    obfuscated = [
        "what a nitwit",
        "N.I.T.W.I.T",
        "such d i m w i t talk",
        "block-head",
        "bloxckhead",
        "nuumbskuull",
        "dim2wit",
        "dímwít",
        "nit​wit",
        random_text(5_000, 50_000) + " numbskull",
    ]
    clean = [random_text(seed, 300) for seed in range(2_000, 2_020)] + [
        "a quiet walk in the park"
    ]
    scores = dict(
        score_toxicity(documents(spark, enumerate(obfuscated + clean)), model).collect()
    )
    assert [text[-20:] for n, text in enumerate(obfuscated) if scores[n] < 0.3] == []
    assert max(scores[n] for n in range(len(obfuscated), len(scores))) < 0.3


def test_detects_insult_split_by_space(spark, model):
    split_insults = [
        f"{word[:n]} {word[n:]}" for word in INSULTS for n in range(1, len(word))
    ]
    rows = [
        (n, f"{random_text(n, 200)} {insult} {random_text(~n, 200)}")
        for n, insult in enumerate(split_insults)
    ]
    scores = dict(score_toxicity(documents(spark, rows), model).collect())
    assert [insult for n, insult in enumerate(split_insults) if scores[n] < 0.3] == []


def test_does_not_merge_tokens_across_documents(model):
    assert model.scores(Texts.of(["a nit", "wit and charm"])).max() < 0.3


def test_scores_all_edge_case_rows(spark, model):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, None), (0, None)]
    scored_df = score_toxicity(documents(spark, rows), model)
    scores = [score for _, score in sort_nulls_first(scored_df.collect())]
    assert len(scores) == len(rows) and all(0 <= score < 0.3 for score in scores)
    assert set(scores[:4]) == {min(scores)}
    assert score_toxicity(documents(spark, []), model).collect() == []


@pytest.mark.parametrize("known", [[], [(1, 0)], [(1, 1), (2, None)]])
def test_score_is_constant_when_a_class_is_missing(spark, known):
    docs_df = documents(spark, [(1, "some text"), (2, None)])
    model = fit_toxicity_model(docs_df, labels(spark, known))
    [score] = {row.score for row in score_toxicity(docs_df, model).collect()}
    assert (score >= 0.3) == ((1, 1) in known)


def test_held_out_recall_and_false_positive_rate(spark, data_root):
    data_dir = data_root / "sf0.1"
    scores_pdf = toxicity_scores(spark, str(data_dir)).toPandas().set_index("doc_id")
    assert list(scores_pdf.held_out) == [
        zlib.crc32(b"%d" % n) % 4 == 2 for n in scores_pdf.index
    ]
    held_out_pdf = (
        pd.read_parquet(data_dir / "labels.parquet")
        .join(scores_pdf, "doc_id")
        .query("held_out")
    )
    assert held_out_pdf.query("toxic == 1").predicted.mean() >= 0.9
    assert held_out_pdf.query("toxic == 0").predicted.mean() <= 0.01
