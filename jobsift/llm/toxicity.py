"""A toxicity classifier: a support vector machine (SVM) over a subsequence string kernel.

The SVM assigns each word a margin. It is trained on words from labelled sentences or documents.
Positives are toxic words and copies of them with one character inserted; negatives are clean words
and short fragments of the toxic words.

A text is scored from its maximum word margin and its share of other suspicious words, calibrated on
out-of-fold texts. A word whose margin exceeds those in clean texts flags the text on its own, so an
obviously toxic word is never diluted by text length.

A space can split a toxic word, so each pair of adjacent words is also concatenated and scored.
Pairs from clean texts serve as negatives, and a pair whose margin exceeds theirs also flags the
text on its own.
"""

from __future__ import annotations

import string
import unicodedata
from argparse import ArgumentParser
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from jobsift.llm.batches import (
    Texts,
    lengths_to_bounds,
    distinct_pairs,
    limit_arrow_batches,
    map_texts,
    factorize,
    factorize_pairs,
    concat_ranges,
    find_true_runs,
    duplicate_mask,
    repartition_if_few_files,
)
from jobsift.llm.training import (
    Parameters,
    SampleLimits,
    adam,
    labelled_sample,
    sigmoid,
)

# Texts scoring at or above this threshold are classified as toxic.
MIN_SCORE = 0.3

# A word similar to no landmark lies on the negative margin; from halfway to zero it is suspicious.
_BIAS, _DOUBTFUL = -1.0, -0.5
# A toxic word's target margin is its log-odds of occurring in a toxic text, divided by this value.
_LOG_ODDS_PER_MARGIN = 2.5
# The override threshold: the quantile of clean texts' maximum margins that sets it, its lower
# bound, and the slope of the sigmoid around it.
_ALARM_QUANTILE = 0.999
_LEAST_ALARM = 0.5
_ALARM_SLOPE = 12.0
_COST, _FOLDS = 30.0, 3


@dataclass(frozen=True)
class MiningConfig:
    """Settings for data augmentation and hard negative mining, on top of the known toxic words.

    ``disguises`` is the number of toxic word copies with one character inserted. Each of the
    ``passes`` except the last adds the ``negatives_per_pass`` highest-scoring clean words in the
    sample, and as many of the roughly ``harmless_pairs`` word pairs sampled from its clean texts.
    """

    disguises: int = 2_000
    passes: int = 3
    negatives_per_pass: int = 1_000
    harmless_pairs: int = 100_000


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, prediction and whether its label was held out."""
    limit_arrow_batches(spark)
    docs = spark.read.schema("doc_id long, text string").parquet(
        f"{data_dir}/documents.parquet"
    )
    labels = (
        spark.read.parquet(f"{data_dir}/labels.parquet")
        .where(~is_held_out(col("doc_id")))
        .select("doc_id", col("toxic").alias("label"))
    )
    model = fit_toxicity_model(docs, labels)
    return score_toxicity(repartition_if_few_files(docs), model).select(
        "doc_id",
        is_held_out(col("doc_id")).alias("held_out"),
        "score",
        (col("score") >= MIN_SCORE).cast("int").alias("predicted"),
    )


def is_held_out(doc_id: Column) -> Column:
    """Return whether a document is in the 25% holdout set used for evaluation."""
    return crc32(doc_id.cast("string")) % 4 == 2


@dataclass(frozen=True)
class ToxicityModel:
    """A trained SVM, stored as one weight per subsequence, and its calibration parameters."""

    reader: WordTokenizer
    table: np.ndarray
    slopes: np.ndarray
    intercept: float
    alarm: float = _LEAST_ALARM
    pair_alarm: float = _LEAST_ALARM

    def scores(self, texts: Texts) -> np.ndarray:
        """Return the probability that each text is toxic, scoring each distinct word once."""
        words, text_ids = self.reader(texts)
        words, word_ids = distinct_words(words)
        margins = project(words, self.table) / kernel_norms(words) + _BIAS
        deduped_text_ids, deduped_word_ids = distinct_pairs(text_ids, word_ids)
        features = _margin_features(
            margins[deduped_word_ids], deduped_text_ids, len(texts)
        )
        text_logits = features @ self.slopes + self.intercept
        word_logits = _ALARM_SLOPE * (features[:, 0] - self.alarm)
        pair_logits = _ALARM_SLOPE * (
            _max_pair_margins(texts, self.reader, self.table) - self.pair_alarm
        )
        # Round because the last digits depend on how the matrix products were blocked.
        return sigmoid(np.max([text_logits, word_logits, pair_logits], axis=0)).round(4)

    def score(self, text: Column) -> Column:
        """Apply ``scores`` to a text column."""
        return map_texts(self.scores, "double", text)


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    limits: SampleLimits = SampleLimits(),
    landmark_count: int = 512,
    seed: int = 0,
    mining_config: MiningConfig = MiningConfig(),
) -> ToxicityModel:
    """Train on a ``labelled_sample``; ``labels`` has ``doc_id`` and ``label`` (1 for toxic).

    Texts of 30 words or more that are near-duplicates of earlier ones in the sample are dropped,
    since they would make rare words look predictive. Shorter texts are always kept, because short
    insults share phrases. Unless the sample has both classes, every text gets the same score: high
    if the sample is all toxic, otherwise low.
    """
    texts, is_toxic = labelled_sample(docs, labels, limits)
    return train_model(
        texts, is_toxic, landmark_count, mining_config, np.random.default_rng(seed)
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id`` and a ``score`` from 0 to 1, without a shuffle.

    Null and empty texts get the lowest score, and long texts are not truncated. Rows are scored
    independently, so null and duplicate ids have no effect. Empty input returns no rows.
    """
    return docs.select("doc_id", model.score(col("text")).alias("score"))


def train_model(
    texts: Texts,
    is_toxic: np.ndarray,
    landmark_count: int,
    mining_config: MiningConfig,
    rng: np.random.Generator,
) -> ToxicityModel:
    """Fit one SVM per cross-validation fold and calibrate on out-of-fold margins (Platt, 1999).

    Averaging the fold models reduces the variance from landmark selection. The final model gives
    equal weight to that average and to an SVM fitted on all texts, which covers the rarest toxic
    words.
    """
    tokenizer = WordTokenizer()
    sample = LabelledWords.of(texts, is_toxic, tokenizer)
    norms = kernel_norms(sample.vocabulary)
    folds = np.argsort(np.argsort(sample.is_toxic, kind="stable")) % _FOLDS
    arrow_texts, pair_margins = texts.to_arrow(), []
    clean_texts = [
        arrow_texts.take(sample.rows[(folds == n) & ~sample.is_toxic])
        for n in range(_FOLDS)
    ]
    pairs_per_fold = mining_config.harmless_pairs // _FOLDS
    pairs = [
        _sample_word_pairs(Texts.of(part), pairs_per_fold, tokenizer, rng)
        for part in clean_texts
    ]
    fold_tables = []
    features = np.zeros((len(folds), 2))
    for fold in range(_FOLDS):
        train = sample.where(folds != fold)
        validation = sample.where(folds == fold)
        train_pairs = np.vstack(pairs[:fold] + pairs[fold + 1 :])
        fold_tables.append(
            _fit_svm(train, train_pairs, norms, landmark_count, mining_config, rng)
        )
        margins = (project(sample.vocabulary, fold_tables[-1]) / norms + _BIAS)[
            validation.held
        ]
        features[folds == fold] = _margin_features(
            margins, validation.holders, len(validation.is_toxic)
        )
        pair_margins.append(
            _max_pair_margins(Texts.of(clean_texts[fold]), tokenizer, fold_tables[-1])
        )
    full_table = _fit_svm(
        sample, np.vstack(pairs), norms, landmark_count, mining_config, rng
    )
    weight_table = (np.mean(fold_tables, axis=0) + full_table) / 2
    if not weight_table.any():
        odds = (is_toxic.sum() + 0.01) / ((~is_toxic).sum() + 1)
        return ToxicityModel(tokenizer, weight_table, np.zeros(2), np.log(odds))
    word_threshold = max(
        np.quantile(features[~sample.is_toxic, 0], _ALARM_QUANTILE), _LEAST_ALARM
    )
    pair_threshold = max(
        np.quantile(np.concatenate(pair_margins), _ALARM_QUANTILE), word_threshold
    )
    slopes, intercept = _fit_platt_scaling(features, sample.is_toxic)
    return ToxicityModel(
        tokenizer, weight_table, slopes, intercept, word_threshold, pair_threshold
    )


def _sample_word_pairs(
    texts: Texts, count: int, tokenizer: WordTokenizer, rng: np.random.Generator
) -> np.ndarray:
    """Sample about ``count`` concatenated pairs of adjacent words, evenly across ``texts``."""
    samples = []
    for _, chunk in texts.chunks():
        pairs, _ = distinct_words(tokenizer(chunk, paired=True)[0])
        quota = count * len(chunk.data) // max(len(texts.data), 1)
        samples.append(pairs[rng.permutation(len(pairs))[:quota]])
    return np.vstack(samples)


def _max_pair_margins(
    texts: Texts, tokenizer: WordTokenizer, weight_table: np.ndarray
) -> np.ndarray:
    """Return each text's maximum margin over adjacent word pairs, or ``_BIAS`` if not positive."""
    max_margins = np.zeros(len(texts))
    for rows, chunk in texts.chunks():
        pairs, text_ids = tokenizer(chunk, paired=True)
        pairs, pair_ids = distinct_words(pairs)
        raw_scores = project(pairs, weight_table)
        margins = np.zeros(len(pairs))
        # n symbols have 2n + 1 contiguous subsequences: a cheap lower bound for the expensive norm.
        is_candidate = raw_scores > np.sqrt(2 * np.count_nonzero(pairs, axis=1) + 1)
        margins[is_candidate] = (
            raw_scores[is_candidate] / kernel_norms(pairs[is_candidate]) + _BIAS
        )
        np.maximum.at(max_margins, rows.start + text_ids, margins[pair_ids])
    return np.where(max_margins > 0, max_margins, _BIAS)


def _fit_svm(
    sample: LabelledWords,
    pairs: np.ndarray,
    norms: np.ndarray,
    landmark_count: int,
    mining_config: MiningConfig,
    rng: np.random.Generator,
) -> np.ndarray:
    """Fit an SVM and return its weight table, mining clean words and ``pairs`` as hard negatives."""
    vocabulary = sample.vocabulary
    attribution = sample.blame()
    num_mined = mining_config.negatives_per_pass
    toxic_ids = np.argsort(-attribution, kind="stable")[: np.count_nonzero(attribution)]
    if not len(toxic_ids):
        return NystroemFeatureMap(vocabulary[:0]).fold(np.zeros(0))
    toxic_counts = sample.text_counts(True)
    clean_counts = sample.text_counts(False)
    augment_ids = rng.choice(
        toxic_ids,
        mining_config.disguises,
        p=attribution[toxic_ids] / attribution[toxic_ids].sum(),
    )
    positives = np.vstack(
        [vocabulary[toxic_ids], _obfuscate_words(vocabulary[augment_ids], rng)]
    )
    log_odds = np.log1p(toxic_counts / (clean_counts + 0.5))[
        np.append(toxic_ids, augment_ids)
    ]
    positive_weights = np.append(
        toxic_counts[toxic_ids],
        np.full(len(augment_ids), attribution.sum() / len(augment_ids)),
    )

    clean_ids = np.flatnonzero((clean_counts > 0) & (attribution == 0))
    fragments = _sample_fragments(vocabulary[augment_ids], rng)
    negative_ids = rng.permutation(clean_ids)[:num_mined]
    hard_pair_ids = np.zeros(0, np.int64)
    pair_norms = kernel_norms(pairs)
    for passes_left in reversed(range(mining_config.passes)):
        landmark_ids = np.concatenate([toxic_ids[: landmark_count // 2], negative_ids])[
            :landmark_count
        ]
        feature_map = NystroemFeatureMap(vocabulary[landmark_ids])
        non_words = np.vstack([fragments, pairs[hard_pair_ids]])
        negatives = np.vstack([vocabulary[negative_ids], non_words])
        signed_features = [
            feature_map.features(positives),
            -feature_map.features(negatives),
        ]
        targets = np.append(
            log_odds / _LOG_ODDS_PER_MARGIN - _BIAS, np.zeros(len(negatives))
        )
        costs = _COST * np.hstack(
            [
                positive_weights,
                np.sqrt(clean_counts[negative_ids]),
                np.ones(len(non_words)),
            ]
        )
        weight_table = feature_map.fold(
            _solve_svm_weights(np.vstack(signed_features), targets, costs)
        )
        if passes_left:
            margins = project(vocabulary, weight_table) / norms
            hard_negative_ids = clean_ids[np.argsort(-margins[clean_ids])[:num_mined]]
            negative_ids = np.union1d(negative_ids, hard_negative_ids)
            negative_ids = negative_ids[
                np.argsort(-margins[negative_ids], kind="stable")
            ]
            pair_margins = project(pairs, weight_table) / pair_norms
            hard_pair_ids = np.union1d(
                hard_pair_ids, np.argsort(-pair_margins)[:num_mined]
            )
    return weight_table


def _obfuscate_words(words: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Insert one symbol, sampled from all the words, at a random position in each word."""
    positions = rng.integers(0, np.count_nonzero(words, axis=1) + 1)[:, None]
    columns = np.arange(WORD_WIDTH)
    shifted = np.take_along_axis(words, columns - (columns > positions), axis=1)
    return np.where(
        columns == positions, rng.choice(words[words > 0], positions.shape), shifted
    )


def _sample_fragments(words: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Sample distinct substrings of the words, each at most half as long as its source word."""
    lengths = np.count_nonzero(words, axis=1)[:, None]
    fragment_lengths = rng.integers(0, lengths // 2 + 1)
    columns = np.arange(WORD_WIDTH)
    positions = (columns + rng.integers(0, lengths - fragment_lengths + 1)) % WORD_WIDTH
    fragments = np.take_along_axis(words, positions, axis=1) * (
        columns < fragment_lengths
    )
    return np.unique(fragments[fragments.any(axis=1)], axis=0)


def _solve_svm_weights(
    signed_features: np.ndarray, targets: np.ndarray, costs: np.ndarray
) -> np.ndarray:
    """Minimize the L2-regularized squared hinge loss by Newton's method.

    The objective is ``|w|^2 + sum(costs * max(0, targets - signed_features @ w)^2)``.
    """

    def objective(weights: np.ndarray) -> float:
        return (
            weights @ weights
            + costs @ np.maximum(targets - signed_features @ weights, 0) ** 2
        )

    weights = np.zeros(signed_features.shape[1])
    while True:
        is_support = signed_features @ weights <= targets
        scaled = signed_features[is_support].T * costs[is_support]
        hessian = np.eye(len(weights)) + scaled @ signed_features[is_support]
        step = np.linalg.solve(hessian, scaled @ targets[is_support]) - weights
        best = min(
            (weights + step / 2**halvings for halvings in range(8)), key=objective
        )
        if objective(best) >= 0.999 * objective(weights):
            return best
        weights = best


def _fit_platt_scaling(
    features: np.ndarray, is_toxic: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit a logistic regression and return its non-negative slopes and its intercept."""
    targets = np.where(
        is_toxic, 1 - 1 / (is_toxic.sum() + 2), 1 / ((~is_toxic).sum() + 2)
    )

    def gradient(params: Parameters) -> Parameters:
        slopes = np.exp(params["log_slopes"])
        errors = sigmoid(features @ slopes + params["intercept"]) - targets
        return {"log_slopes": slopes * (errors @ features), "intercept": errors.sum()}

    initial_params = {
        "log_slopes": np.zeros(features.shape[1]),
        "intercept": np.zeros(()),
    }
    params = adam(initial_params, gradient, steps=500, rate=0.1)
    return np.exp(params["log_slopes"]), float(params["intercept"])


def _margin_features(
    margins: np.ndarray, text_ids: np.ndarray, num_texts: int
) -> np.ndarray:
    """Return each text's maximum margin over distinct words, and how suspicious the others are.

    The second feature saturates at 1 when at least one word in 50 is toxic.
    """

    def suspicion_score(values: np.ndarray) -> np.ndarray:
        return np.clip(values - _DOUBTFUL, 0, 1)

    max_margins = np.full(num_texts, _BIAS)
    np.maximum.at(max_margins, text_ids, margins.astype(np.float64))
    other_scores = np.bincount(
        text_ids, suspicion_score(margins), num_texts
    ) - suspicion_score(max_margins)
    suspicious_share = other_scores / np.maximum(
        np.bincount(text_ids, minlength=num_texts), 50
    )
    return np.column_stack([max_margins, np.minimum(50 * suspicious_share, 1)])


# The gap-weighted subsequence kernel on words, and its Nystroem approximation.
#
# Two words are similar if they share subsequences. Each character skipped within a subsequence
# multiplies its weight by ``GAP_DECAY`` (Lodhi et al., "Text Classification using String Kernels",
# 2002), so the kernel is robust to inserted letters. The Nystroem method (Williams and Seeger,
# 2001) turns the kernel values against a few landmark words into features for a linear model.
#
# Words are stored as the rows of a zero-padded matrix of symbols.

GAP_DECAY = 0.6
WORD_WIDTH = 16

# Symbol 0 is padding, 1 is a word boundary, then come a-z and 0-9. Other scripts share the rest.
_EDGE = 1
_LATIN = string.ascii_lowercase + string.digits
_SYMBOLS = 80
_PUNCTUATION, _SPACE = 254, 255
# Code points below this use a lookup table; higher ones are rare and encoded on demand.
_TABLE_SIZE = 0x20000
_CELLS_PER_STEP = 1 << 18


class WordTokenizer:
    """Splits texts into words, normalizing case, accents and Unicode letter styles."""

    def __init__(self):
        self._symbol_of = np.array(
            [_encode_character(chr(code)) for code in range(_TABLE_SIZE)], np.uint8
        )

    def __call__(
        self, texts: Texts, paired: bool = False
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return every word occurrence and the index of the text that contains it.

        Tokens separated only by punctuation (``du.mb``) and runs of single characters (``d u m b``)
        are also emitted as one word. Words longer than ``WORD_WIDTH`` become overlapping windows.
        With ``paired``, return each pair of adjacent tokens instead, concatenated (``du mb``).
        """
        strings = [text.decode(errors="replace") for text in texts.to_list()]
        bounds = lengths_to_bounds([len(text) for text in strings])
        codes = np.frombuffer("".join(strings).encode("utf-32-le"), "<u4")
        symbols = self._symbol_of.take(codes, mode="clip")
        if (is_rare := codes >= _TABLE_SIZE).any():
            rare_codes, inverse = np.unique(codes[is_rare], return_inverse=True)
            symbols[is_rare] = np.array(
                [_encode_character(chr(code)) for code in rare_codes]
            )[inverse]
        is_word_char = symbols < _SYMBOLS
        starts, ends = find_true_runs(is_word_char, bounds)
        token_bounds = lengths_to_bounds(ends - starts)
        lengths = ends - starts
        text_ids = np.repeat(
            np.arange(len(texts)), np.diff(np.searchsorted(starts, bounds))
        )

        same_text = text_ids[:-1] == text_ids[1:]
        if paired:
            first = np.flatnonzero(same_text)
            offsets = token_bounds[first]
            text_ids = text_ids[first]
            lengths = token_bounds[first + 2] - offsets
        else:
            has_space_after = np.logical_or.reduceat(symbols == _SPACE, starts)[:-1]
            merge_with_next = (
                ~has_space_after | (lengths[:-1] + lengths[1:] == 2)
            ) & same_text
            first, last = find_true_runs(
                merge_with_next, np.array([0, len(merge_with_next)])
            )
            offsets = np.concatenate([token_bounds[:-1], token_bounds[first]])
            lengths = np.concatenate(
                [lengths, token_bounds[last + 1] - token_bounds[first]]
            )
            text_ids = np.concatenate([text_ids, text_ids[first]])

        stride = WORD_WIDTH // 2
        extra_windows = np.maximum(-(-(lengths - WORD_WIDTH) // stride), 0)
        long_word_ids = np.repeat(np.arange(len(extra_windows)), extra_windows)
        shifts = np.minimum(
            concat_ranges(np.ones_like(extra_windows), extra_windows) * stride,
            lengths[long_word_ids] - WORD_WIDTH,
        )
        offsets = np.concatenate([offsets, offsets[long_word_ids] + shifts])
        lengths = np.minimum(
            np.concatenate([lengths, lengths[long_word_ids]]), WORD_WIDTH
        )

        letters = np.concatenate(
            [symbols[is_word_char], np.zeros(WORD_WIDTH, np.uint8)]
        )
        masks = np.tri(WORD_WIDTH + 1, WORD_WIDTH, -1, np.uint8).take(lengths, axis=0)
        words = sliding_window_view(letters, WORD_WIDTH)[offsets] * masks
        return words, np.concatenate([text_ids, text_ids[long_word_ids]])


def distinct_words(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct words and each input word's index into them."""
    rows = pa.Array.from_buffers(
        pa.binary(WORD_WIDTH), len(words), [None, pa.py_buffer(words)]
    )
    encoded = rows.dictionary_encode()
    return (
        Texts.of(encoded.dictionary).data.reshape(-1, WORD_WIDTH),
        encoded.indices.to_numpy(),
    )


def kernel_norms(words: np.ndarray) -> np.ndarray:
    """Compute the square root of each word's kernel with itself, using dynamic programming."""
    result = np.zeros(len(words), np.float32)
    for rows, symbols in _batch_by_length(words):
        length = len(symbols)
        gaps = np.subtract.outer(np.arange(length), np.arange(length)) - 1
        decay = np.tril(GAP_DECAY**gaps, -1).astype(np.float32)
        # Cell (i, j): the weight of the common subsequences that end at positions i and j.
        end_weights = matches = (symbols[:, None] == symbols[None]).astype(np.float32)
        for _ in (2, 3):
            end_weights = matches * (
                decay @ (decay @ end_weights.reshape(length, -1)).reshape(matches.shape)
            )
            result[rows] += end_weights.sum(axis=(0, 1))
    return np.sqrt(result)


class NystroemFeatureMap:
    """The Nystroem feature map for the normalized kernel over subsequences of 2 and 3 symbols."""

    def __init__(self, words: np.ndarray):
        batches = list(_subsequences(words))
        # Only subsequences that occur in a landmark contribute; all others map to the zero row 0.
        self._used = np.unique(
            np.concatenate([[0], *(ids.ravel() for _, ids, _ in batches)])
        )
        self._row_of = np.zeros(_SYMBOLS**3, np.int32)
        self._row_of[self._used] = np.arange(len(self._used))
        self._vectors = np.zeros((len(self._used), len(words)), np.float32)
        for rows, ids, weights in batches:
            np.add.at(self._vectors, (self._row_of[ids], rows), weights[:, None])
        self._vectors /= kernel_norms(words)
        eigenvalues, eigenvectors = np.linalg.eigh(self.kernel(words))
        self._whitening = eigenvectors[:, eigenvalues > 1e-4] / np.sqrt(
            eigenvalues[eigenvalues > 1e-4]
        )

    def kernel(self, words: np.ndarray) -> np.ndarray:
        """Compute the normalized kernel, from 0 to 1, between each word and each landmark."""
        result = np.zeros((len(words), self._vectors.shape[1]))
        for rows, ids, weights in _subsequences(words):
            for row, vector_rows in zip(rows, self._row_of[ids.T]):
                result[row] = weights @ self._vectors[vector_rows]
        return result / kernel_norms(words)[:, None]

    def features(self, words: np.ndarray) -> np.ndarray:
        """Return vectors whose inner products approximate the kernel (exact for landmarks)."""
        return self.kernel(words) @ self._whitening

    def fold(self, weights: np.ndarray) -> np.ndarray:
        """Convert a linear model over ``features`` to one weight per subsequence for ``project``."""
        weight_table = np.zeros(_SYMBOLS**3, np.float32)
        weight_table[self._used] = self._vectors @ (self._whitening @ weights).astype(
            np.float32
        )
        return weight_table


def project(words: np.ndarray, weight_table: np.ndarray) -> np.ndarray:
    """Return each word's unnormalized score; divide by ``kernel_norms`` for the model's output.

    The cost is independent of the number of landmarks.
    """
    result = np.zeros(len(words), np.float32)
    for rows, ids, weights in _subsequences(words):
        result[rows] = weights @ weight_table.take(ids)
    return result


def _batch_by_length(words: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield small batches of equal-length words: row indices and a column of symbols per word."""
    lengths = np.count_nonzero(words, axis=1)
    for length in np.flatnonzero(np.bincount(lengths)).tolist():
        rows = np.flatnonzero(lengths == length)
        symbols = np.full((length + 2, len(rows)), _EDGE, np.uint8)
        symbols[1:-1] = words[rows, :length].T
        batch_size = _CELLS_PER_STEP // (length + 2) ** 2
        for start in range(0, len(rows), batch_size):
            yield rows[start : start + batch_size], symbols[
                :, start : start + batch_size
            ]


def _subsequences(
    words: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each batch's row indices, a column of subsequence ids per word, and the weights."""
    for rows, symbols in _batch_by_length(words):
        pairs, pair_of_triple, third_positions, weights = _POSITIONS_BY_LENGTH[
            len(symbols)
        ]
        symbols = symbols.astype(np.int32)
        pair_ids = symbols[pairs[:, 0]] * _SYMBOLS + symbols[pairs[:, 1]]
        triple_ids = (pair_ids * _SYMBOLS)[pair_of_triple] + symbols[third_positions]
        yield rows, np.vstack([pair_ids, triple_ids]), weights


def _subsequence_positions(length: int) -> tuple[np.ndarray, ...]:
    """Return all position pairs, all triples (pair index, third position), and their weights."""
    pairs = np.array(list(combinations(range(length), 2)))
    remaining = length - 1 - pairs[:, 1]
    pair_of_triple = np.repeat(np.arange(len(pairs)), remaining)
    third_positions = concat_ranges(pairs[:, 1] + 1, remaining)
    gaps = np.concatenate(
        [pairs[:, 1] - pairs[:, 0] - 1, third_positions - pairs[pair_of_triple, 0] - 2]
    )
    return pairs, pair_of_triple, third_positions, (GAP_DECAY**gaps).astype(np.float32)


_POSITIONS_BY_LENGTH = {
    length: _subsequence_positions(length) for length in range(3, WORD_WIDTH + 3)
}


def _encode_character(character: str) -> int:
    normalized = unicodedata.normalize("NFKD", character).casefold()[0]
    if normalized in _LATIN:
        return _EDGE + 1 + _LATIN.index(normalized)
    if normalized.isalnum():
        non_latin_start = _EDGE + 1 + len(_LATIN)
        return non_latin_start + ord(normalized) % (_SYMBOLS - non_latin_start)
    return _SPACE if character.isspace() else _PUNCTUATION


# Deriving word-level labels from sentence- or document-level labels.
#
# Every word of a clean text is clean. In a toxic text, the label is attributed to the words that
# are significantly associated with toxic texts, either directly or through their stem.

# A word or stem is a candidate only if at least this share of the texts containing it are toxic.
_MIN_PRECISION = 0.5
_STEM_LENGTHS = (4, 5, 6, 7)
# A text with at least this many words is a near-duplicate if more than this share of its shingles
# occur in earlier texts.
_NEAR_COPY_WORDS, _NEAR_COPY_SHARE = 30, 0.7


@dataclass(frozen=True)
class LabelledWords:
    """Labelled texts as word sets, minus near-duplicates, which make rare words look predictive.

    Text ``holders[i]`` contains the word ``vocabulary[held[i]]``. ``rows`` holds each text's index
    in the original input.
    """

    vocabulary: np.ndarray
    holders: np.ndarray
    held: np.ndarray
    is_toxic: np.ndarray
    rows: np.ndarray

    @classmethod
    def of(
        cls, texts: Texts, is_toxic: np.ndarray, tokenizer: WordTokenizer
    ) -> "LabelledWords":
        """Tokenize ``texts`` and drop near-duplicates."""
        vocabulary, word_ids, text_ids = _tokenize_texts(tokenizer, texts)
        is_original = ~_find_near_duplicates(word_ids, text_ids, len(texts))
        rows = np.arange(len(texts))
        return cls(
            vocabulary, *distinct_pairs(text_ids, word_ids), is_toxic, rows
        ).where(is_original)

    def where(self, mask: np.ndarray) -> "LabelledWords":
        """Return the texts selected by ``mask``, keeping the same vocabulary."""
        entry_mask = mask[self.holders]
        text_ids = (np.cumsum(mask) - 1)[self.holders[entry_mask]]
        is_toxic = self.is_toxic[mask]
        rows = self.rows[mask]
        return LabelledWords(
            self.vocabulary, text_ids, self.held[entry_mask], is_toxic, rows
        )

    def text_counts(self, toxic: bool) -> np.ndarray:
        """Return each word's document frequency among the toxic or the clean texts."""
        word_ids = self.held[self.is_toxic[self.holders] == toxic]
        return np.bincount(word_ids, minlength=len(self.vocabulary))

    def blame(self) -> np.ndarray:
        """Count the toxic texts attributed to each word, splitting each text among its toxic words.

        A text with no significant word falls back to words with three texts' worth of evidence, or
        to its only candidate word.
        """
        toxic_counts = self.text_counts(True)
        clean_counts = self.text_counts(False)
        if not toxic_counts.any() or not clean_counts.any():
            return np.zeros(len(self.vocabulary))
        base_rate = self.is_toxic.mean()
        in_toxic_text = self.is_toxic[self.holders]
        text_ids = self.holders[in_toxic_text]
        word_ids = self.held[in_toxic_text]
        llr = _log_likelihood_ratio(toxic_counts, clean_counts, base_rate)
        for length in _STEM_LENGTHS:
            stem_ids = factorize(
                self.vocabulary.view("<i8")[:, 0] & (1 << 8 * length) - 1
            )
            stem_clean_counts = np.bincount(stem_ids, clean_counts)
            _, text_stem_ids = distinct_pairs(text_ids, stem_ids[word_ids])
            stem_llr = _log_likelihood_ratio(
                np.bincount(text_stem_ids, None, len(stem_clean_counts)),
                stem_clean_counts,
                base_rate,
            )
            llr = np.maximum(llr, stem_llr[stem_ids])

        is_candidate = (toxic_counts >= _MIN_PRECISION * (toxic_counts + clean_counts))[
            word_ids
        ]
        text_ids = text_ids[is_candidate]
        word_ids = word_ids[is_candidate]
        is_toxic_word = llr >= np.log(len(self.vocabulary))
        is_unattributed = np.bincount(text_ids, is_toxic_word[word_ids])[text_ids] == 0
        has_min_support = llr[word_ids] > -2.9 * np.log(base_rate)
        is_only_candidate = np.bincount(text_ids)[text_ids] == 1
        is_toxic_word[
            word_ids[is_unattributed & (has_min_support | is_only_candidate)]
        ] = True
        text_ids = text_ids[is_toxic_word[word_ids]]
        word_ids = word_ids[is_toxic_word[word_ids]]
        return np.bincount(
            word_ids, 1 / np.bincount(text_ids)[text_ids], len(self.vocabulary)
        )


def _tokenize_texts(
    tokenizer: WordTokenizer, texts: Texts
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the vocabulary, and the word id and text id of every occurrence."""
    vocabularies = []
    word_ids = []
    text_ids = []
    id_offset = 0
    for rows, chunk in texts.chunks():
        words, chunk_text_ids = tokenizer(chunk)
        words, chunk_word_ids = distinct_words(words)
        vocabularies.append(words)
        word_ids.append(id_offset + chunk_word_ids)
        text_ids.append((rows.start + chunk_text_ids).astype(np.int32))
        id_offset += len(words)
    vocabulary, global_ids = distinct_words(np.vstack(vocabularies))
    return vocabulary, global_ids[np.concatenate(word_ids)], np.concatenate(text_ids)


def _find_near_duplicates(
    word_ids: np.ndarray, text_ids: np.ndarray, num_texts: int
) -> np.ndarray:
    """Flag texts whose three-word shingles mostly occur in earlier texts, using a 25% sample."""
    starts = np.flatnonzero((word_ids[:-2] + word_ids[1:-1] + word_ids[2:]) % 4 == 0)
    bigram_ids = factorize_pairs(
        word_ids[starts].astype(np.int64), word_ids[starts + 1]
    )
    shingle_ids = factorize_pairs(bigram_ids, word_ids[starts + 2])
    shingle_text_ids = text_ids[starts]
    overlap_counts = np.bincount(
        shingle_text_ids,
        shingle_text_ids[~duplicate_mask(shingle_ids)][shingle_ids] != shingle_text_ids,
        num_texts,
    )
    is_long = np.bincount(text_ids, minlength=num_texts) >= _NEAR_COPY_WORDS
    return is_long & (
        overlap_counts
        > _NEAR_COPY_SHARE * np.bincount(shingle_text_ids, minlength=num_texts)
    )


def _log_likelihood_ratio(
    toxic_counts: np.ndarray, clean_counts: np.ndarray, base_rate: float
) -> np.ndarray:
    """Compute the log-likelihood ratio of each word's or stem's toxic rate against the base rate."""
    toxic_rate = np.clip(
        toxic_counts / np.maximum(toxic_counts + clean_counts, 1), 1e-9, 1 - 1e-9
    )
    llr = toxic_counts * np.log(toxic_rate / base_rate) + clean_counts * np.log(
        (1 - toxic_rate) / (1 - base_rate)
    )
    return np.where(toxic_rate >= max(_MIN_PRECISION, base_rate), llr, 0.0)


def main() -> None:
    """Write every document's toxicity score to a new folder."""
    parser = ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="the folder to write")
    args = parser.parse_args()
    builder = SparkSession.builder.appName("toxicity").config(
        "spark.ui.enabled", "false"
    )
    spark = builder.getOrCreate()
    toxicity_scores(spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
