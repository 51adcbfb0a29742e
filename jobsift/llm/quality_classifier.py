"""Quality classifier that learns passage-level attention from document-level labels.

Each document is a bag of passages. A single learned layer encodes each passage, gated attention
pools the encodings, and the weighted mean is scored (Ilse, Tomczak and Welling, "Attention-based
Deep Multiple Instance Learning", 2018). One bad passage can therefore determine the score of a long
document if the labels support it. The model has a few thousand parameters, and scoring requires no
shuffle.
"""

import string
from argparse import ArgumentParser
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from jobsift.llm.batches import (
    Texts,
    lengths_to_bounds,
    hash_values,
    limit_arrow_batches,
    lists_of,
    map_texts,
    factorize_pairs,
    bounds_to_list_indices,
    concat_ranges,
    duplicate_mask,
    repartition_if_few_files,
    make_struct_array,
    sum_per_list,
)
from jobsift.llm.training import (
    Parameters,
    SampleLimits,
    adam,
    labelled_sample,
    sigmoid,
)

# Minimum score for a text to be classified as good.
MIN_SCORE = 0.3
PASSAGE_WORDS = 48

_NUM_WORD_BUCKETS = 128
# Each ASCII character has its own class; the remaining bytes are grouped eight per class.
_BYTE_TO_CLASS = np.concatenate([np.arange(128), 128 + np.arange(128) // 8]).astype(
    np.int32
)
_NUM_BYTE_CLASSES = 144
# Coarse character categories help the model generalize to junk text made of unseen symbols.
_CHAR_CATEGORIES = (
    string.ascii_uppercase,
    string.digits,
    ".,;:'\"()-",
    "!#$%&*+/<=>?@[\\]^_`{|}~",
)
_CHAR_CATEGORY_MASK = np.array(
    [
        [chr(code) in chars for chars in _CHAR_CATEGORIES]
        for code in range(_NUM_BYTE_CLASSES)
    ]
)
_ENCODING_SIZE, _ATTENTION_SIZE = 32, 16
_STEPS = 600
_BAGS_PER_STEP = 48
_RATE = 0.01
_WEIGHT_DECAY = 1e-3


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model, predict each document's probability of being good and flag holdout rows."""
    limit_arrow_batches(spark)
    docs = spark.read.schema("doc_id long, text string").parquet(
        f"{data_dir}/documents.parquet"
    )
    labels = (
        spark.read.parquet(f"{data_dir}/labels.parquet")
        .where(~is_held_out(col("doc_id")))
        .select("doc_id", col("quality").alias("label"))
    )
    model = fit_quality_model(docs, labels)
    return score_quality(repartition_if_few_files(docs), model).select(
        "doc_id",
        is_held_out(col("doc_id")).alias("held_out"),
        "score",
        (col("score") >= MIN_SCORE).cast("int").alias("predicted"),
    )


def is_held_out(doc_id: Column) -> Column:
    """Return whether a document is in the 20% holdout set used to evaluate the model."""
    return crc32(doc_id.cast("string")) % 5 == 0


@dataclass(frozen=True)
class Bags:
    """A feature matrix with one row per passage, and the row offsets of each text's passages."""

    features: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: Texts) -> "Bags":
        """Split each text evenly into one or more passages of at most ``PASSAGE_WORDS`` words."""
        words = texts.split()
        text_lengths = np.diff(words.bounds)
        passage_counts = np.maximum(-(-text_lengths // PASSAGE_WORDS), 1)
        bounds = lengths_to_bounds(passage_counts)
        text_idx = bounds_to_list_indices(bounds)
        passage_idx = np.arange(bounds[-1]) - bounds[text_idx]
        first_words = (
            words.bounds[text_idx]
            + passage_idx * text_lengths[text_idx] // passage_counts[text_idx]
        )
        word_bounds = np.append(first_words, len(words))
        byte_bounds = np.append(words.starts, len(texts.data))[word_bounds]
        byte_bounds[bounds] = texts.bounds

        vocab, vocab_ids = words.values.distinct()
        buckets = (hash_values(vocab.to_list()) % _NUM_WORD_BUCKETS).astype(np.int32)[
            vocab_ids
        ]
        text_word_ids = factorize_pairs(bounds_to_list_indices(words.bounds), vocab_ids)
        prev_word_ids = np.concatenate([[len(words)], text_word_ids])[:-1]
        word_counts = np.diff(word_bounds)
        word_flags = (
            text_word_ids == prev_word_ids,
            duplicate_mask(text_word_ids),
            duplicate_mask(factorize_pairs(prev_word_ids, text_word_ids)),
            words.ends - words.starts <= 3,
            words.ends - words.starts >= 16,
        )
        byte_proportions = _class_proportions(
            _BYTE_TO_CLASS[texts.data], _NUM_BYTE_CLASSES, byte_bounds
        )
        columns = [
            np.sqrt(byte_proportions),
            2 * np.sqrt(byte_proportions @ _CHAR_CATEGORY_MASK),
            np.sqrt(_class_proportions(buckets, _NUM_WORD_BUCKETS, word_bounds)),
            *(
                sum_per_list(flags, word_bounds) / np.maximum(word_counts, 1)
                for flags in word_flags
            ),
            word_counts / PASSAGE_WORDS,
        ]
        return cls(np.column_stack(columns).astype(np.float32), bounds)

    def take(self, indices: np.ndarray) -> "Bags":
        """Return the bags at the given indices."""
        counts = self.bounds[indices + 1] - self.bounds[indices]
        return Bags(
            self.features[concat_ranges(self.bounds[indices], counts)],
            lengths_to_bounds(counts),
        )


class GatedAttention:
    """Forward pass over a batch of bags, with activations cached for backpropagation."""

    def __init__(self, weights: Parameters, feature_mean: np.ndarray, bags: Bags):
        self._weights = weights
        self._firsts = bags.bounds[:-1]
        self._bag = bounds_to_list_indices(bags.bounds)
        self._inputs = bags.features - feature_mean
        self._encoded = np.tanh(
            self._inputs @ weights["encoder"] + weights["encoder_bias"]
        )
        self._content = np.tanh(self._encoded @ weights["content"])
        self._gate = sigmoid(self._encoded @ weights["gate"])
        attn_logits = (self._content * self._gate) @ weights["attention"]
        exp_logits = np.exp(
            attn_logits - np.maximum.reduceat(attn_logits, self._firsts)[self._bag]
        )
        self.attention = (
            exp_logits / np.add.reduceat(exp_logits, self._firsts)[self._bag]
        )
        self._pooled = np.add.reduceat(
            self.attention[:, None] * self._encoded, self._firsts
        )
        self.scores = sigmoid(self._pooled @ weights["output"] + weights["output_bias"])

    def gradient(self, labels: np.ndarray) -> Parameters:
        """Compute the gradient of the mean cross-entropy loss for the given bag labels."""
        weights, bag_idx = self._weights, self._bag
        grad_logit = (self.scores - labels) / len(labels)
        grad_pooled = np.outer(grad_logit, weights["output"])[bag_idx]
        grad_attn_logits = self.attention * (
            grad_pooled * (self._encoded - self._pooled[bag_idx])
        ).sum(axis=1)
        grad_gated = np.outer(grad_attn_logits, weights["attention"])
        grad_content = grad_gated * self._gate * (1 - self._content**2)
        grad_gate = grad_gated * self._content * self._gate * (1 - self._gate)
        grad_encoded = (1 - self._encoded**2) * (
            self.attention[:, None] * grad_pooled
            + grad_content @ weights["content"].T
            + grad_gate @ weights["gate"].T
        )
        return {
            "encoder": self._inputs.T @ grad_encoded,
            "encoder_bias": grad_encoded.sum(axis=0),
            "content": self._encoded.T @ grad_content,
            "gate": self._encoded.T @ grad_gate,
            "attention": (self._content * self._gate).T @ grad_attn_logits,
            "output": self._pooled.T @ grad_logit,
            "output_bias": grad_logit.sum(keepdims=True),
        }


@dataclass(frozen=True)
class QualityModel:
    """Trained weights and the mean passage feature vector used to centre the inputs."""

    weights: Parameters
    centre: np.ndarray

    def assess(self, text: Column) -> Column:
        """Return a struct of the ``score`` (0 to 1) and the per-passage ``attention`` weights."""

        def score_batch(texts: Texts) -> pa.Array:
            bags = Bags.of(texts)
            network = GatedAttention(self.weights, self.centre, bags)
            attention = lists_of(bags.bounds, network.attention.astype(np.float32))
            # Round because the last digits depend on how the matrix multiplication was blocked.
            return make_struct_array(score=network.scores.round(9), attention=attention)

        return map_texts(
            score_batch, "struct<score:double, attention:array<float>>", text
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    limits: SampleLimits = SampleLimits(),
    seed: int = 0,
) -> QualityModel:
    """Train on a ``labelled_sample``; ``labels`` has ``doc_id`` and ``label`` (1 for good).

    With no labels, every text scores 0.5. With only one class, the model always predicts that class.
    """
    texts, is_good = labelled_sample(docs, labels, limits)
    batches = [Bags.of(chunk) for _, chunk in texts.chunks()]
    passage_counts = np.concatenate([np.diff(batch.bounds) for batch in batches])
    bags = Bags(
        np.vstack([batch.features for batch in batches]),
        lengths_to_bounds(passage_counts),
    )
    rng = np.random.default_rng(seed)
    initial_weights = initialize_weights(bags.features.shape[1], rng)
    if not len(texts):
        return QualityModel(initial_weights, np.zeros(bags.features.shape[1]))
    feature_mean = bags.features.mean(axis=0, dtype=np.float64)

    def compute_gradient(weights: Parameters) -> Parameters:
        indices = rng.integers(len(texts), size=_BAGS_PER_STEP)
        grads = GatedAttention(weights, feature_mean, bags.take(indices)).gradient(
            is_good[indices]
        )
        return {
            name: grad + _WEIGHT_DECAY * weights[name] for name, grad in grads.items()
        }

    return QualityModel(
        adam(initial_weights, compute_gradient, _STEPS, _RATE), feature_mean
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return each row's ``doc_id``, ``score`` and per-passage ``attention`` weights.

    A null or empty text is treated as a bag of one empty passage; long texts are not truncated.
    Rows are scored independently, so null and duplicate IDs have no effect. Empty input returns
    no rows.
    """
    scored_df = docs.select("doc_id", model.assess(col("text")).alias("quality"))
    return scored_df.select("doc_id", "quality.*")


def drop_low_quality(
    docs: DataFrame, model: QualityModel, min_score: float
) -> DataFrame:
    """Filter ``docs`` to rows whose ``score_quality`` score is at least ``min_score``."""
    return docs.where(model.assess(col("text"))["score"] >= min_score)


def initialize_weights(feature_count: int, rng: np.random.Generator) -> Parameters:
    """Return random initial weights with a zeroed output layer, so every bag scores 0.5."""

    def init_layer(input_size: int, *output_shape: int) -> np.ndarray:
        return rng.normal(0, input_size**-0.5, (input_size, *output_shape))

    return {
        "encoder": init_layer(feature_count, _ENCODING_SIZE),
        "encoder_bias": np.zeros(_ENCODING_SIZE),
        "content": init_layer(_ENCODING_SIZE, _ATTENTION_SIZE),
        "gate": init_layer(_ENCODING_SIZE, _ATTENTION_SIZE),
        "attention": init_layer(_ATTENTION_SIZE),
        "output": np.zeros(_ENCODING_SIZE),
        "output_bias": np.zeros(1),
    }


def _class_proportions(
    classes: np.ndarray, class_count: int, bounds: np.ndarray
) -> np.ndarray:
    """Return the proportion of each list's elements that fall in each class."""
    sizes = np.diff(bounds)
    flat_indices = np.repeat(np.arange(len(sizes)) * class_count, sizes) + classes
    counts = np.bincount(flat_indices, minlength=len(sizes) * class_count).reshape(
        -1, class_count
    )
    return counts / np.maximum(sizes, 1)[:, None]


def main() -> None:
    """Write every document's quality score to a new folder."""
    parser = ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="the folder to write")
    args = parser.parse_args()
    builder = SparkSession.builder.appName("quality-classifier").config(
        "spark.ui.enabled", "false"
    )
    spark = builder.getOrCreate()
    quality_scores(spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
