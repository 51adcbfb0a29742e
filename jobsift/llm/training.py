"""Shared training utilities: bounded sampling of labelled documents, and an optimizer."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    lit,
    octet_length,
    xxhash64,
)

from jobsift.llm.batches import Texts

Parameters = dict[str, np.ndarray]


@dataclass(frozen=True)
class SampleLimits:
    """The maximum number of texts, and bytes of text, collected to the driver for training.

    Texts are never truncated. Any text larger than 1/16 of the byte limit is skipped.
    """

    texts: int = 6_000
    text_bytes: int = 32 * 1024 * 1024


def labelled_sample(
    docs: DataFrame, labels: DataFrame, limits: SampleLimits
) -> tuple[Texts, np.ndarray]:
    """Return a uniform sample of the distinct labelled texts, and whether each has label 1.

    ``labels`` has ``doc_id`` and ``label``; values other than 0 and 1 are ignored. Conflicting
    labels are resolved by majority vote, with ties going to 1. Texts are sampled by content hash,
    so the result does not depend on ids or row order.
    """
    valid_labels = labels.where(col("label").isin(0, 1)).select("doc_id", "label")
    texts = (
        docs.select("doc_id", coalesce("text", lit("")).alias("text"))
        .withColumns({"lot": xxhash64("text"), "size": octet_length("text")})
        .where(col("size") <= limits.text_bytes // 16)
    )
    sample_metadata = (
        texts.drop("text")
        .join(valid_labels, "doc_id")
        .groupBy("lot")
        .agg(F.min("doc_id").alias("doc_id"), F.max("size").alias("size"), avg("label"))
        .orderBy("lot")
        .limit(limits.texts)
        .toArrow()
    )
    sample_metadata = sample_metadata.filter(
        np.cumsum(sample_metadata["size"].to_numpy()) <= limits.text_bytes
    )
    if not sample_metadata.num_rows:
        return Texts.of([]), np.zeros(0, bool)
    sample_keys = docs.sparkSession.createDataFrame(
        sample_metadata.select(["doc_id", "lot"])
    )
    sample = (
        texts.join(broadcast(sample_keys), ["doc_id", "lot"])
        .dropDuplicates(["lot"])
        .toArrow()
    )
    sorted_texts = sample.sort_by("lot")["text"].combine_chunks()
    return Texts.of(sorted_texts), sample_metadata["avg(label)"].to_numpy() >= 0.5


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def adam(
    initial_params: Parameters,
    gradient_fn: Callable[[Parameters], Parameters],
    steps: int,
    rate: float,
) -> Parameters:
    """Minimize with Adam (Kingma and Ba, 2015), decaying the learning rate linearly to zero."""
    params = dict(initial_params)
    first_moment = dict.fromkeys(initial_params, 0.0)
    second_moment = dict.fromkeys(initial_params, 0.0)
    for step in range(1, steps + 1):
        step_size = (
            rate * (1 - (step - 1) / steps) * np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
        )
        for name, grad in gradient_fn(params).items():
            first_moment[name] = 0.9 * first_moment[name] + 0.1 * grad
            second_moment[name] = 0.99 * second_moment[name] + 0.01 * grad**2
            params[name] = params[name] - step_size * first_moment[name] / (
                np.sqrt(second_moment[name]) + 1e-8
            )
    return params
