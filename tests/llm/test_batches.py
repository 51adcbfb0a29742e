"""Tests for the flat-array helpers and size-limited training samples."""

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from jobsift.llm import batches
from jobsift.llm.batches import Texts, factorize, duplicate_mask, sum_per_list
from jobsift.llm.training import SampleLimits, labelled_sample
from tests.llm.builders import documents, labels, random_text


@given(st.lists(st.none() | st.text("ab é\n\t\x1c", max_size=8), max_size=6))
def test_split_respects_text_boundaries(texts):
    words = Texts.of(pa.array(["sliced off", *texts], pa.string())[1:]).split()
    flat_words = words.values.to_list()
    words_by_text = [
        flat_words[start:stop] for start, stop in zip(words.bounds, words.bounds[1:])
    ]
    assert words_by_text == [(text or "").encode().split() for text in texts]


def test_chunks_contain_each_text_once_without_splitting(monkeypatch):
    monkeypatch.setattr(batches, "CHUNK_BYTES", 10)
    values = [b"", b"abc", b"x" * 50, b"", b"defghijk", b"lmnopq", b""]
    chunks = list(Texts.of(values).chunks())
    assert len(chunks) > 2
    assert [text for _, chunk in chunks for text in chunk.to_list()] == values
    assert all(values[row_slice] == chunk.to_list() for row_slice, chunk in chunks)


def test_empty_lists_sum_to_zero():
    assert sum_per_list(np.array([1, 2, 3]), np.array([0, 0, 2, 2, 3, 3])).tolist() == [
        0,
        3,
        0,
        3,
        0,
    ]


def test_duplicate_mask_excludes_first_occurrences():
    assert duplicate_mask(factorize(np.array([7, 7, 3, 7, 9, 3]))).tolist() == [
        0,
        1,
        0,
        1,
        0,
        1,
    ]


def test_sample_respects_limits_and_ignores_ids_and_order(spark):
    texts = [random_text(seed, 10) for seed in range(60)]

    def draw_sample(
        first_id: int, ordered_texts: list[str], limits: SampleLimits
    ) -> list[tuple]:
        rows = list(enumerate(ordered_texts, first_id))
        labels_df = labels(spark, [(doc_id, len(text) % 2) for doc_id, text in rows])
        sample, is_positive = labelled_sample(documents(spark, rows), labels_df, limits)
        return list(zip((text.decode() for text in sample.to_list()), is_positive))

    sample = draw_sample(0, texts, SampleLimits(texts=20))
    assert len(sample) == 20 and all(label == len(text) % 2 for text, label in sample)
    assert draw_sample(500, texts[::-1] * 2, SampleLimits(texts=20)) == sample
    byte_limited_sample = draw_sample(0, texts, SampleLimits(text_bytes=1600))
    assert 1500 < sum(len(text.encode()) for text, _ in byte_limited_sample) <= 1600
