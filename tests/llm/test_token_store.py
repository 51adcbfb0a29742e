"""Tests for token shards and their perfect hash index."""

import zlib
from pathlib import Path
from random import Random

import numpy as np
import pytest
from tokenizers import Tokenizer

from jobsift.llm import token_store
from jobsift.llm.batches import Texts
from jobsift.llm.segments import SegmentEncoder, get_tokenizer_path
from jobsift.llm.token_store import (
    WORD_TOKENIZER_FILE,
    CachingEncoder,
    TokenStore,
    bucket_indices,
    find_pilots,
    slot_indices,
    token_store_audit,
    write_token_store,
)
from tests.llm.builders import documents, sort_nulls_first, table


@pytest.fixture(scope="module")
def ids_of():
    reference_tokenizer = Tokenizer.from_file(get_tokenizer_path(WORD_TOKENIZER_FILE))
    return lambda text: [
        *reference_tokenizer.encode(text, add_special_tokens=False).ids,
        2,
    ]


def write(spark, rows, output_dir, end_id: int = 2, by_word: bool = True) -> TokenStore:
    tokenizer_path = get_tokenizer_path(WORD_TOKENIZER_FILE)
    return write_token_store(
        documents(spark, rows), str(output_dir), tokenizer_path, end_id, by_word
    )


@pytest.mark.parametrize("count", [1, 2, 3, 7, 100, 50_000])
def test_hash_is_minimal_and_collision_free(count):
    keys = np.random.default_rng(count).integers(2**64, size=count, dtype=np.uint64)
    slots = slot_indices(keys, find_pilots(keys)[bucket_indices(keys, count)], count)
    assert np.array_equal(np.sort(slots), np.arange(count))


def test_duplicate_keys_raise_value_error():
    with pytest.raises(ValueError, match="distinct"):
        find_pilots(np.array([5, 5], np.uint64))


def test_round_trip_matches_reference_tokenizer(
    spark, corpus_dir, corpus_texts, ids_of
):
    expected, offset = [], 0
    for doc_id, text in corpus_texts.items():
        ids = np.array(ids_of(text), "<u4")
        expected.append((doc_id, offset, len(ids), zlib.crc32(ids.tobytes())))
        offset += len(ids)
    assert sort_nulls_first(token_store_audit(spark, corpus_dir).collect()) == expected


def test_shards_store_raw_token_ids_in_doc_id_order_and_support_lookup(
    spark, tmp_path, ids_of, monkeypatch
):
    monkeypatch.setattr(token_store, "KEYS_PER_INDEX_FILE", 700)
    rng = Random(3)
    fragments = [*"  \n '.,!<sÉΣ́日1", "ll", "The", "<|endoftext|>"]
    texts = {
        7 * n - 900: "".join(rng.choices(fragments, k=n % 12)) for n in range(3_000)
    }
    write(spark, rng.sample(list(texts.items()), len(texts)), tmp_path)

    shards = sorted(tmp_path.glob("shard-*.ids"))
    assert len(shards) > 1
    stored_ids = np.concatenate([np.fromfile(shard, "<u2") for shard in shards])
    assert stored_ids.tolist() == [
        id_ for text in texts.values() for id_ in ids_of(text)
    ]

    store = TokenStore.open(str(tmp_path))
    assert store.index_files == 5
    assert all(
        store.get(doc_id).tolist() == ids_of(text) for doc_id, text in texts.items()
    )
    assert all(store.get(doc_id + 1) is None for doc_id in texts)
    keys_df = table(
        spark, "doc_id long", [(-900,), (3,), (3,), (4,), (None,), (20_093,)]
    )
    rows = store.fetch(keys_df).collect()
    fetched = [(row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in rows]
    assert sorted(fetched) == [
        (doc_id, ids_of(texts[doc_id])) for doc_id in (-900, 3, 20_093)
    ]


@pytest.mark.parametrize("capacity", [0, 6_000, 10**7])
@pytest.mark.parametrize("vocabulary", [WORD_TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_token_ids_are_independent_of_worker_cache_state(spark, vocabulary, capacity):
    tokenizer_json = Path(get_tokenizer_path(vocabulary)).read_text(encoding="utf-8")
    reference_tokenizer = Tokenizer.from_str(tokenizer_json)
    encode = SegmentEncoder(
        CachingEncoder(spark, tokenizer_json, "<u2", capacity), ["<|endoftext|>"]
    )
    rng = Random(5)
    fragments = [*"  \n\0'.,,aaAÉ日1", "a,", "ll", "<|endoftext|>"]
    for batch_size in (0, 1, 40, 40, 200, 40, 0, 40):
        texts = ["".join(rng.choices(fragments, k=n % 15)) for n in range(batch_size)]
        expected = [
            reference_tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts
        ]
        for _ in range(2):
            packed = encode(Texts.of(texts)).to_list()
            assert [np.frombuffer(ids, "<u2").tolist() for ids in packed] == expected


def test_handles_null_and_duplicate_doc_ids_and_32_bit_token_ids(
    spark, tmp_path, ids_of
):
    rows = [(None, "lost"), (1, "b"), (1, "a"), (1, "a"), (2, None)]
    store = write(spark, rows, tmp_path, end_id=70_000, by_word=False)
    assert sort_nulls_first(store.doc_ids(spark).collect()) == [(1,), (2,)]
    assert store.get(1).tolist() == [*ids_of("a")[:-1], 70_000]
    assert store.get(2).tolist() == [70_000]
    with pytest.raises(Exception, match="already exists"):
        write(spark, rows, tmp_path)
    assert store.get(2).tolist() == [70_000]


def test_empty_input_produces_empty_store(spark, tmp_path):
    store = write(spark, [], tmp_path)
    assert store.get(1) is None
    assert store.fetch(table(spark, "doc_id long", [(1,)])).collect() == []
