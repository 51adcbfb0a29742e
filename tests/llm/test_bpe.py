"""Tests for BPE encoding and decoding, using the tokenizers library as the reference."""

import struct
from hashlib import sha256
from itertools import product
from random import Random

import pytest
from pyspark.sql.functions import col
from tokenizers import Tokenizer, models, pre_tokenizers

from jobsift.llm.bpe import (
    BYTE_TOKENIZER_FILE,
    MAX_VECTORIZED_WORD_BYTES,
    BytePairCodec,
    encode_documents,
    encoding_round_trip,
    unpack_ids,
)
from jobsift.llm.segments import get_tokenizer_path
from jobsift.llm.token_store import WORD_TOKENIZER_FILE
from tests.llm.builders import documents, sort_nulls_first, table


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(get_tokenizer_path(BYTE_TOKENIZER_FILE))


@pytest.fixture(scope="module")
def codec():
    return BytePairCodec(get_tokenizer_path(BYTE_TOKENIZER_FILE))


def pack_token_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def assert_same_token_ids(
    spark, codec: BytePairCodec, tokenizer: Tokenizer, texts: list[str]
) -> None:
    df = table(spark, "doc_id long, text string", enumerate(texts))
    encoded_rows = df.select("text", unpack_ids(codec.encode(col("text")))).collect()
    assert len(encoded_rows) == len(texts)
    for text, ids in encoded_rows:
        assert ids == tokenizer.encode(text, add_special_tokens=False).ids, repr(text)


def test_corpus_round_trip_matches_reference(spark, corpus_dir, corpus_texts, library):
    expected = []
    for doc_id, text in corpus_texts.items():
        ids = library.encode(text, add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False).encode()
        digests = (
            sha256(content).hexdigest() for content in (pack_token_ids(ids), decoded)
        )
        expected.append((doc_id, len(ids), *digests))
    assert (
        sort_nulls_first(encoding_round_trip(spark, corpus_dir).collect()) == expected
    )


def test_encodes_random_mixes_of_whitespace_punctuation_and_scripts(
    spark, codec, library
):
    fragments = [
        *"  \n\t\r  \x1c'.,!<|sé×я日1",
        "ll",
        "the",
        "ing",
        "<|endoftext|>",
        "࢏",
    ]
    rng = Random(1)
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(1, 14))) for _ in range(5_000)
    ]
    assert_same_token_ids(spark, codec, library, texts)


@pytest.mark.parametrize("seed", range(3))
def test_merge_rules_with_ties_and_unreachable_tokens(spark, tmp_path, seed):
    rng, tokens, merges = Random(seed), ["a", "b"], []
    while len(merges) < 30:
        left, right = rng.choices(tokens, k=2)
        if left + right not in tokens and len(left + right) < 7:
            merges.append((left, right))
            tokens.append(left + right)
    vocab = [*sorted(pre_tokenizers.ByteLevel.alphabet()), *tokens[2:]]
    tokenizer = Tokenizer(
        models.BPE({token: token_id for token_id, token in enumerate(vocab)}, merges)
    )
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    tokenizer.save(path := str(tmp_path / "tokenizer.json"))
    words = ["".join(letters) for letters in product("ab", repeat=11)]
    words += [word * (MAX_VECTORIZED_WORD_BYTES // 11 + 1) for word in words]
    assert_same_token_ids(spark, BytePairCodec(path), tokenizer, words)


def test_decoding_invalid_utf8_and_unknown_ids_matches_reference(spark, codec, library):
    rng = Random(2)
    id_lists = [rng.choices([*range(100, 256), 50256, 99999], k=6) for _ in range(300)]
    packed_df = table(
        spark, "ids binary", [(pack_token_ids(ids),) for ids in id_lists] + [(None,)]
    )
    decoded = [text for (text,) in packed_df.select(codec.decode(col("ids"))).collect()]
    assert decoded == [
        library.decode(ids, skip_special_tokens=False) for ids in id_lists
    ] + [""]


def test_handles_nulls_duplicate_ids_and_empty_input(spark, codec):
    df = documents(spark, [(None, "a"), (1, "a"), (1, "a"), (2, None)])
    counts = encode_documents(df, codec).select("doc_id", "n_tokens").collect()
    assert sort_nulls_first(counts) == [(None, 1), (1, 1), (1, 1), (2, 0)]
    assert encode_documents(documents(spark, []), codec).collect() == []


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        BytePairCodec(get_tokenizer_path(WORD_TOKENIZER_FILE))
