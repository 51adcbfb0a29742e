"""Byte-level BPE encoding and decoding of text columns, by dynamic programming over prefixes.

Token ids are packed into one binary value per text, as little-endian unsigned 32-bit integers.
"""

import json
import re
from argparse import ArgumentParser
from array import array
from collections import deque
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, length, make_valid_utf8, sha2
from tokenizers import Regex, pre_tokenizers

from jobsift.llm.batches import (
    Texts,
    prevent_inlining,
    limit_arrow_batches,
    lists_of,
    map_texts,
    repartition_if_few_files,
    make_struct_array,
)
from jobsift.llm.segments import SegmentEncoder, get_tokenizer_path

BYTE_TOKENIZER_FILE = "byte_bpe_50k.json"

# GPT-2's pre-tokenization pattern. Merges never cross the word boundaries that it produces.
WORD_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Matches one UTF-8 word of Latin-1 or Russian letters, which WORD_PATTERN would not split.
_SINGLE_WORD_PATTERN = r"^ ?(?:[A-Za-z]|\xC3[^\x97\xB7]|[\xD0\xD1][\x80-\xBF])+$"


def encoding_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digests of each document's BPE token ids and of the text that they decode to."""
    limit_arrow_batches(spark)
    docs = spark.read.schema("doc_id long, text string").parquet(
        f"{data_dir}/documents.parquet"
    )
    return encode_with_digests(repartition_if_few_files(docs)).drop("ids")


def encode_with_digests(docs: DataFrame) -> DataFrame:
    """Encode each row to packed ``ids``, with digests of the ids and decoded text for auditing.

    Null and empty texts produce no ids, long texts are not truncated, and no rows are dropped.
    """
    codec = BytePairCodec(get_tokenizer_path(BYTE_TOKENIZER_FILE))
    encoded = docs.select(
        "doc_id", prevent_inlining(codec.round_trip(col("text"))).alias("coded")
    )
    return encoded.select(
        "doc_id",
        (length("coded.ids") / 4).cast("long").alias("n_tokens"),
        sha2("coded.ids", 256).alias("ids_sha256"),
        sha2("coded.decoded", 256).alias("decoded_sha256"),
        "coded.ids",
    )


class BytePairCodec:
    """Encodes and decodes columns using a byte-level BPE file from the ``tokenizers`` library."""

    def __init__(self, tokenizer_file: str):
        config = json.loads(Path(tokenizer_file).read_text(encoding="utf-8"))
        _validate_byte_bpe_config(config)
        vocab = config["model"]["vocab"]
        char_to_byte = _build_char_to_byte_map()
        self._specials = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        contents = {id_: text.encode() for text, id_ in self._specials.items()}
        for text, id_ in vocab.items():
            if id_ not in contents:
                contents[id_] = bytes(map(char_to_byte.__getitem__, text))
        # The last entry is an empty sentinel that all out-of-range ids map to.
        bytes_by_id = [contents.get(id_, b"") for id_ in range(max(contents) + 2)]
        self._contents = pa.array(bytes_by_id, pa.large_binary())

        merges = MergeTable({}, {})
        # A token whose own bytes encode to something else is unreachable and must not be matched.
        reachable = {
            vocab[character]: bytes([byte]) for character, byte in char_to_byte.items()
        }
        for rank, rule in enumerate(config["model"]["merges"]):
            head, tail = rule.split(" ") if isinstance(rule, str) else rule
            left, right, token = vocab[head], vocab[tail], vocab[head + tail]
            if (
                left in reachable
                and right in reachable
                and merges.compatible(left, right)
            ):
                reachable[token] = contents[token]
                merges.made_by[token] = (rank, left, right)
            merges.rank_of_pair[left, right] = rank
        token_lengths = np.array(list(map(len, bytes_by_id)))
        self._solver = PrefixEncoder(merges, SuffixMatcher(reachable), token_lengths)

    def encode(self, text: Column) -> Column:
        """Encode each full text to packed ids (none for null). Special tokens keep their own ids."""
        encoder = self._encoder()
        return map_texts(
            lambda texts: encoder(texts).to_arrow(), "binary", make_valid_utf8(text)
        )

    def decode(self, ids: Column) -> Column:
        """Decode packed ids to text. Null decodes to an empty string.

        Unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
        """
        return map_texts(partial(_decode_packed_ids, self._contents), "string", ids)

    def round_trip(self, text: Column) -> Column:
        """Return a struct of each text's packed ``ids`` and the text ``decoded`` from them.

        Selecting ``encode`` and its ``decode`` as separate columns would make Spark encode twice.
        """
        encoder = self._encoder()
        contents = self._contents

        def encode_and_decode(texts: Texts) -> pa.Array:
            packed = encoder(texts)
            ids = packed.to_arrow().cast(pa.binary())
            return make_struct_array(
                ids=ids, decoded=_decode_packed_ids(contents, packed)
            )

        return map_texts(
            encode_and_decode,
            "struct<ids: binary, decoded: string>",
            make_valid_utf8(text),
        )

    def _encoder(self) -> SegmentEncoder:
        return SegmentEncoder(self._packed_ids, self._specials)

    def _packed_ids(self, segments: Texts) -> Texts:
        is_boundary = np.zeros(len(segments.data) + 1, bool)
        is_boundary[segments.bounds] = is_boundary[list(self._word_ends(segments))] = (
            True
        )
        words = Texts(segments.data, np.flatnonzero(is_boundary))
        special_indices = pc.index_in(
            words.to_arrow(), Texts.of(list(self._specials)).to_arrow()
        )
        special_ids = np.array([*self._specials.values(), -1])[
            special_indices.fill_null(-1)
        ]
        ids, last_byte_offsets = self._solver(words, special_ids)
        return Texts(
            ids.astype("<u4").view(np.uint8),
            4 * last_byte_offsets.searchsorted(segments.bounds),
        )

    def _word_ends(self, segments: Texts) -> Iterator[int]:
        """Yield the end offsets of words and special tokens in segments that may contain several."""
        # Use the library's own regex engine, since other engines support different Unicode versions.
        pre_tokenizer = pre_tokenizers.Split(Regex(WORD_PATTERN), "isolated")
        specials_by_length = sorted(self._specials, key=len, reverse=True)
        special_pattern = re.compile(
            f"({'|'.join(map(re.escape, specials_by_length)) or '(?!)'})"
        )
        values = segments.to_arrow()
        indices_to_split = pc.indices_nonzero(
            pc.invert(pc.match_substring_regex(values, _SINGLE_WORD_PATTERN))
        )
        for end, segment in zip(
            segments.bounds[indices_to_split].tolist(),
            values.take(indices_to_split).to_pylist(),
        ):
            for part in special_pattern.split(segment.decode()):
                is_special = part in self._specials
                for word, _ in (
                    [(part, 0)] if is_special else pre_tokenizer.pre_tokenize_str(part)
                ):
                    end += len(word.encode())
                    yield end


def encode_documents(docs: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Return ``doc_id``, ``n_tokens`` and packed ``ids`` for each input row, without a shuffle.

    Null and empty texts produce no ids, and long texts are not truncated. Rows with a null or
    duplicate ``doc_id`` are encoded like any other, and empty input produces empty output.
    """
    encoded = docs.select(
        "doc_id", prevent_inlining(codec.encode(col("text"))).alias("ids")
    )
    return encoded.select(
        "doc_id", (length("ids") / 4).cast("long").alias("n_tokens"), "ids"
    )


def unpack_ids(ids: Column) -> Column:
    """Unpack binary ids into an array of integers. Null becomes an empty array."""

    def unpack(packed: Texts) -> pa.Array:
        return lists_of(packed.bounds // 4, packed.data.view("<i4"))

    return map_texts(unpack, "array<int>", ids)


def _decode_packed_ids(contents: pa.Array, packed: Texts) -> pa.Array:
    token_bytes = Texts.of(
        contents.take(np.minimum(packed.data.view("<u4"), len(contents) - 1))
    )
    texts = Texts(token_bytes.data, token_bytes.bounds[packed.bounds // 4]).to_list()
    return pa.array([text.decode(errors="replace") for text in texts], pa.string())


def _build_char_to_byte_map() -> dict[str, int]:
    """Map vocabulary characters to bytes. Non-printable bytes are stored as U+0100 onwards."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    non_printable = sorted(set(range(256)) - set(printable))
    shifted = {chr(256 + index): byte for index, byte in enumerate(non_printable)}
    return {chr(byte): byte for byte in printable} | shifted


def _validate_byte_bpe_config(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    if (
        (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(map(model.get, model_options))
        or any(
            token[option]
            for token in config["added_tokens"]
            for option in token_options
        )
        or any(token["content"].isalpha() for token in config["added_tokens"])
    ):
        raise ValueError(
            "only plain byte-level BPE with the GPT-2 word pattern is supported"
        )


# BPE encoding of words by dynamic programming over their prefixes.
#
# A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is
# *compatible*: encoding the pair's bytes yields the same two tokens. Each prefix of a word therefore
# has exactly one valid last token: the one ending there that is compatible with the last token of
# the preceding prefix. An Aho-Corasick automaton lists the candidates, and one pass over the word
# fills the DP table in linear time, however long the word is (van Antwerpen and Neubeck, "So many
# tokens, so little time", 2024).

# Words of up to this many bytes use the vectorized path. Does not affect results.
MAX_VECTORIZED_WORD_BYTES = 48

_CACHE_BITS = 19
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_NONE, _NEVER = -1, 1 << 62


@dataclass(frozen=True)
class MergeTable:
    """BPE merge rules: each pair's rank, and the ``(rank, left, right)`` that produces each token."""

    rank_of_pair: dict[tuple[int, int], int]
    made_by: dict[int, tuple[int, int, int]]

    def compatible(self, left: int, right: int, rank_limit: int = _NEVER) -> bool:
        """Check that no rule ranked below ``rank_limit`` would merge across the token boundary.

        Undoes the merges next to the boundary, latest first, and checks at each step whether the
        two adjacent parts would have been merged earlier. On equal rank, the left merge goes first.
        """
        single_byte = (_NONE, _NONE, _NONE)
        while self.rank_of_pair.get((left, right), _NEVER) >= rank_limit:
            left_rank, _, left_tail = self.made_by.get(left, single_byte)
            right_rank, right_head, _ = self.made_by.get(right, single_byte)
            if left_rank > right_rank:
                left, rank_limit = left_tail, left_rank
            elif right_rank != _NONE:
                right, rank_limit = right_head, right_rank + 1
            else:
                return True
        return False


class SuffixMatcher:
    """An Aho-Corasick automaton that finds the tokens that are suffixes of the input so far."""

    def __init__(self, tokens: dict[int, bytes]):
        self.moves: dict[int, int] = {}
        self.longest = array("i", [_NONE])
        children: list[list[tuple[int, int]]] = [[]]
        for token, token_bytes in tokens.items():
            state = 0
            for byte in token_bytes:
                if state << 8 | byte not in self.moves:
                    self.moves[state << 8 | byte] = len(children)
                    children[state].append((byte, len(children)))
                    children.append([])
                    self.longest.append(_NONE)
                state = self.moves[state << 8 | byte]
            self.longest[state] = token

        self.suffix_link = array("i", [0]) * len(children)
        self.next_shorter = array("i", [_NONE]) * (max(tokens) + 1)
        queue = deque(child for _, child in children[0])
        while queue:
            state = queue.popleft()
            for byte, child in children[state]:
                link = self.suffix_link[child] = self.step(
                    self.suffix_link[state], byte
                )
                if self.longest[child] == _NONE:
                    self.longest[child] = self.longest[link]
                else:
                    self.next_shorter[self.longest[child]] = self.longest[link]
                queue.append(child)

    def step(self, state: int, byte: int) -> int:
        """Return the next state. Every byte is a token, so the root always has a transition."""
        while (next_state := self.moves.get(state << 8 | byte)) is None:
            state = self.suffix_link[state]
        return next_state


class PrefixEncoder:
    """Encodes words to BPE tokens. ``token_lengths`` holds each token's length in bytes."""

    def __init__(
        self, merges: MergeTable, matcher: SuffixMatcher, token_lengths: np.ndarray
    ):
        self._merges = merges
        self._matcher = matcher
        self._sizes = token_lengths
        self._steps = _CachedVectorizedFunction(matcher.step)
        self._compatibles = _CachedVectorizedFunction(merges.compatible)

    def __call__(
        self, words: Texts, special_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of all ``words`` in order, and the offset of each token's last byte.

        A word whose entry in ``special_ids`` is not -1 is encoded as that single token.
        """
        starts, ends = words.bounds[:-1], words.bounds[1:]
        last_token = np.empty(len(words.data), np.int32)
        last_token[ends - 1] = special_ids
        needs_encoding = special_ids == _NONE
        is_short = ends - starts <= MAX_VECTORIZED_WORD_BYTES
        vectorized_mask = needs_encoding & is_short
        scalar_mask = needs_encoding & ~is_short
        self._solve_in_step(
            words.data, starts[vectorized_mask], ends[vectorized_mask], last_token
        )
        for start, end in zip(starts[scalar_mask], ends[scalar_mask]):
            last_token[start:end] = self._solve(words.data[start:end].tobytes())

        # Backtrack from each word's end: the last token's length locates the preceding prefix.
        is_token_end = np.zeros(len(last_token), bool)
        positions = ends - 1
        while len(positions):
            is_token_end[positions] = True
            positions = positions - self._sizes[last_token[positions]]
            positions, starts = (
                positions[positions >= starts],
                starts[positions >= starts],
            )
        return last_token[is_token_end], np.flatnonzero(is_token_end)

    def _solve(self, word: bytes) -> array:
        """Return the last token of each prefix of ``word``."""
        matcher = self._matcher
        token_lengths = memoryview(self._sizes)
        is_compatible = lru_cache(self._merges.compatible)
        last_token, state = array("i"), 0
        for prefix_length, byte in enumerate(word, 1):
            state = matcher.step(state, byte)
            token = matcher.longest[state]
            while token_lengths[token] < prefix_length and not is_compatible(
                last_token[-token_lengths[token]], token
            ):
                token = matcher.next_shorter[token]
            last_token.append(token)
        return last_token

    def _solve_in_step(
        self,
        data: np.ndarray,
        positions: np.ndarray,
        ends: np.ndarray,
        last_token: np.ndarray,
    ) -> None:
        """Vectorize ``_solve`` over the words starting at ``positions``, one prefix length per pass."""
        longest, next_shorter = map(
            np.asarray, (self._matcher.longest, self._matcher.next_shorter)
        )
        states = np.zeros(len(positions), np.int32)
        prefix_length = 1
        while len(positions):
            states = self._steps(states, data[positions])
            pending, tokens = positions, longest[states]
            while len(pending):
                last_token[pending] = tokens
                has_previous = self._sizes[tokens] < prefix_length
                pending = pending[has_previous]
                tokens = tokens[has_previous]
                is_incompatible = (
                    self._compatibles(last_token[pending - self._sizes[tokens]], tokens)
                    == 0
                )
                pending = pending[is_incompatible]
                tokens = next_shorter[tokens[is_incompatible]]
            has_next = positions + 1 < ends
            prefix_length = prefix_length + 1
            positions = positions[has_next] + 1
            ends = ends[has_next]
            states = states[has_next]


class _CachedVectorizedFunction:
    """Applies a function of two integers elementwise, using a fixed-size direct-mapped cache."""

    def __init__(self, func: Callable[[int, int], int]):
        self._function = func
        self._keys = None
        self._results = None

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        if self._keys is None:
            self._keys = np.full(1 << _CACHE_BITS, _NONE)
            self._results = np.zeros(1 << _CACHE_BITS, np.int32)
        keys = left.astype(np.int64) << 32 | right
        slots = (
            keys.view(np.uint64) * _HASH_MULTIPLIER >> np.uint64(64 - _CACHE_BITS)
        ).view(np.int64)
        results = self._results[slots]
        misses = np.flatnonzero(self._keys[slots] != keys)
        if len(misses):
            unique_keys, inverse = np.unique(keys[misses], return_inverse=True)
            args = (operands.tolist() for operands in np.divmod(unique_keys, 1 << 32))
            results[misses] = np.fromiter(map(self._function, *args), np.int32)[inverse]
            self._keys[slots[misses]] = keys[misses]
            inserted = misses[self._keys[slots[misses]] == keys[misses]]
            self._results[slots[inserted]] = results[inserted]
        return results


def main() -> None:
    """Write each document's packed ids and their digests to a new folder."""
    parser = ArgumentParser(description=main.__doc__)
    parser.add_argument("data_dir", help="the folder with documents.parquet")
    parser.add_argument("output", help="the folder to write")
    args = parser.parse_args()
    builder = SparkSession.builder.appName("bpe-encoding").config(
        "spark.ui.enabled", "false"
    )
    spark = builder.getOrCreate()
    limit_arrow_batches(spark)
    docs = spark.read.parquet(f"{args.data_dir}/documents.parquet")
    encode_with_digests(repartition_if_few_files(docs)).write.parquet(args.output)


if __name__ == "__main__":
    main()
