"""Compute a hit's ranking features from its matches, the occurrences of query words in a document.

A match has the word's ``token_no``, the term's edit ``distance``, its field ``attr`` and an
``is_exact`` flag. A word is scored only if all preceding words also match, and only at its minimum
edit distance.

Spark joins, shuffles and sorts the matches. The remaining work is arithmetic on a few small
integers per hit, which is several times faster on Arrow batches than with Spark's interpreted array
functions.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, StructType

from jobsift.schemas import ID, INT, build_schema
from jobsift.settings import MAX_PROXIMITY_DISTANCE

FEATURES = ("words", "typos", "proximity", "attribute", "exactness")

# Features that can be computed without token positions.
TIER_FEATURES = ("words", "typos", "attribute", "exactness")

# Each bitmap is one integer covering a block of documents. A row holds one segment of blocks.
BLOCK_SIZE, SEGMENT_BLOCKS = 64, 128

# Sentinel ``token_no`` for match rows that hold the documents passing a search's filters.
FILTER_TOKEN_NO = 0

_MATCH_COLUMNS = ("token_no", "distance", "is_exact")
_BITMAPS_TYPE = ArrayType(build_schema(offset=INT, bits=ID))

# Batch sizes in rows. They limit memory usage and do not affect results.
_POSTING_ROWS, _BITMAP_ROWS = 10_000, 128


def compute_hit_features(
    matches: DataFrame, key: Sequence[str], kept: Sequence[str]
) -> DataFrame:
    """Compute ``FEATURES`` for each hit from posting matches, passing through ``kept`` columns.

    All matches for a hit share a ``key`` and must be in the same partition.
    """
    sorted_df = matches.select(
        *kept, *_MATCH_COLUMNS, "attr", "positions"
    ).sortWithinPartitions(*key)
    schema = _extend_schema(
        sorted_df.schema[: len(kept)], **dict.fromkeys(FEATURES, INT)
    )
    return sorted_df.mapInArrow(partial(_score_hits, key, kept), schema)


def compute_segment_tiers(
    matches: DataFrame, key: Sequence[str], kept: Sequence[str]
) -> DataFrame:
    """Group bitmap matches by ``TIER_FEATURES``, returning ``kept``, ``hits`` and ``bitmaps``.

    The matches and ``FILTER_TOKEN_NO`` rows for a search and segment share a ``key`` and must be
    in the same partition.
    """
    sorted_df = matches.select(*kept, *_MATCH_COLUMNS, "bitmaps").sortWithinPartitions(
        *key
    )
    new_fields = {
        **dict.fromkeys(TIER_FEATURES, INT),
        "hits": ID,
        "bitmaps": _BITMAPS_TYPE,
    }
    schema = _extend_schema(sorted_df.schema[: len(kept)], **new_fields)
    return sorted_df.mapInArrow(partial(_split_segments_into_tiers, key, kept), schema)


class _WordMatches:
    """Matches grouped by hit and word. ``features`` holds the ``TIER_FEATURES`` by hit index."""

    def __init__(
        self, hit_idx: np.ndarray, attr: np.ndarray, matches: Sequence[np.ndarray]
    ):
        token_no, distance, is_exact = matches
        word_key = hit_idx * (token_no.max(initial=0) + 1) + token_no
        order = np.argsort((word_key * 3 + distance) * (attr.max(initial=0) + 1) + attr)
        is_best = np.diff(word_key[order], prepend=-1) != 0
        best_idx = order[is_best]
        self.of_match = np.empty_like(order)
        self.of_match[order] = np.cumsum(is_best) - 1
        self.hit = hit_idx[best_idx]
        self.token_no = token_no[best_idx]
        is_scored = self.token_no == 1 + np.arange(len(best_idx)) - np.searchsorted(
            self.hit, self.hit
        )
        self.match_counts = is_scored[self.of_match] & (
            distance == distance[best_idx][self.of_match]
        )
        values = (
            1,
            distance[best_idx],
            attr[best_idx],
            np.bincount(self.of_match, is_exact) > 0,
        )
        self.features = {
            name: self.total(is_scored * value)
            for name, value in zip(TIER_FEATURES, values)
        }

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word ``values`` by hit index."""
        return np.bincount(self.hit, values).astype(np.int32)


def _score_hits(
    key: Sequence[str], kept: Sequence[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch, hit_idx in _rebatch_by_key(batches, key, _POSTING_ROWS):
        word_matches = _WordMatches(
            hit_idx, batch["attr"].to_numpy(), _match_columns(batch)
        )
        features = word_matches.features | {
            "proximity": _proximity_cost(word_matches, batch)
        }
        matched_idx = np.flatnonzero(features["words"])
        new_columns = {name: features[name][matched_idx] for name in FEATURES}
        yield _with_columns(
            batch.select(kept).take(np.searchsorted(hit_idx, matched_idx)), new_columns
        )


def _proximity_cost(word_matches: _WordMatches, matches: pa.RecordBatch) -> np.ndarray:
    """Sum the minimum position gaps between consecutive words, adding one for reversed order.

    Positions are sorted once by word, field and position. Binary search then finds each position's
    two neighbours among those of the previous word, which stays fast even when a long text repeats
    both words many times.
    """
    match_idx = pc.list_parent_indices(matches["positions"]).to_numpy()
    field_keys = (
        word_matches.of_match << 40 | np.asarray(matches["attr"], np.int64) << 32
    )
    pos_keys = field_keys[match_idx] | matches["positions"].flatten().to_numpy()
    pos_keys = np.sort(
        np.append(
            pos_keys[word_matches.match_counts[match_idx]], -MAX_PROXIMITY_DISTANCE
        )
    )
    next_word_keys = pos_keys[1:][word_matches.token_no[pos_keys[1:] >> 40] > 1]
    probes = next_word_keys - (1 << 40)
    forward_cost = probes - pos_keys[np.searchsorted(pos_keys, probes) - 1]
    reverse_cost = pos_keys[np.searchsorted(pos_keys, probes, "right")] - probes + 1
    costs = np.zeros(len(word_matches.hit), np.int64)
    costs[next_word_keys >> 40] = MAX_PROXIMITY_DISTANCE
    np.minimum.at(costs, next_word_keys >> 40, np.minimum(forward_cost, reverse_cost))
    return word_matches.total(costs)


def _split_segments_into_tiers(
    key: Sequence[str], kept: Sequence[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch, group_ids in _rebatch_by_key(batches, key, _BITMAP_ROWS):
        features = _WordMatches(*_filter_matches(batch, group_ids)).features
        matched_idx = np.flatnonzero(features["words"])
        hit_group_ids, doc_offset = np.divmod(matched_idx, SEGMENT_BLOCKS * BLOCK_SIZE)
        columns = [
            hit_group_ids,
            *(features[name][matched_idx] for name in TIER_FEATURES),
        ]
        tier_key = np.ravel_multi_index(
            columns, [column.max(initial=0) + 1 for column in columns]
        )
        _, first_idx, tier_idx, hit_counts = np.unique_all(tier_key)
        is_set = np.zeros((len(first_idx), SEGMENT_BLOCKS * BLOCK_SIZE), bool)
        is_set[tier_idx, doc_offset] = True
        bits = np.packbits(is_set, axis=1, bitorder="little").view(np.int64)
        tier_row, offset = np.nonzero(bits)
        bitmaps = pa.record_batch(
            {"offset": offset.astype(np.int32), "bits": bits[tier_row, offset]}
        )
        list_offsets = np.searchsorted(tier_row, np.arange(len(first_idx) + 1)).astype(
            np.int32
        )
        new_columns = {
            name: features[name][matched_idx[first_idx]] for name in TIER_FEATURES
        } | {"hits": hit_counts}
        new_columns["bitmaps"] = pa.ListArray.from_arrays(
            list_offsets, bitmaps.to_struct_array()
        )
        yield _with_columns(
            batch.select(kept).take(
                np.searchsorted(group_ids, hit_group_ids[first_idx])
            ),
            new_columns,
        )


def _filter_matches(batch: pa.RecordBatch, group_ids: np.ndarray) -> tuple:
    """Return the hit index, field and match columns for each set bit passing its group's filter."""
    row_idx = pc.list_parent_indices(batch["bitmaps"]).to_numpy()
    attr, offset, bits = (
        field.to_numpy() for field in batch["bitmaps"].flatten().flatten()
    )
    block_idx = group_ids[row_idx] * SEGMENT_BLOCKS + offset
    is_filter = batch["token_no"].to_numpy()[row_idx] == FILTER_TOKEN_NO
    filter_mask = np.zeros((group_ids[-1] + 1) * SEGMENT_BLOCKS, np.int64)
    np.bitwise_or.at(filter_mask, block_idx[is_filter], bits[is_filter])
    bits = np.where(is_filter, 0, bits & filter_mask[block_idx])
    is_set = np.unpackbits(bits.view(np.uint8), bitorder="little").view(bool)
    bitmap_idx, bit_idx = np.divmod(np.flatnonzero(is_set), BLOCK_SIZE)
    matches = [column[row_idx][bitmap_idx] for column in _match_columns(batch)]
    return block_idx[bitmap_idx] * BLOCK_SIZE + bit_idx, attr[bitmap_idx], matches


def _rebatch_by_key(
    batches: Iterator[pa.RecordBatch], key: Sequence[str], batch_size: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield about ``batch_size`` sorted rows at a time with group ids, never splitting a key."""
    pending = []
    for chunk in (
        batch[n : n + batch_size]
        for batch in batches
        for n in range(0, len(batch), batch_size)
    ):
        batch = pa.concat_batches([*pending, chunk])
        key_changes = [
            np.asarray(pc.not_equal(batch[name][1:], batch[name][:-1])) for name in key
        ]
        group_ids = np.concatenate([[0], np.cumsum(np.any(key_changes, axis=0))])
        last_group_start = np.searchsorted(group_ids, group_ids[-1])
        pending = [batch[last_group_start:]]
        if last_group_start:
            yield batch[:last_group_start], group_ids[:last_group_start]
    yield from ((batch, np.zeros(batch.num_rows, np.int64)) for batch in pending)


def _match_columns(batch: pa.RecordBatch) -> list[np.ndarray]:
    return [np.asarray(batch[name], np.int64) for name in _MATCH_COLUMNS]


def _with_columns(
    batch: pa.RecordBatch, new_columns: dict[str, np.ndarray]
) -> pa.RecordBatch:
    return pa.record_batch(dict(zip(batch.column_names, batch.columns)) | new_columns)


def _extend_schema(schema: StructType, **new_fields: object) -> StructType:
    return StructType([*schema.toNullable(), *build_schema(**new_fields)])
