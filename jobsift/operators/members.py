"""Expand document sets into their members and fields without shuffling the expanded rows.

Each document's fields are shuffled once, by segment, however many sets contain it. The sets are
shuffled as bitmaps and decoded only in the task that consumes their members.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, lit, struct
from pyspark.sql.types import StructType

from jobsift.operators.bitmaps import segment_of
from jobsift.operators.features import BLOCK_SIZE, SEGMENT_BLOCKS
from jobsift.operators.partitioning import repartition_by_keys

_SLOTS_PER_SEGMENT = SEGMENT_BLOCKS * BLOCK_SIZE

# Approximate number of bitmaps decoded at a time. Bounds memory use without affecting results.
_BITMAP_BATCH_SIZE = 8_192


class TopKSpec(NamedTuple):
    """Selects a set's top ``count`` by any of the non-null ``values``, breaking ties by ``id``."""

    values: Sequence[Column]
    count: Column


def join_member_documents(
    doc_sets: DataFrame, documents: DataFrame, top_k: TopKSpec | None = None
) -> DataFrame:
    """Join each row of ``doc_sets`` to the ``documents`` in its ``bitmaps``, or just its ``top_k``.

    The output omits the sets' ``segment`` and ``bitmaps`` columns and the documents' ``block`` and
    ``bit`` columns.
    """
    set_payload = doc_sets.drop("segment", "bitmaps")
    doc_payload = documents.drop("block", "bit")
    schema = StructType([*set_payload.schema, *doc_payload.schema]).toNullable()
    slot = (
        (col("block") % SEGMENT_BLOCKS * BLOCK_SIZE + col("bit"))
        .cast("int")
        .alias("slot")
    )
    sort_keys = [value.cast("double") for value in top_k.values] if top_k else []
    doc_struct = struct(slot, *sort_keys, *doc_payload.columns).alias("document")
    sets_with_limit = doc_sets.withColumn(
        "quota", top_k.count if top_k else lit(_SLOTS_PER_SEGMENT)
    )
    # Group each segment's documents by sorting, which stays within a task's memory limit.
    rows = sets_with_limit.unionByName(
        documents.select(segment_of("block"), doc_struct), True
    )
    sorted_rows = repartition_by_keys(rows, "segment").sortWithinPartitions(
        "segment", isnull("document")
    )
    return sorted_rows.mapInArrow(
        partial(_expand_sets, set_payload.columns, doc_payload.columns, len(sort_keys)),
        schema,
    )


def _expand_sets(
    own: list[str], fields: list[str], orders: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a row per set member, with the set's ``own`` columns and the document's ``fields``.

    ``orders`` is the number of top-k sort keys. A segment's documents must precede its sets, and
    may arrive in earlier batches.
    """
    segment, doc_buffer, documents = None, [], None
    for run in (run for batch in batches for run in _split_into_runs(batch)):
        if segment != run["segment"][0]:
            segment, doc_buffer, documents = run["segment"][0], [], None
        if run["document"][0].is_valid:
            doc_buffer.append(run["document"])
            continue
        if doc_buffer and documents is None:
            documents = pa.RecordBatch.from_struct_array(pa.concat_arrays(doc_buffer))
            slot_to_doc = np.full(_SLOTS_PER_SEGMENT, -1)
            slot_to_doc[documents["slot"].to_numpy()] = np.arange(len(documents))
            ranks = [_rank_documents(documents, 1 + i) for i in range(orders)]
        if documents is not None:
            set_idx, slot = _decode_bitmaps(run["bitmaps"])
            set_idx, doc_idx = (
                set_idx[slot_to_doc[slot] >= 0],
                slot_to_doc[slot][slot_to_doc[slot] >= 0],
            )
            if ranks:
                in_top_k = _top_k_mask(
                    set_idx, [rank[doc_idx] for rank in ranks], run["quota"].to_numpy()
                )
                set_idx, doc_idx = set_idx[in_top_k], doc_idx[in_top_k]
            columns = [run[name].take(set_idx) for name in own]
            columns += documents.select(fields).take(doc_idx).columns
            yield pa.record_batch(columns, names=[*own, *fields])


def _split_into_runs(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Split a batch into single-segment slices of either documents or a bounded number of sets."""
    cumulative_bitmaps = np.cumsum(
        batch["bitmaps"].value_lengths().fill_null(0).to_numpy()
    )
    is_set_row = np.asarray(batch["document"].is_null(), np.int8)
    keys = (
        batch["segment"].to_numpy(),
        is_set_row,
        cumulative_bitmaps // _BITMAP_BATCH_SIZE,
    )
    boundaries = 1 + np.flatnonzero(np.any([np.diff(key) for key in keys], axis=0))
    return (
        batch[start:end]
        for start, end in pairwise([0, *boundaries, len(batch)])
        if start < end
    )


def _decode_bitmaps(bitmaps: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return each member's set index and slot, sorted by set and deduplicated within each set."""
    set_idx = np.repeat(np.arange(len(bitmaps)), bitmaps.value_lengths().to_numpy())
    offset, bits = (
        pc.struct_field(bitmaps.flatten(), name).to_numpy()
        for name in ("offset", "bits")
    )
    blocks, block_idx = np.unique_inverse(set_idx * SEGMENT_BLOCKS + offset)
    merged_bits = np.zeros(len(blocks), np.int64)
    np.bitwise_or.at(merged_bits, block_idx, bits)
    is_bit_set = np.unpackbits(merged_bits.view(np.uint8), bitorder="little").view(bool)
    block_idx, bit = np.divmod(np.flatnonzero(is_bit_set), BLOCK_SIZE)
    return np.divmod(blocks[block_idx] * BLOCK_SIZE + bit, _SLOTS_PER_SEGMENT)


def _rank_documents(documents: pa.RecordBatch, column_idx: int) -> np.ndarray:
    return np.argsort(
        np.lexsort([documents["id"].to_numpy(), documents[column_idx].to_numpy()])
    )


def _top_k_mask(
    set_idx: np.ndarray, ranks: list[np.ndarray], limits: np.ndarray
) -> np.ndarray:
    within_limit = (
        np.arange(len(set_idx)) - np.searchsorted(set_idx, set_idx) < limits[set_idx]
    )
    in_top_k = np.zeros(len(set_idx), bool)
    for rank in ranks:
        in_top_k[np.argsort(set_idx * _SLOTS_PER_SEGMENT + rank)[within_limit]] = True
    return in_top_k
