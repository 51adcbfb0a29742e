"""Build the inverted index tables, postings and bitmaps, from documents.

Tokenization runs in the JVM. Positions and bits are then aggregated per Arrow batch, since they
come from adjacent documents; an equivalent ``groupBy`` would shuffle and sort every token.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_remove,
    col,
    concat_ws,
    inline_outer,
    isnull,
    posexplode,
    split,
    transform,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from jobsift.functions.text import spaced_tokens
from jobsift.operators.features import SEGMENT_BLOCKS
from jobsift.operators.requests import PREFIX_MARKER, PREFIX_LETTERS
from jobsift.settings import MAX_PROXIMITY_DISTANCE, SearchSettings

_POSTING_FIELDS = "id: long, attr: int, positions: array<int>, is_first: boolean"
_TERM_LISTS_SCHEMA = (
    f"struct<term: string, postings: array<struct<{_POSTING_FIELDS}>>, segment: long,"
    " bitmaps: array<struct<attr: int, offset: int, bits: long>>>"
)


def term_postings(documents: DataFrame, settings: SearchSettings) -> DataFrame:
    """Return the sorted ``positions`` of each ``term`` per document ``id`` and field ``attr``.

    ``attr`` is the field's index in the searchable fields. ``is_first`` flags one posting per term
    and document, so documents can be counted without a distinct.
    """
    texts = documents.select("id", field_texts(settings))
    return texts.mapInArrow(
        _build_posting_batches, f"struct<term: string, {_POSTING_FIELDS}>"
    )


def term_lists(documents: DataFrame, settings: SearchSettings) -> DataFrame:
    """Return rows holding a ``term`` and either its ``postings`` or ``bitmaps`` for one batch.

    A bitmap row covers one ``segment`` and records the field ``attr`` in which the term occurs.
    Short prefixes also get bitmaps, keyed by the prefix plus ``PREFIX_MARKER``, and the empty term
    matches every document. Packing postings into arrays makes them cheap to shuffle and sort.
    """
    schema = StructType.fromDDL(_TERM_LISTS_SCHEMA)
    texts = documents.select("id", "block", "bit", field_texts(settings))
    return texts.mapInArrow(
        partial(_build_term_list_batches, to_arrow_schema(schema)), schema
    )


def explode_term_lists(term_lists_df: DataFrame) -> DataFrame:
    """Explode ``term_lists`` to one row per posting or bitmap list, tagged with its ``table``.

    Multiple bitmap rows for the same term and segment combine as a union.
    """
    table = when(isnull("segment"), "postings").otherwise("bitmaps").alias("table")
    return term_lists_df.select("*", table, inline_outer("postings")).drop("postings")


def term_occurrences(documents: DataFrame, settings: SearchSettings) -> DataFrame:
    """Return postings like ``term_postings``, but one row per position. Preserves partitioning."""
    texts = documents.select(
        "id", posexplode(field_texts(settings)).alias("attr", "field")
    )
    tokens = texts.select(
        "id", "attr", posexplode(split("field", " ")).alias("at", "term")
    )
    non_empty_tokens = tokens.where(col("term") != "")
    return non_empty_tokens.select("term", "id", "attr", array("at").alias("positions"))


def distinct_terms(settings: SearchSettings) -> Column:
    """Return the distinct terms across all of a document's searchable fields."""
    all_fields = concat_ws(" ", *map(_field_text, settings.searchable_fields))
    return array_remove(array_distinct(split(all_fields, " ")), "")


def field_texts(settings: SearchSettings) -> Column:
    """Return a document's searchable ``fields``, each as a string of space-separated tokens."""
    return array(*map(_field_text, settings.searchable_fields)).alias("fields")


def _field_text(field: str) -> Column:
    """Return a field's space-separated tokens. Empty tokens add a position gap between skills."""
    if field != "skills":
        return spaced_tokens(field)
    return array_join(
        array_remove(transform("skills", spaced_tokens), ""),
        " " * MAX_PROXIMITY_DISTANCE,
    )


def _build_posting_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        terms, term_ids, _, postings = invert_batch(batch)
        yield postings.add_column(0, "term", terms.take(term_ids))


def _build_term_list_batches(
    schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def build_batch(term: pa.Array, **values: np.ndarray | pa.Array) -> pa.RecordBatch:
        null_columns = {field.name: pa.nulls(len(term), field.type) for field in schema}
        columns = null_columns | values | {"term": term}
        return pa.record_batch(columns).cast(schema).filter(term.is_valid())

    for batch in batches:
        terms, term_ids, doc_idx, postings = invert_batch(batch)
        starts = np.flatnonzero(_is_group_start(term_ids))
        attr = postings["attr"].to_numpy()
        yield build_batch(
            terms.take(term_ids[starts]),
            postings=_to_list_array(postings.to_struct_array(), starts),
        )
        blocks = batch["block"].to_numpy()
        bits = 1 << np.asarray(batch["bit"], np.int64)
        for index_terms in _terms_and_prefixes(terms):
            yield build_batch(
                **_merge_bitmaps(
                    index_terms, term_ids, attr, blocks[doc_idx], bits[doc_idx]
                )
            )
        zeros = np.zeros(batch.num_rows, np.int32)
        yield build_batch(**_merge_bitmaps(pa.array([""]), zeros, zeros, blocks, bits))


def invert_batch(
    batch: pa.RecordBatch,
) -> tuple[pa.Array, np.ndarray, np.ndarray, pa.RecordBatch]:
    """Return the term dictionary and each posting's term id, row index and columns, in term order."""
    token_lists = pc.split_pattern(batch["fields"].flatten(), " ")
    tokens = token_lists.flatten().dictionary_encode()
    terms = tokens.dictionary
    token_ids = tokens.indices.to_numpy()
    lengths = token_lists.value_lengths().to_numpy()
    # A stable sort by term keeps each term's tokens ordered by document, field and position.
    ranks = pc.rank(terms).to_numpy().astype(np.min_scalar_type(len(terms)))
    order = np.argsort(ranks[token_ids], kind="stable")
    order = order[token_ids[order] != pc.index(terms, "").as_py()]
    term_ids = token_ids[order]
    list_idx = np.repeat(np.arange(len(token_lists)), lengths)[order]
    positions = (order - (np.cumsum(lengths) - lengths)[list_idx]).astype(np.int32)
    starts = np.flatnonzero(_is_group_start(term_ids) | _is_group_start(list_idx))
    doc_idx, attr = np.divmod(list_idx[starts], len(token_lists) // batch.num_rows)
    postings = {
        "id": batch["id"].take(doc_idx),
        "attr": attr.astype(np.int32),
        "positions": _to_list_array(positions, starts),
        "is_first": _is_group_start(term_ids[starts]) | _is_group_start(doc_idx),
    }
    return terms, term_ids[starts], doc_idx, pa.record_batch(postings)


def _terms_and_prefixes(terms: pa.Array) -> Iterator[pa.Array]:
    """Yield the terms, then their prefixes of each length, with null where a term is too short."""
    yield terms
    for length in range(1, PREFIX_LETTERS + 1):
        prefixes = pc.utf8_replace_slice(terms, length, 2**31 - 1, PREFIX_MARKER)
        yield pc.if_else(
            pc.greater_equal(pc.utf8_length(terms), length), prefixes, None
        )


def _merge_bitmaps(
    terms: pa.Array,
    term_ids: np.ndarray,
    attr: np.ndarray,
    blocks: np.ndarray,
    bits: np.ndarray,
) -> dict[str, np.ndarray | pa.Array]:
    """Merge bits with a bitwise OR into ``bitmaps`` for each distinct ``term`` and ``segment``."""
    terms = terms.dictionary_encode("encode")
    term_ids = terms.indices.to_numpy()[term_ids].astype(np.int64)
    block_idx = np.searchsorted(np.sort(pc.unique(blocks)), blocks)
    sort_key = term_ids << 40 | block_idx << 8 | attr
    order = np.argsort(sort_key, kind="stable")
    run_starts = np.flatnonzero(_is_group_start(sort_key[order]))
    first_idx = order[run_starts]
    merged_bits = np.bitwise_or.reduceat(bits[order], run_starts)
    term_ids, (segment, offset) = term_ids[first_idx], np.divmod(
        blocks[first_idx], SEGMENT_BLOCKS
    )
    bitmaps = {
        "attr": attr[first_idx],
        "offset": offset.astype(np.int32),
        "bits": merged_bits,
    }
    starts = np.flatnonzero(_is_group_start(term_ids) | _is_group_start(segment))
    return {
        "term": terms.dictionary.take(term_ids[starts]),
        "segment": segment[starts],
        "bitmaps": _to_list_array(pa.record_batch(bitmaps).to_struct_array(), starts),
    }


def _to_list_array(values: np.ndarray | pa.Array, starts: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.append(starts, len(values)).astype(np.int32), values
    )


def _is_group_start(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the start of each run of equal values. Values must be non-negative."""
    return np.diff(values, prepend=-1) != 0
