"""Detect and drop documents that are contaminated with benchmark text.

Words are runs of ASCII letters, ASCII digits and non-ASCII characters, with A-Z lowercased. The
patterns are the word n-grams of each benchmark item (n = ``window``), or the whole item if it is
shorter. Tasks match all patterns at once using Wu-Manber over word IDs, so the corpus is scanned
without a shuffle.
"""

import math
from argparse import ArgumentParser
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_union,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    flatten,
    lit,
    octet_length,
    pmod,
    sha2,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    xxhash64,
)

from jobsift.llm.batches import (
    Texts,
    Words,
    build_byte_mask,
    range_coverage_mask,
    distinct_pairs,
    limit_arrow_batches,
    lists_of,
    map_texts,
    bounds_to_list_indices,
    concat_ranges,
    make_struct_array,
)
from jobsift.operators.partitioning import broadcast_if_small, estimated_bytes
from jobsift.sources.scratch import materialize

_SEPARATOR_MASK = build_byte_mask(
    [*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)]
)
_HITS_SCHEMA = "struct<n_words: long, positions: array<int>, item_ids: array<string>>"


@dataclass(frozen=True)
class ContaminationRule:
    """A document is contaminated if pattern matches cover at least 1/``one_word_in`` of its words.

    Tasks receive the search tables for at most ``table_bytes`` of benchmark data at a time. A
    larger benchmark is sharded and needs one corpus scan per shard, with the same result.
    """

    window: int = 13
    one_word_in: int = 20
    table_bytes: int = 8 * 1024 * 1024


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document overlaps the benchmark, and which items it matches."""
    limit_arrow_batches(spark)
    docs_df = spark.read.schema("doc_id long, text string").parquet(
        f"{data_dir}/documents.parquet"
    )
    benchmark_df = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return compute_benchmark_overlap(docs_df, benchmark_df).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def compute_benchmark_overlap(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
) -> DataFrame:
    """Compute the overlap between each row of ``docs_df`` and the ``text`` of the benchmark items.

    Returns ``doc_id``, ``n_words``, ``n_hit`` (the number of words covered by any match), ``spans``
    (runs of those words, as zero-based, end-exclusive word offsets), ``item_ids`` (the distinct
    ``item_id`` values of the matched patterns, as sorted strings) and ``contaminated``.

    Null and empty texts in either input have no words, and long texts are searched in full. Rows
    with a null or duplicate ``doc_id`` each get their own result. An item with a null ID still
    matches but is omitted from ``item_ids``. An empty benchmark contaminates nothing, and an empty
    corpus returns no rows.
    """
    prepared_df, hits = _with_benchmark_hits(
        docs_df.select("doc_id", "text"), benchmark_df, rule
    )
    hits_df = prepared_df.select("doc_id", hits.alias("hits"))
    hits = col("hits")
    return hits_df.select(
        "doc_id",
        hits.n_words.alias("n_words"),
        size(hits.positions).cast("long").alias("n_hit"),
        _positions_to_spans(hits.positions).alias("spans"),
        sort_array(hits.item_ids).alias("item_ids"),
        _is_contaminated(hits, rule).alias("contaminated"),
    )


def drop_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
) -> DataFrame:
    """Drop the rows of ``docs_df`` that ``compute_benchmark_overlap`` flags as contaminated."""
    prepared_df, hits = _with_benchmark_hits(
        docs_df.select(struct("*").alias("row"), "text"), benchmark_df, rule
    )
    return prepared_df.where(~_is_contaminated(hits, rule)).select("row.*")


class BenchmarkIndex:
    """Benchmark search tables, one per pattern length so short items do not slow down the rest."""

    def __init__(self, items: pa.Table, window_size: int):
        words = _words(Texts.of(items["text"].combine_chunks()))
        vocabulary, word_ids = words.values.distinct()
        encoded_ids = (
            items["item_id"].combine_chunks().dictionary_encode(null_encoding="encode")
        )
        self._vocabulary = vocabulary.to_arrow()
        self._item_ids = encoded_ids.dictionary
        self._tables = []
        word_counts = np.diff(words.bounds)
        pattern_lengths = np.minimum(word_counts, window_size)
        for length in np.unique(pattern_lengths[pattern_lengths > 0]).tolist():
            ngram_counts = np.where(
                pattern_lengths == length, word_counts - length + 1, 0
            )
            starts = concat_ranges(words.bounds[:-1], ngram_counts)
            ngrams = sliding_window_view(word_ids.astype(np.int32), length)[starts]
            packed_ngrams = Texts(
                ngrams.view(np.uint8).ravel(), np.arange(len(starts) + 1) * 4 * length
            )
            patterns, pattern_ids = packed_ngrams.distinct()
            pattern_ids, item_indices = distinct_pairs(
                pattern_ids, np.repeat(encoded_ids.indices, ngram_counts)
            )
            bounds = np.searchsorted(pattern_ids, np.arange(len(patterns) + 1))
            matcher = WuManber(patterns.data.view(np.int32).reshape(-1, length))
            self._tables.append(
                (matcher, bounds.astype(np.int32), item_indices.astype(np.int32))
            )

    def __call__(self, texts: Texts) -> pa.Array:
        """Return each text's word count, matched word positions and matched item IDs."""
        words = _words(texts)
        word_to_doc = bounds_to_list_indices(words.bounds)
        word_ids = (
            pc.index_in(words.values.to_arrow(), self._vocabulary)
            .fill_null(-1)
            .to_numpy()
        )
        is_hit = np.zeros(len(words), bool)
        matched_docs = [np.zeros(0, np.int64)]
        matched_items = [np.zeros(0, np.int64)]
        for matcher, bounds, item_indices in self._tables:
            starts, pattern_ids = matcher.find(word_ids)
            within_doc = word_to_doc[starts] == word_to_doc[starts + matcher.length - 1]
            starts = starts[within_doc]
            pattern_ids = pattern_ids[within_doc]
            is_hit |= range_coverage_mask(starts, starts + matcher.length, len(words))
            doc_indices, pattern_ids = distinct_pairs(word_to_doc[starts], pattern_ids)
            item_counts = bounds[pattern_ids + 1] - bounds[pattern_ids]
            matched_docs.append(np.repeat(doc_indices, item_counts))
            matched_items.append(
                item_indices[concat_ranges(bounds[pattern_ids], item_counts)]
            )

        doc_indices, matched_items = distinct_pairs(
            np.concatenate(matched_docs), np.concatenate(matched_items)
        )
        item_ids = self._item_ids.take(matched_items)
        doc_indices = doc_indices[item_ids.is_valid().to_numpy(zero_copy_only=False)]
        hit_indices = np.flatnonzero(is_hit)
        positions = (hit_indices - words.bounds[word_to_doc[hit_indices]]).astype(
            np.int32
        )
        return make_struct_array(
            n_words=np.diff(words.bounds),
            positions=lists_of(np.searchsorted(hit_indices, words.bounds), positions),
            item_ids=lists_of(
                np.searchsorted(doc_indices, range(len(texts) + 1)),
                item_ids.drop_null(),
            ),
        )


def _with_benchmark_hits(
    df: DataFrame, benchmark_df: DataFrame, rule: ContaminationRule
) -> tuple[DataFrame, Column]:
    """Return the rows of ``df`` and an expression over them for all benchmark hits in ``text``.

    Hits for every shard but the first are precomputed, and stored only for the few matching texts.
    """
    shard_exprs = (
        map_texts(BenchmarkIndex(items, rule.window), _HITS_SCHEMA, col("text"))
        for items in _split_benchmark(benchmark_df, rule.table_bytes)
    )
    hits = next(shard_exprs)
    digest = sha2("text", 256).alias("digest")
    shard_dfs = []
    for shard_expr in shard_exprs:
        matched_df = df.select(digest, shard_expr.alias("hits")).where(
            size("hits.positions") > 0
        )
        shard_dfs.append(materialize(matched_df.distinct(), "benchmark-hits"))
    if not shard_dfs:
        return df, hits
    array_fields = ("positions", "item_ids")
    agg_exprs = [
        flatten(collect_list(f"hits.{name}")).alias(name) for name in array_fields
    ]
    precomputed_df = (
        reduce(DataFrame.unionByName, shard_dfs).groupBy("digest").agg(*agg_exprs)
    )
    precomputed_df = materialize(precomputed_df, "benchmark-hits")
    precomputed_df = broadcast_if_small(precomputed_df, estimated_bytes(precomputed_df))
    merged_fields = [
        array_union(hits[name], coalesce(name, array())).alias(name)
        for name in array_fields
    ]
    joined_df = df.select("*", digest).join(precomputed_df, "digest", "left")
    return joined_df, struct(hits.n_words.alias("n_words"), *merged_fields)


def _split_benchmark(benchmark_df: DataFrame, max_bytes: int) -> Iterator[pa.Table]:
    """Deduplicate the items and hash-partition them into one or more shards.

    Only a single-item shard can exceed ``max_bytes``.
    """
    items_df = benchmark_df.select(
        col("item_id").cast("string"), col("text").cast("string")
    )
    items_df = items_df.distinct().withColumn(
        "size", octet_length(concat_ws(" ", "item_id", "text"))
    )
    num_shards = 1
    while True:
        shard = pmod(xxhash64(to_json(struct("item_id", "text"))), lit(num_shards))
        sizes_df = items_df.groupBy(shard).agg(
            F.sum("size").alias("size"), count("*").alias("items")
        )
        [largest_shard_bytes] = (
            sizes_df.where(col("items") > 1).agg(F.max("size")).first()
        )
        if (largest_shard_bytes or 0) <= max_bytes:
            return (
                items_df.where(shard == shard_id).toArrow()
                for shard_id in range(num_shards)
            )
        num_shards = math.ceil(1.1 * num_shards * largest_shard_bytes / max_bytes)


def _words(texts: Texts) -> Words:
    lowercased = np.frombuffer(texts.data.tobytes().lower(), np.uint8)
    return Texts(lowercased, texts.bounds).split(_SEPARATOR_MASK)


def _is_contaminated(hits: Column, rule: ContaminationRule) -> Column:
    hit_count = size(hits.positions).cast("long")
    return (hit_count > 0) & (rule.one_word_in * hit_count >= hits.n_words)


def _positions_to_spans(positions: Column) -> Column:
    next_positions = transform(positions, lambda position: position + 1)
    starts = sort_array(array_except(positions, next_positions))
    ends = sort_array(array_except(next_positions, positions))
    return arrays_zip(starts.alias("start"), ends.alias("end"))


# Wu-Manber multi-pattern search for equal-length patterns in a sequence of integers.
#
# See Wu and Manber, "A fast algorithm for multi-pattern searching", 1994. The last few symbols
# in the window, its *block*, determine how far the window can shift. Patterns are compared only
# where one of them ends in that block. To vectorize with NumPy, the sequence is split into lanes
# whose windows advance in lockstep.

BLOCK_SIZE = 3
LANE_SIZE = 256
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class WuManber:
    """Shift and hash tables for ``patterns``, a matrix with one distinct pattern per row."""

    def __init__(self, patterns: np.ndarray):
        self.patterns = patterns
        self.length = patterns.shape[1]
        self._block = min(BLOCK_SIZE, (self.length + 1) // 2)
        self._bits = min(max(patterns.size.bit_length() + 2, 16), 26)

        # If a block occurs in no pattern, the window can shift past the block's first symbol.
        self.shifts = np.full(
            1 << self._bits, min(self.length - self._block + 1, 255), np.uint8
        )
        for end in range(self._block, self.length + 1):
            block_hashes = self._block_hashes(patterns[:, end - self._block : end])
            self.shifts[block_hashes] = min(self.length - end, 255)

        keys = self._keys(patterns)
        self._by_key = np.argsort(keys).astype(np.int32)
        self._sorted_keys = keys[self._by_key]

    def find(self, sequence: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and pattern index of every match, including overlapping ones."""
        if len(sequence) < self.length:
            return np.zeros(0, np.int64), np.zeros(0, np.int32)
        starts = self.stops(sequence)
        windows = sliding_window_view(sequence, self.length)[starts]
        keys = self._keys(windows)
        lower_bounds = np.searchsorted(self._sorted_keys, keys, "left")
        counts = np.searchsorted(self._sorted_keys, keys, "right") - lower_bounds
        window_indices = np.repeat(np.arange(len(starts)), counts)
        candidates = self._by_key[concat_ranges(lower_bounds, counts)]
        is_match = (windows[window_indices] == self.patterns[candidates]).all(axis=1)
        return starts[window_indices[is_match]], candidates[is_match]

    def stops(self, sequence: np.ndarray) -> np.ndarray:
        """Return the start offsets of candidate windows that the shift table cannot rule out."""
        suffix_blocks = sliding_window_view(sequence, self.length)[:, -self._block :]
        cursors = np.arange(0, len(suffix_blocks), LANE_SIZE)
        lane_ends = np.minimum(cursors + LANE_SIZE, len(suffix_blocks))
        candidate_starts = []
        while len(cursors):
            shifts = self.shifts[self._block_hashes(suffix_blocks[cursors])]
            candidate_starts.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            cursors, lane_ends = (
                cursors[cursors < lane_ends],
                lane_ends[cursors < lane_ends],
            )
        return np.concatenate(candidate_starts)

    def _block_hashes(self, blocks: np.ndarray) -> np.ndarray:
        return _hash_rows(blocks) >> np.uint64(64 - self._bits)

    def _keys(self, windows: np.ndarray) -> np.ndarray:
        """Combine the suffix bucket with a prefix hash, so lookups in large buckets stay cheap."""
        bucket = self._block_hashes(windows[:, -self._block :])
        return bucket << np.uint64(32) | _hash_rows(
            windows[:, : -self._block]
        ) >> np.uint64(32)


def _hash_rows(rows: np.ndarray) -> np.ndarray:
    hashes = np.zeros(len(rows), np.uint64)
    for column in rows.T:
        hashes = (hashes + column.astype(np.uint64)) * _HASH_MULTIPLIER
    return hashes


# DuckDB equivalent of ``contamination_report``, over views named after the input tables.
CONTAMINATION_REPORT_SQL = r"""
WITH texts AS (
    SELECT *, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id, NULL AS item_id, text FROM documents
          UNION ALL SELECT NULL, item_id::VARCHAR, text FROM benchmark)
), items AS (
    SELECT *, least(len(words), 13) AS size FROM texts WHERE doc_id IS NULL AND len(words) > 0
), patterns AS (
    SELECT item_id, words[start:start + size - 1] AS pattern
    FROM (SELECT *, unnest(range(1, len(words) - size + 2)) AS start FROM items)
), ahead AS (
    SELECT doc_id, start, list(word) OVER (
        PARTITION BY doc_id ORDER BY start ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS words
    FROM (SELECT doc_id, unnest(range(len(words))) AS start, unnest(words) AS word
          FROM texts WHERE doc_id IS NOT NULL)
), windows AS (
    SELECT doc_id, size, start, words[1:size] AS pattern
    FROM ahead JOIN (SELECT DISTINCT size FROM items) ON len(words) >= size
), hits AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS item_ids
    FROM (SELECT doc_id, item_id, unnest(range(start, start + size)) AS place
          FROM windows JOIN patterns USING (pattern))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(item_ids, '')) AS items_sha256,
    coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM texts LEFT JOIN hits USING (doc_id) WHERE doc_id IS NOT NULL
"""


def main() -> None:
    """Write the contamination report to a new folder."""
    parser = ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="the folder to write")
    args = parser.parse_args()
    builder = SparkSession.builder.appName("decontamination").config(
        "spark.ui.enabled", "false"
    )
    spark = builder.getOrCreate()
    contamination_report(spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
