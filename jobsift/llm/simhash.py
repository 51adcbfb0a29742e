"""Near-duplicate detection using SimHash fingerprints and Golay-code join keys.

The text is read once to compute its fingerprint. Fingerprints are deduplicated before any join,
so a group of exact duplicates contributes a single row regardless of its size.
"""

from argparse import ArgumentParser
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_count,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    lower,
    lpad,
    struct,
    when,
)
from xxhash import xxh64_intdigest

from jobsift.llm.batches import (
    Texts,
    lengths_to_bounds,
    limit_arrow_batches,
    lists_of,
    map_texts,
    repartition_if_few_files,
)
from jobsift.operators.components import connected_components
from jobsift.operators.ordering import first_per_key
from jobsift.operators.partitioning import broadcast_if_small, skew_join
from jobsift.sources.scratch import materialize

SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 2

# Maximum number of fingerprints per join key for which pairwise comparison is used.
BUCKET_LIMIT = 32

_HASH_SEED = 42
_BROADCAST_ROW_BYTES = 32


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash fingerprint and near-duplicate cluster."""
    limit_arrow_batches(spark)
    docs_df = spark.read.schema("doc_id long, text string").parquet(
        f"{data_dir}/documents.parquet"
    )
    clusters_df = cluster_near_duplicates(
        repartition_if_few_files(docs_df), SHINGLE_WORDS, MAX_HAMMING_DISTANCE
    )
    return clusters_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """Compute a 64-bit SimHash: a bit is set if it is set in over half the shingles' XXH64 hashes.

    Text is split on ASCII whitespace, and only A-Z are lowercased. A text shorter than
    ``shingle_words`` forms a single shingle. Null texts and texts with no words hash to 0.
    """

    def compute_fingerprint(content: bytes) -> bytes:
        words = content.lower().split()
        shingles = zip(
            *(words[offset:] for offset in range(min(shingle_words, len(words))))
        )
        hashes = np.fromiter(
            map(xxh64_intdigest, map(b" ".join, shingles), repeat(_HASH_SEED)), "<u8"
        )
        bit_counts = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint32)
        )
        return np.packbits(bit_counts > len(hashes) // 2).tobytes()

    def fingerprint_batch(texts: Texts) -> np.ndarray:
        return np.frombuffer(b"".join(map(compute_fingerprint, texts.to_list())), "<i8")

    return map_texts(fingerprint_batch, "long", text)


def cluster_near_duplicates(
    docs_df: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``fingerprint`` and ``component_id`` per row.

    Two fingerprints share an edge if their Hamming distance is at most ``max_distance`` (up to 4).
    ``component_id`` is the smallest id in the connected component. Null and empty texts are treated
    as duplicates of each other, and long texts are not truncated. Rows with the same id count as
    one document, but all are returned. Rows with a null id add no edges and get a null component.
    Empty input produces empty output.
    """
    fingerprint = simhash(col("text"), shingle_words).alias("fingerprint")
    fingerprints_df = materialize(
        docs_df.select(col("doc_id").cast("long"), fingerprint), "fingerprints"
    )
    return cluster_fingerprints(fingerprints_df, max_distance)


def drop_near_duplicates(
    docs_df: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the row with the smallest id in each cluster found by ``cluster_near_duplicates``.

    If several rows share that id, keep the one whose text sorts first. Rows with a null id are
    always kept.
    """
    clusters_df = cluster_near_duplicates(docs_df, shingle_words, max_distance).dropna()
    doc_status_df = clusters_df.groupBy("doc_id").agg(
        (F.min("component_id") == col("doc_id")).alias("stays"),
        count("*").alias("rows"),
    )
    duplicates_df = materialize(
        doc_status_df.where(~col("stays") | (col("rows") > 1)), "near-duplicates"
    )
    duplicate_count, repeated_id_count = duplicates_df.agg(
        count("*"), count_if("stays")
    ).first()
    duplicates_df = broadcast_if_small(
        duplicates_df, duplicate_count * _BROADCAST_ROW_BYTES
    )

    rows_df = docs_df.select("doc_id", struct("*").alias("row"))
    deduplicated_df = rows_df.join(duplicates_df, "doc_id", "left_anti")
    if repeated_id_count:
        repeated_rows_df = rows_df.join(
            duplicates_df.where(col("stays")), "doc_id", "left_semi"
        )
        deduplicated_df = deduplicated_df.union(
            first_per_key(repeated_rows_df, ["doc_id"], ["row.text"])
        )
    return deduplicated_df.select("row.*")


def cluster_fingerprints(
    fingerprints_df: DataFrame, max_distance: int, bucket_limit: int = BUCKET_LIMIT
) -> DataFrame:
    """Add ``component_id`` to a materialized DataFrame of ``doc_id`` and ``fingerprint``.

    ``bucket_limit`` selects between two exact edge-finding strategies and never affects the result.
    """
    nodes_df = (
        fingerprints_df.dropna()
        .groupBy("fingerprint")
        .agg(F.min("doc_id").alias("node"))
    )
    nodes_df = materialize(nodes_df, "distinct-fingerprints")
    roots_df = connected_components(_links(nodes_df, max_distance, bucket_limit))
    clusters_df = nodes_df.join(roots_df, "node", "left").select(
        "fingerprint", coalesce("root", "node").alias("component_id")
    )
    component_id = when(col("doc_id").isNotNull(), col("component_id"))
    return skew_join(
        fingerprints_df, clusters_df, ["fingerprint"], "doc_id", "left"
    ).select("doc_id", "fingerprint", component_id.alias("component_id"))


def _links(nodes_df: DataFrame, max_distance: int, bucket_limit: int) -> DataFrame:
    """Return edges that yield the same connected components as the full near-duplicate graph."""
    key_generator = GolayKeyGenerator(max_distance)

    @arrow_udf("array<long>")
    def generate_join_keys(fingerprints: pa.Array) -> pa.Array:
        return lists_of(*key_generator(fingerprints.to_numpy()))

    keyed_df = nodes_df.withColumn("key", explode(generate_join_keys("fingerprint")))
    bucket_sizes_df = keyed_df.groupBy("key").agg(count("*").alias("crowd"))
    hot_keys_df = materialize(
        bucket_sizes_df.where(col("crowd") > bucket_limit), "crowded-keys"
    )
    keyed_df = skew_join(keyed_df, hot_keys_df, ["key"], "fingerprint", "left")

    small_buckets_df = keyed_df.where(col("crowd").isNull())
    distance = bit_count(col("one.fingerprint").bitwiseXOR(col("other.fingerprint")))
    edges_df = (
        small_buckets_df.alias("one")
        .join(small_buckets_df.alias("other").hint("merge"), "key")
        .where(
            (col("one.fingerprint") < col("other.fingerprint"))
            & (distance <= max_distance)
        )
        .select(col("one.node").alias("node"), col("other.node").alias("partner"))
    )
    if hot_keys_df.isEmpty():
        return edges_df
    hot_nodes_df = (
        keyed_df.where(col("crowd").isNotNull())
        .select("fingerprint", "node")
        .distinct()
    )
    return edges_df.union(
        _find_edges_by_midpoint(
            materialize(hot_nodes_df, "crowded-prints"), max_distance
        )
    )


def _find_edges_by_midpoint(nodes_df: DataFrame, max_distance: int) -> DataFrame:
    """Find edges in oversized buckets using a fixed number of rows per node instead of all pairs.

    Any two fingerprints within ``max_distance`` have a midpoint in Hamming space. Connecting every
    node near that point to the smallest node near it preserves the connected components without
    adding false edges.
    """

    def expand_hamming_ball(radius: int) -> DataFrame:
        flip_masks = np.array(enumerate_bit_patterns(64, radius), np.uint64).view(
            np.int64
        )
        exploded_df = nodes_df.withColumn("flip", explode(lit(flip_masks)))
        return exploded_df.select(
            col("fingerprint").bitwiseXOR(col("flip")).alias("point"), "node"
        )

    min_nodes_df = (
        expand_hamming_ball(max_distance // 2)
        .groupBy("point")
        .agg(F.min("node").alias("partner"))
    )
    edges_df = expand_hamming_ball(max_distance - max_distance // 2).join(
        min_nodes_df.hint("merge"), "point"
    )
    return edges_df.where(col("node") != col("partner")).select("node", "partner")


# Fuzzy join keys for 64-bit fingerprints, based on the binary Golay code.
#
# The code is perfect: every 23-bit word is within 3 bits of exactly one of 4,096 codewords, and
# *decodes* to that codeword's 12-bit index. Flipping one bit of a word at distance 3 can lead to
# one of five other codewords, its *neighbours*. Two words that differ in at most two bits are one
# flip each from a common word, so they share an index (Berkovich and El-Qawasmeh, "Reversing the
# error-correction scheme for a fault-tolerant indexing", 2000).
#
# A fingerprint is split into three segments, and a key concatenates the indices of several. The
# pigeonhole principle applies twice. First, a key uses segments that together differ in at most two
# bits: all three for distances up to 2, and some pair for distances up to 4. Second, each
# fingerprint then needs one flip, which affects only one segment, so the other segments keep their
# own index. For distance 2, this gives at most 16 keys of 36 bits.

MAX_SUPPORTED_DISTANCE = 4

# Golay generator polynomial: x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR_POLYNOMIAL = 0b110001110101
_WORD_BITS, _CHECK_BITS, _INDEX_BITS = 23, 11, 12
# (bit offset, width) of each segment. Segments are zero-padded to the word size.
_BIT_SEGMENTS = ((0, 22), (22, 21), (43, 21))
_NONE = -1


def compute_syndromes(words: np.ndarray) -> np.ndarray:
    """Return each word's remainder modulo the generator polynomial, which is 0 for a codeword."""
    for bit in range(_WORD_BITS - 1, _CHECK_BITS - 1, -1):
        words = words ^ (words >> bit & 1) * (
            _GENERATOR_POLYNOMIAL << bit - _CHECK_BITS
        )
    return words


def enumerate_bit_patterns(width: int, max_set_bits: int) -> list[int]:
    """Return all ``width``-bit masks with at most ``max_set_bits`` set, by ascending popcount."""
    bit_combinations = (
        bits for n in range(max_set_bits + 1) for bits in combinations(range(width), n)
    )
    return [sum(1 << bit for bit in bits) for bits in bit_combinations]


class GolayKeyGenerator:
    """Generates join keys such that fingerprints within ``max_distance`` bits share a key."""

    def __init__(self, max_distance: int):
        if not 0 <= max_distance <= MAX_SUPPORTED_DISTANCE:
            raise ValueError(
                f"the distance must be between 0 and {MAX_SUPPORTED_DISTANCE} bits"
            )
        self._segment_sets = list(combinations(range(3), 3 if max_distance <= 2 else 2))
        # Syndrome table: error patterns leading to the nearest codeword, then to any neighbours.
        self._errors = np.full((1 << _CHECK_BITS, 6), _NONE)
        errors = np.array(enumerate_bit_patterns(_WORD_BITS, 4))
        error_counts = np.zeros(1 << _CHECK_BITS, int)
        for error, syndrome in zip(errors, compute_syndromes(errors)):
            self._errors[syndrome, error_counts[syndrome]] = error
            error_counts[syndrome] += 1

    def indices(self, words: np.ndarray) -> np.ndarray:
        """Return six indices per word: its nearest codeword, then its neighbours (-1 if none)."""
        errors = self._errors[compute_syndromes(words)]
        return np.where(
            errors == _NONE, _NONE, (words[:, None] ^ errors) >> _CHECK_BITS
        )

    def __call__(self, fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the list offsets and flattened values of each fingerprint's join keys."""
        decoded = [
            self.indices(fingerprints >> offset & (1 << width) - 1)
            for offset, width in _BIT_SEGMENTS
        ]
        key_columns = []
        for set_index, segments in enumerate(self._segment_sets):
            key_parts = {n: decoded[n][:, :1] << _INDEX_BITS * n for n in segments}
            base_key = sum(key_parts.values()) | set_index << _INDEX_BITS * len(
                _BIT_SEGMENTS
            )
            key_columns.append(base_key)
            for segment in segments:
                neighbours = decoded[segment][:, 1:]
                neighbour_keys = (
                    base_key
                    - key_parts[segment]
                    + (neighbours << _INDEX_BITS * segment)
                )
                key_columns.append(np.where(neighbours == _NONE, _NONE, neighbour_keys))
        keys = np.hstack(key_columns)
        return lengths_to_bounds((keys != _NONE).sum(axis=1)), keys[keys != _NONE]


def main() -> None:
    """Write each document's group of near copies to a new folder."""
    parser = ArgumentParser(description=main.__doc__)
    parser.add_argument("data_dir", help="the folder with documents.parquet")
    parser.add_argument("output", help="the folder to write")
    args = parser.parse_args()
    builder = SparkSession.builder.appName("near-duplicates").config(
        "spark.ui.enabled", "false"
    )
    spark = builder.getOrCreate()
    near_duplicates(spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
