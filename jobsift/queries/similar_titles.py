"""Find near-duplicate job titles using the Jaccard similarity of their trigrams."""

from fractions import Fraction
from math import log2

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    bit_count,
    bit_xor,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    explode_outer,
    floor,
    least,
    lit,
    lower,
    min_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    posexplode_outer,
    sequence,
    shiftright,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from jobsift.functions.text import trigrams
from jobsift.operators.components import connected_components
from jobsift.operators.ordering import OrderedGroups, Running, top_k
from jobsift.operators.partitioning import skew_join, repartition_if_small
from jobsift.schemas import INPUT_JOBS
from jobsift.session import get_parallelism
from jobsift.sources.scratch import materialize

FAMILY_SIMILARITY_THRESHOLD = Fraction(4, 5)

# Maximum number of sets from one block that a task compares each probe set against.
TILE_SIZE = 2_000
_BANDS_PER_DOUBLING = 6
_BITMAP_WORDS = 2
_SKETCH_LENGTH = 12


def title_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the spelling variants of each job title under one canonical title."""
    jobs = spark.read.schema(INPUT_JOBS).parquet(f"{data_dir}/jobs.parquet")
    return cluster_titles(jobs)


def approx_similar_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find up to five approximate nearest neighbours per title, for similar-job suggestions."""
    jobs = spark.read.schema(INPUT_JOBS).parquet(f"{data_dir}/jobs.parquet")
    return find_nearest_titles(jobs)


def cluster_titles(
    jobs: DataFrame, threshold: Fraction = FAMILY_SIMILARITY_THRESHOLD
) -> DataFrame:
    """Assign each distinct title to a family: its connected component in the similarity graph.

    ``family_id`` is the family's minimum job id, and ``canonical_title`` its most frequent title.
    """
    titles = jobs.groupBy("title").agg(
        count("*").alias("job_count"), F.min("id").alias("node")
    )
    titles = materialize(titles, "titles")
    sets = repartition_if_small(titles, "node").select(
        "node", trigrams("title").alias("elements")
    )
    members = titles.join(
        connected_components(build_similarity_edges(sets, threshold)), "node", "left"
    )
    members = members.withColumn("family_id", coalesce("root", "node"))
    families = members.groupBy("family_id").agg(
        F.sum("job_count").alias("family_jobs"),
        min_by("title", struct(-col("job_count"), "title")).alias("canonical_title"),
    )
    clustered_titles = skew_join(members, families, ["family_id"], "node")
    return clustered_titles.select("title", "job_count", *families.columns)


def build_similarity_edges(
    sets: DataFrame, threshold: Fraction, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return ``node`` pairs with the same connected components as the full similarity graph.

    Uses prefix filtering: with ``elements`` sorted by ascending frequency, two similar sets must
    share a prefix element (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection",
    2008). Blocking on prefix elements therefore misses no connections. Within each block:

    - sets similar to the block's smallest set (the hub) are linked to it and not compared with
      each other, so a large group of near duplicates costs one edge per member;
    - a set is compared only against size bands that can still reach the minimum overlap;
    - the remaining comparisons are split into tiles, which run as separate tasks.
    """
    encoded_sets = repartition_if_small(
        materialize(_encode_sets_by_frequency(sets), "sets"), "node"
    )
    blocked_sets = materialize(_assign_probe_blocks(encoded_sets, threshold), "visits")

    # Lane 0 holds all of a block's indexed sets; lane 1 holds only those not linked to its hub.
    lanes = explode(sequence(lit(0), col("hub").isNull().cast("int")))
    index_side = blocked_sets.where(col("is_listed")).withColumn("lane", lanes)
    index_side = index_side.withColumn("band", _size_band(col("size")))
    probe_side = blocked_sets.withColumn("lane", col("hub").isNotNull().cast("int"))
    probe_side = probe_side.withColumn(
        "band", explode(_candidate_size_bands(threshold))
    )
    band_keys = ["block", "lane", "band"]
    tile_keys = ["block", "lane", "band", "tile"]
    tile_counts = index_side.groupBy(*band_keys).agg(
        ceil(count("*") / tile_size).alias("tiles")
    )

    def partition_by_tile(df: DataFrame, tile: Column) -> DataFrame:
        tiled_df = skew_join(df, tile_counts, band_keys, "node").withColumn(
            "tile", tile
        )
        return tiled_df.repartition(
            get_parallelism(sets.sparkSession), *tile_keys
        ).hint("merge")

    # Apply the cheap filters first: the bitmap filter, then the positional filter, which checks
    # that enough elements remain from the block's element onwards.
    a_size, b_size = col("a.size"), col("b.size")
    min_overlap = _min_overlap(a_size + b_size, threshold)
    hamming_distance = sum(
        bit_count(col(f"a.bits_{n}").bitwiseXOR(col(f"b.bits_{n}")))
        for n in range(_BITMAP_WORDS)
    )
    all_tiles = explode(sequence(lit(0), col("tiles") - 1))
    similar_pairs = (
        partition_by_tile(index_side, pmod(xxhash64("node"), "tiles"))
        .alias("a")
        .join(partition_by_tile(probe_side, all_tiles).alias("b"), tile_keys)
        .where(
            (a_size + b_size - hamming_distance >= 2 * min_overlap)
            & (least(a_size - col("a.pos"), b_size - col("b.pos")) >= min_overlap)
            & ((a_size < b_size) | (a_size == b_size) & (col("a.node") < col("b.node")))
            & _meets_similarity_threshold("a.elements", "b.elements", threshold)
        )
    )
    hub_edges = blocked_sets.where(col("hub") != col("node")).select("node", "hub")
    return hub_edges.union(similar_pairs.select("a.node", "b.node"))


def find_nearest_titles(
    jobs: DataFrame,
    k: int = 5,
    min_similarity: float = 0.5,
    num_orderings: int | None = None,
    block_size: int = 256,
) -> DataFrame:
    """Find up to ``k`` approximate nearest neighbours per lowercased title, with exact scores.

    Titles are sorted by their smallest trigram hashes, which places similar titles close together
    (Bawa et al., "LSH Forest", 2005), and compared within consecutive fixed-size blocks. Each
    ordering has linear cost regardless of how the titles cluster. Raising ``num_orderings``
    improves recall; by default it grows logarithmically with the number of titles.
    """
    titles = materialize(
        jobs.select(lower("title").alias("title")).distinct(), "titles"
    )
    num_orderings = num_orderings or max(
        8, round(1.5 * log2(1 + titles.count() / block_size))
    )

    def build_sketch(ordering: Column) -> Column:
        hashes = transform("trigrams", lambda trigram: F.hash(ordering, trigram))
        return F.slice(sort_array(hashes), 1, _SKETCH_LENGTH)

    sketches = transform(sequence(lit(1), lit(num_orderings)), build_sketch)
    sort_keys = (
        repartition_if_small(titles, "title")
        .withColumn("trigrams", trigrams("title"))
        .select(
            "title",
            sketches.alias("sketches"),
            array_join("trigrams", "").alias("trigrams"),
        )
        .select(
            "title",
            "trigrams",
            posexplode_outer("sketches").alias("ordering", "sketch"),
        )
    )
    numbered = OrderedGroups.of(
        sort_keys, ["ordering"], ["sketch", "title"]
    ).with_running(position=Running(F.sum, lit(1)))
    neighbours = (
        numbered.rows.withColumn("block", ceil(col("position") / block_size))
        .select("ordering", "block", "title", "trigrams")
        .repartition(get_parallelism(jobs.sparkSession), "ordering", "block")
        .groupBy("ordering", "block")
        .applyInArrow(
            lambda block: _find_nearest_in_block(block, k, min_similarity),
            "title string, similar_title string, similarity double",
        )
    )
    nearest = top_k(
        neighbours.distinct(), ["title"], [desc("similarity"), "similar_title"], k
    )
    return nearest.select("title", "rank", "similar_title", "similarity")


def _min_overlap(combined_size: Column, threshold: Fraction) -> Column:
    """Return the minimum intersection size for two sets to meet the Jaccard ``threshold``."""
    return (
        combined_size
        * threshold.numerator
        / (threshold.numerator + threshold.denominator)
    )


def _size_band(size: Column) -> Column:
    return floor(F.log2(size) * _BANDS_PER_DOUBLING)


def _candidate_size_bands(threshold: Fraction) -> Column:
    """Return the size bands of possible matches no larger than this set.

    Assumes that the two sets share no element before ``pos``.
    """
    size, (numerator, denominator) = col("size"), threshold.as_integer_ratio()
    min_size = ceil(size * numerator / denominator)
    max_size = floor((size - col("pos")) * (numerator + denominator) / numerator) - size
    return sequence(_size_band(min_size), _size_band(least(size, max_size)))


def _meets_similarity_threshold(
    left_col: str, right_col: str, threshold: Fraction
) -> Column:
    min_overlap = _min_overlap(F.size(left_col) + F.size(right_col), threshold)
    return F.size(array_intersect(left_col, right_col)) >= min_overlap


def _assign_probe_blocks(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Emit one row per set and ``block`` it probes, with the block's ``hub`` if they are similar.

    A set only probes for sets no larger than itself, so its index prefix (``is_listed``) can be
    shorter than its probe prefix.
    """
    size = col("size")
    prefix_length = (
        size - ceil(size * threshold.numerator / threshold.denominator)
    ).cast("int") + 1
    blocked_sets = sets.select(
        "*", posexplode(F.slice("elements", 1, prefix_length)).alias("pos", "block")
    )
    is_indexed = size - col("pos") >= _min_overlap(2 * size, threshold)
    smallest_set = F.min(struct("size", "node", "elements")).alias("hub")
    hubs = blocked_sets.where(is_indexed).groupBy("block").agg(smallest_set)
    hub = when(
        _meets_similarity_threshold("elements", "hub.elements", threshold),
        col("hub.node"),
    )
    with_hubs = skew_join(blocked_sets, hubs.hint("merge"), ["block"], "node")
    return with_hubs.withColumns({"hub": hub, "is_listed": is_indexed})


def _encode_sets_by_frequency(sets: DataFrame) -> DataFrame:
    """Encode each non-empty set's ``elements`` as integers, rarest first; add ``size`` and a bitmap.

    The Hamming distance between two bitmaps is a lower bound on the size of the sets' symmetric
    difference, which prunes most pairs in a few instructions.
    """
    members = sets.select("node", explode_outer("elements").alias("element")).dropna()
    element_codes = (
        members.groupBy("element")
        .count()
        .withColumn("code", monotonically_increasing_id())
    )
    frequencies = materialize(element_codes, "frequencies")
    bit_index = pmod(F.hash("element"), lit(64 * _BITMAP_WORDS))
    mask = call_function("shiftleft", lit(1).cast("long"), bit_index % 64)
    return (
        skew_join(members, frequencies, ["element"], "node")
        .withColumns({"word": shiftright(bit_index, 6), "mask": mask})
        .groupBy("node")
        .agg(
            sort_array(collect_list(struct("count", "code")))["code"].alias("elements"),
            count("*").alias("size"),
            *(
                bit_xor(when(col("word") == n, col("mask")).otherwise(0)).alias(
                    f"bits_{n}"
                )
                for n in range(_BITMAP_WORDS)
            ),
        )
    )


def _find_nearest_in_block(block: pa.Table, k: int, min_similarity: float) -> pa.Table:
    """Find each title's ``k`` nearest neighbours in the block via a binary trigram matrix product."""
    block = block.sort_by("title")
    trigram_strings = block["trigrams"].to_pylist()
    sizes = np.array([len(text) // 3 for text in trigram_strings])
    code_points = np.frombuffer(
        "".join(trigram_strings).encode("utf-32-le"), "<u4"
    ).reshape(-1, 3)
    # A code point needs 21 bits, so a trigram packs into one 64-bit integer.
    trigram_codes = code_points @ [1 << 42, 1 << 21, 1]
    _, col_idx, counts = np.unique(
        trigram_codes, return_inverse=True, return_counts=True
    )
    # Trigrams that occur in only one title cannot contribute to any overlap.
    is_shared = counts[col_idx] > 1
    matrix = np.zeros((len(sizes), np.count_nonzero(counts > 1)), np.float32)
    row_idx = np.repeat(np.arange(len(sizes)), sizes)
    matrix[row_idx[is_shared], (np.cumsum(counts > 1) - 1)[col_idx[is_shared]]] = 1
    overlap = (matrix @ matrix.T).astype(np.float64)
    np.fill_diagonal(overlap, 0)
    similarity = overlap / np.maximum(sizes[:, None] + sizes - overlap, 1)
    title_idx, neighbour_idx = np.nonzero(
        (similarity >= min_similarity) & (overlap > 0)
    )
    order = np.lexsort((-similarity[title_idx, neighbour_idx], title_idx))
    title_idx = title_idx[order]
    neighbour_idx = neighbour_idx[order]
    is_top_k = np.arange(len(title_idx)) - np.searchsorted(title_idx, title_idx) < k
    title_idx = title_idx[is_top_k]
    neighbour_idx = neighbour_idx[is_top_k]
    return pa.table(
        {
            "title": block["title"].take(title_idx),
            "similar_title": block["title"].take(neighbour_idx),
            "similarity": similarity[title_idx, neighbour_idx],
        }
    )
