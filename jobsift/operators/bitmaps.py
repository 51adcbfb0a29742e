"""Bitmap representation of document sets, and ranking of search hits by tier.

Every indexed document has a ``bit`` in a 64-bit ``block``, and 128 blocks form a ``segment``. A set
is stored as one row per segment, whose ``bitmaps`` list the ``offset`` and ``bits`` of each
non-empty block. A common word therefore costs two bits per document and a rare one no more than its
postings, whereas ``bitmap_construct_agg`` would use 4 KB per bitmap.

Bit positions are dense even when ids are sparse, and are never reused: a replaced document gets a
new one. Stored bitmaps are therefore append-only, and stale bits are masked out by intersecting
with a filter bitmap, which is built from the current documents.

A *tier* is a group of a search's hits with the same ``TIER_FEATURES``, the ranking features that
can be derived from bitmaps. Hit counts per tier show which tiers can appear on a page, before any
individual hit is listed.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    bit_or,
    call_function,
    col,
    collect_list,
    explode,
    getbit,
    inline,
    isnotnull,
    lit,
    monotonically_increasing_id,
    sequence,
    shiftright,
    struct,
    when,
)

from jobsift.operators.features import BLOCK_SIZE, SEGMENT_BLOCKS, TIER_FEATURES
from jobsift.operators.partitioning import (
    repartition_by_keys,
    gathered,
    skew_join,
    will_be_broadcast,
)
from jobsift.schemas import ANNUAL_MAX
from jobsift.sources.scratch import materialize


def assign_bit_positions(documents: DataFrame, first_block: int) -> DataFrame:
    """Assign each document a ``block`` and ``bit``. Write the result at once to keep them stable."""
    numbered = documents.sortWithinPartitions("id")
    numbered = numbered.withColumn("block", monotonically_increasing_id())
    block = shiftright("block", BLOCK_SIZE.bit_length() - 1) + first_block
    return numbered.withColumns(
        {"block": block, "bit": (col("block") % BLOCK_SIZE).cast("int")}
    )


def segment_of(block_col: str) -> Column:
    """Return the ``segment`` that contains a block."""
    return shiftright(block_col, SEGMENT_BLOCKS.bit_length() - 1).alias("segment")


def explode_blocks(bitmap_df: DataFrame) -> DataFrame:
    """Explode ``bitmaps`` into one row per ``block``, with its ``bits``."""
    block = col("segment") * SEGMENT_BLOCKS + col("offset")
    exploded = bitmap_df.select("*", inline("bitmaps")).withColumn("block", block)
    return exploded.drop("bitmaps", "segment", "offset")


def explode_members(bitmap_df: DataFrame) -> DataFrame:
    """Explode ``bitmaps`` into one row per document, with its ``block`` and ``bit``."""
    bit = explode(sequence(lit(0), lit(BLOCK_SIZE - 1)))
    return (
        explode_blocks(bitmap_df)
        .withColumn("bit", bit)
        .where(getbit("bits", "bit") == 1)
        .drop("bits")
    )


def build_filter_bitmaps(documents_by_city: DataFrame, filters: DataFrame) -> DataFrame:
    """Build bitmaps of the documents matching each distinct ``city_key`` and ``floor`` filter.

    ``documents_by_city`` has one row per document and matching ``city_key``. Filters are joined at
    block level; only a salary floor requires checking the individual documents in a block.
    """
    salary_entry = struct(col(ANNUAL_MAX).alias("pay"), _bit_mask().alias("bits"))
    blocks = (
        repartition_by_keys(
            documents_by_city.withColumn("segment", segment_of("block")), "segment"
        )
        .groupBy("segment", "block", "city_key")
        .agg(
            bit_or(_bit_mask()).alias("bits"),
            collect_list(when(isnotnull(ANNUAL_MAX), salary_entry)).alias("salaried"),
        )
    )

    def clear_if_below_floor(bits: Column, job: Column) -> Column:
        return when(job.pay >= col("floor"), bits).otherwise(bits.bitwiseXOR(job.bits))

    salary_filtered_bits = aggregate("salaried", "bits", clear_if_below_floor)
    matching_bits = when(col("floor") == float("-inf"), col("bits")).otherwise(
        salary_filtered_bits
    )
    joined = skew_join(blocks, filters, ["city_key"], "block")
    return joined.groupBy("segment", "city_key", "floor").agg(
        _collect_bitmaps(lit(0), matching_bits)
    )


def clear_stale_bits(term_bitmaps: DataFrame, documents: DataFrame) -> DataFrame:
    """Return the stored term bitmaps with only the bits of the current ``documents`` set."""
    live_masks = documents.groupBy("block").agg(bit_or(_bit_mask()).alias("present"))
    bits = col("bits").bitwiseAND(col("present"))
    blocks = explode_blocks(term_bitmaps).join(live_masks, "block").where(bits != 0)
    return blocks.groupBy("band", "term", segment_of("block")).agg(
        _collect_bitmaps(col("attr"), bits)
    )


def rank_tiers(
    tiers: DataFrame,
    rule_lists: Iterable[Sequence[str]],
    depth: Column,
    offset: Column | int = 0,
) -> DataFrame:
    """Return each search's tiers that have fewer than ``depth`` hits guaranteed to rank ``ahead``.

    With several lists of ranking rules, ``ahead`` is the minimum across them. Tiers guaranteed to
    fall entirely within the first ``offset`` hits are also pruned.
    """
    limits = F.max(depth).alias("depth"), F.min(lit(offset)).alias("skipped")
    tier_counts = (
        gathered(tiers)
        .groupBy("search_id", *TIER_FEATURES)
        .agg(F.sum("hits").alias("hits"), *limits)
    )

    def rank_bounds(rules: Sequence[str]) -> tuple[Column, Column]:
        cumulative_window = Window.partitionBy("search_id").orderBy(
            "search_id", *_tier_sort_keys(rules)
        )
        tie_window = cumulative_window.rangeBetween(
            Window.currentRow, Window.currentRow
        )
        end = F.sum("hits").over(cumulative_window)
        return end - F.sum("hits").over(tie_window), end

    starts, ends = (array(*bounds) for bounds in zip(*map(rank_bounds, rule_lists)))
    ranked = tier_counts.withColumns(
        {"ahead": array_min(starts), "end": array_max(ends)}
    )
    overlaps_page = (col("ahead") < col("depth")) & (col("end") > col("skipped"))
    return ranked.where(overlaps_page).select("search_id", *TIER_FEATURES, "ahead")


def select_tiers(tiers: DataFrame, ranked_tiers: DataFrame) -> DataFrame:
    """Filter ``tiers`` to those in a ``rank_tiers`` result, adding the count of hits ``ahead``."""
    if not will_be_broadcast(ranked_tiers):
        # Materialize, because the planner greatly overestimates the number of ranked tiers.
        ranked_tiers = materialize(ranked_tiers, "standings")
    return skew_join(tiers, ranked_tiers, ["search_id", *TIER_FEATURES], "segment")


def _tier_sort_keys(rules: Sequence[str]) -> list[Column]:
    """Return ascending sort keys for the leading rules that tier features can determine.

    A tier never determines the sort value. Proximity is 0 for one word and positive for several, in
    which case it depends on word positions and leaves all later rules undetermined.
    """
    keys = {
        "words": -col("words"),
        "typo": col("typos"),
        "proximity": col("words") > 1,
        "attribute": col("attribute"),
        "exactness": -col("exactness"),
    }
    leading_rules = list(rules[: rules.index("sort")] if "sort" in rules else rules)
    return [
        (
            when(col("words") <= 1, keys[rule])
            if "proximity" in leading_rules[:i]
            else keys[rule]
        )
        for i, rule in enumerate(leading_rules)
    ]


def _bit_mask() -> Column:
    return call_function("shiftleft", lit(1).cast("long"), col("bit"))


def _collect_bitmaps(attr: Column, bits: Column) -> Column:
    offset = (col("block") % SEGMENT_BLOCKS).cast("int").alias("offset")
    return collect_list(struct(attr.alias("attr"), offset, bits.alias("bits"))).alias(
        "bitmaps"
    )
