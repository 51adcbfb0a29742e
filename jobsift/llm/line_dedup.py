"""Hash-based deduplication of lines, paragraphs and passages across a corpus.

Each text is split into units, whose words are normalized and hashed. Units are grouped by digest
across the corpus. The first occurrence of each is kept and all others are removed from their texts.

Documents get ordered numeric IDs, so finding first occurrences is a hash aggregation on integers.
Only first occurrences (``winners``) are joined back to their documents; every other unit is
implicitly a duplicate. Even a line shared by a third of all documents is therefore reduced to one
row per task before the shuffle.

A duplicate passage rarely ends exactly on a unit boundary. The few units at its ends are joined to
their first occurrences, and the removed span is extended while the adjacent words match. Only texts
with such a span go through that join. All others are edited right after the join with ``winners``.
"""

import unicodedata
from argparse import ArgumentParser
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_position,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    inline,
    isnull,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    struct,
    transform,
    when,
    zip_with,
)
from xxhash import xxh3_128_digest, xxh32_intdigest

from jobsift.llm.batches import (
    Texts,
    lengths_to_bounds,
    prevent_inlining,
    range_coverage_mask,
    distinct_pairs,
    hash_values,
    limit_arrow_batches,
    lists_of,
    map_texts,
    factorize,
    factorize_pairs,
    bounds_to_list_indices,
    concat_ranges,
    find_true_runs,
    splitmix64,
    duplicate_mask,
    repartition_if_few_files,
    make_struct_array,
    sum_per_list,
)
from jobsift.operators.partitioning import skew_join
from jobsift.sources.scratch import materialize

_EDIT_ARROW_TYPE = pa.struct(
    {
        "text": pa.binary(),
        "spans": pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()})),
        "n_removed_words": pa.int64(),
    }
)
_EDIT_SCHEMA = (
    "struct<text:binary, spans:array<struct<start:int, end:int>>, n_removed_words:long>"
)
# Parallel arrays take half the shuffle space of an array of structs.
_DIGESTS_SCHEMA = (
    "struct<high:array<long>, low:array<long>, unit:array<int>, context:array<int>>"
)
_BOUNDARIES_SCHEMA = (
    "array<struct<high:long, low:long, unit:long, start:long, kept:boolean,"
    " before:array<long>, after:array<long>>>"
)
_DEDUP_RESULT_SCHEMA = (
    f"struct<borders:{_BOUNDARIES_SCHEMA}, is_pending:boolean, edit:{_EDIT_SCHEMA}>"
)


@dataclass(frozen=True)
class DedupUnitConfig:
    """Define the units to compare. Case, Unicode compatibility forms and whitespace are ignored.

    ``line_breaks`` is the number of line breaks that ends a unit: 1 for lines, 2 for paragraphs.
    Every unit with at least one word is compared, since boilerplate is often only a few words long.

    Line matching misses a passage pasted into the middle of a line, so shingles of
    ``passage_words`` words are also units. Their start positions are content-defined, with at least
    one every ``passage_step`` words (winnowing; Schleimer et al., 2003). This detects any duplicate
    of ``passage_words + passage_step + 1`` words. Its ends lie less than one step beyond its
    outermost shingles and are located by comparing word by word with the context of the kept
    shingles. Set ``passage_words=None`` to compare only whole lines or paragraphs.
    """

    line_breaks: int = 1
    passage_words: int | None = 24
    passage_step: int = 12


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with duplicate lines and passages removed, and the removed spans."""
    limit_arrow_batches(spark)
    docs = spark.read.schema("doc_id long, text string").parquet(
        f"{data_dir}/documents.parquet"
    )
    return find_duplicate_spans(repartition_if_few_files(docs))


def find_duplicate_spans(
    docs: DataFrame,
    rule: DedupUnitConfig = DedupUnitConfig(),
    rank: Column | None = None,
) -> DataFrame:
    """Return each row's ``doc_id``, deduplicated ``text`` and removed spans.

    ``removed_spans`` holds zero-based, end-exclusive code point offsets into the original text;
    ``n_removed_chars`` and ``n_removed_words`` are their totals. Occurrences are ordered by
    document (``rank``, then ID, nulls first) and then by position within the document. Identical
    shingles that overlap, as in a run of zeros, count as one occurrence and are kept or removed
    together. A removed span is never extended into the occurrence it duplicates.

    Null and empty texts are unchanged, and long texts are not truncated. Rows with the same ID and
    text are treated as one document and get the same result. Different texts with the same ID are
    ordered by hash. Empty input returns no rows.
    """
    edited = _with_edits(docs, struct("doc_id", "text"), rule, rank)
    lengths = transform("edit.spans", lambda span: span["end"] - span["start"])
    return edited.select(
        "row.doc_id",
        _edited_text().alias("text"),
        col("edit.spans").alias("removed_spans"),
        aggregate(lengths, lit(0).cast("long"), lambda a, b: a + b).alias(
            "n_removed_chars"
        ),
        "edit.n_removed_words",
    )


def remove_duplicate_spans(
    docs: DataFrame,
    rule: DedupUnitConfig = DedupUnitConfig(),
    rank: Column | None = None,
) -> DataFrame:
    """Remove the spans found by ``find_duplicate_spans`` and drop fully duplicated rows."""
    edited = _with_edits(docs, struct("*"), rule, rank)
    kept = edited.where(col("edit.text").isNull() | (F.length("edit.text") > 0))
    return kept.select(
        col("row").withField("text", _edited_text()).alias("row")
    ).select("row.*")


class DedupUnits:
    """The deduplication units of a batch of texts, stored as word ranges sorted by position."""

    def __init__(self, texts: Texts, rule: DedupUnitConfig):
        self._texts = texts
        self._words = texts.split()
        self._rule = rule
        vocabulary, token_ids = self._words.values.distinct()
        self._hashes = hash_values(list(map(_normalize_word, vocabulary.to_list())))[
            token_ids
        ]
        ranges = [
            self._lines(rule),
            *(self._passages(rule) if rule.passage_words else []),
        ]
        starts, ends = np.hstack(ranges)
        has_words = ends > starts
        self.starts, self.ends = distinct_pairs(starts[has_words], ends[has_words])
        self.bounds = np.searchsorted(self.starts, self._words.bounds)

    def digests(self) -> pa.Array:
        """Return the 128-bit digest and context hash of each unit, grouped by text.

        ``unit`` is the index of the first unit in the text with that digest.
        """
        hashes = memoryview(self._hashes)
        ctx_starts, ctx_ends = self._surroundings()
        spans = zip(
            ctx_starts.tolist(), ctx_ends.tolist(), (self.starts - ctx_starts).tolist()
        )
        contexts = [
            xxh32_intdigest(hashes[start:end], offset) for start, end, offset in spans
        ]
        high, low = self._digests(self.starts, self.ends)
        context = np.array(contexts, np.uint32).view(np.int32)
        rows = bounds_to_list_indices(self.bounds)
        codes = factorize_pairs(rows, factorize(high ^ low))
        unit = (
            np.flatnonzero(~duplicate_mask(codes))[codes] - self.bounds[rows]
        ).astype(np.int32)
        fields = {"high": high, "low": low, "unit": unit, "context": context}
        return make_struct_array(
            **{name: lists_of(self.bounds, field) for name, field in fields.items()}
        )

    def reviews(self, first_units: pa.Array, varied_units: pa.Array) -> pa.Array:
        """Return each text's ``borders`` and, unless ``is_pending`` is set, its final ``edit``.

        ``borders`` holds the boundary shingles, near which a duplicate span may end: duplicates
        near a word that would be kept, and ``varied_units``, the first occurrences that also appear
        in a different context. A text with a duplicate boundary shingle is pending, since the
        removed span may need to be extended.
        """
        is_dup = self._lost(first_units)
        rows = bounds_to_list_indices(self.bounds)
        n_kept = lengths_to_bounds(
            ~range_coverage_mask(
                self.starts[is_dup], self.ends[is_dup], len(self._words)
            )
        )
        ctx_starts, ctx_ends = self._surroundings()
        is_boundary = np.where(
            is_dup, n_kept[ctx_ends] > n_kept[ctx_starts], self._among(varied_units)
        )
        is_pending = sum_per_list(is_boundary & is_dup, self.bounds) > 0
        is_removable = is_dup & ~is_pending[rows]
        return make_struct_array(
            borders=self._borders(np.flatnonzero(is_boundary), is_dup),
            is_pending=is_pending,
            edit=self._without(self.starts[is_removable], self.ends[is_removable]),
        )

    def edits(self, first_units: pa.Array, extensions: pa.Array) -> pa.Array:
        """Remove every unit that is not part of an occurrence in its text's ``first_units``.

        ``extensions`` gives the number of extra words to remove ``before`` and ``after`` a
        ``unit``.
        """
        starts = self.starts.copy()
        ends = self.ends.copy()
        flattened = extensions.flatten()
        rows = pc.list_parent_indices(extensions).to_numpy()
        unit_indices = self.bounds[rows] + flattened.field("unit").to_numpy()
        starts[unit_indices] -= flattened.field("before").to_numpy()
        ends[unit_indices] += flattened.field("after").to_numpy()
        is_dup = self._lost(first_units)
        return self._without(starts[is_dup], ends[is_dup])

    def _borders(self, indices: np.ndarray, is_dup: np.ndarray) -> pa.Array:
        """Return each text's units at ``indices`` with their context word hashes, nearest first."""
        ctx_starts, ctx_ends = self._surroundings()
        starts = self.starts[indices]
        ends = self.ends[indices]
        hashes = self._hashes.view(np.int64)
        n_before = starts - ctx_starts[indices]
        n_after = ctx_ends[indices] - ends
        (high, low), rows = (
            self._digests(starts, ends),
            bounds_to_list_indices(self.bounds)[indices],
        )
        boundaries = make_struct_array(
            high=high,
            low=low,
            unit=indices - self.bounds[rows],
            start=starts - self._words.bounds[rows],
            kept=~is_dup[indices],
            before=lists_of(
                lengths_to_bounds(n_before),
                hashes[-concat_ranges(1 - starts, n_before)],
            ),
            after=lists_of(
                lengths_to_bounds(n_after), hashes[concat_ranges(ends, n_after)]
            ),
        )
        return lists_of(np.searchsorted(indices, self.bounds), boundaries)

    def _without(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Build one edit per text that removes the given word ranges."""
        run_starts, run_ends = find_true_runs(
            range_coverage_mask(starts, ends, len(self._words)), self._words.bounds
        )
        runs = list(zip(run_starts.tolist(), run_ends.tolist()))
        bounds = np.searchsorted(run_starts, self._words.bounds).tolist()
        edits = [
            self._edit(row, runs[bounds[row] : bounds[row + 1]])
            for row in range(len(bounds) - 1)
        ]
        return pa.array(edits, _EDIT_ARROW_TYPE)

    def _digests(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the high and low 64 bits of the digest of each word range."""
        hashes = memoryview(self._hashes)
        spans = zip(starts.tolist(), ends.tolist())
        digest_bytes = b"".join(
            [xxh3_128_digest(hashes[start:end]) for start, end in spans]
        )
        return np.frombuffer(digest_bytes, np.int64).reshape(-1, 2).T

    def _lost(self, first_units: pa.Array) -> np.ndarray:
        """Flag duplicate units. A unit overlapping an identical earlier one inherits its flag."""
        is_dup = ~self._among(first_units)
        n_removed = lengths_to_bounds(
            range_coverage_mask(
                self.starts[is_dup], self.ends[is_dup], len(self._words)
            )
        )
        affected = np.flatnonzero(n_removed[self.ends] > n_removed[self.starts])
        digests = self._digests(self.starts[affected], self.ends[affected])
        order = np.lexsort(digests)
        affected = affected[order]
        is_group_start = np.ones(len(order), bool)
        is_disjoint = self.starts[affected[1:]] >= self.ends[affected[:-1]]
        is_group_start[1:] = is_disjoint | np.diff(digests[:, order]).any(axis=0)
        is_dup[affected] = is_dup[affected[is_group_start]][
            np.cumsum(is_group_start) - 1
        ]
        return is_dup

    def _among(self, unit_indices: pa.Array) -> np.ndarray:
        """Return a mask of the units listed in their text's ``unit_indices``."""
        mask = np.zeros(len(self.starts), bool)
        rows = pc.list_parent_indices(unit_indices).to_numpy()
        mask[self.bounds[rows] + unit_indices.flatten().to_numpy()] = True
        return mask

    def _surroundings(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each unit's context window, padding shingles by one step within their text."""
        rows = bounds_to_list_indices(self.bounds)
        bounds = self._words.bounds
        is_shingle = self.ends - self.starts == (self._rule.passage_words or 0)
        padding = np.where(is_shingle, self._rule.passage_step, 0)
        ctx_starts = np.maximum(self.starts - padding, bounds[rows])
        return ctx_starts, np.minimum(self.ends + padding, bounds[rows + 1])

    def _lines(self, rule: DedupUnitConfig) -> np.ndarray:
        line_feeds = np.flatnonzero(self._texts.data == ord("\n"))
        n_breaks_before = np.bincount(np.searchsorted(self._words.starts, line_feeds))
        bounds = np.union1d(
            np.flatnonzero(n_breaks_before >= rule.line_breaks), self._words.bounds
        )
        return np.stack([bounds[:-1], bounds[1:]])

    def _passages(self, rule: DedupUnitConfig) -> list[np.ndarray]:
        """Return winnowed shingles plus each text's first and last, so full copies are removed."""
        length = rule.passage_words
        step = rule.passage_step
        text_starts = self._words.bounds[:-1]
        text_ends = self._words.bounds[1:]
        ranges = [
            np.stack([text_starts, np.minimum(text_starts + length, text_ends)]),
            np.stack([np.maximum(text_ends - length, text_starts), text_ends]),
        ]
        lookahead = max(length, 3) + step - 2
        if len(self._words) > lookahead:
            hashes = self._hashes
            rows = bounds_to_list_indices(self._words.bounds)
            trigram_hashes = (
                splitmix64(splitmix64(hashes[:-2]) + hashes[1:-1]) + hashes[2:]
            )
            window_starts = np.flatnonzero(rows[:-lookahead] == rows[lookahead:])
            min_offsets = sliding_window_view(
                (trigram_hashes >> 48).astype(np.uint16), step
            ).argmin(axis=1)
            starts = np.flatnonzero(
                np.bincount(window_starts + min_offsets[window_starts])
            )
            ranges.append(np.stack([starts, starts + length]))
        return ranges

    def _edit(self, row: int, runs: list[tuple[int, int]]) -> dict:
        """Remove each run of words and the whitespace on the side with fewer line breaks."""
        if not runs:
            return {"text": None, "spans": [], "n_removed_words": 0}
        words, data = self._words, self._texts.data
        position, text_end = self._texts.bounds[row : row + 2]
        kept_chunks, spans, offset = [], [], 0
        for first, stop in runs:
            is_first = first == words.bounds[row]
            is_last = stop == words.bounds[row + 1]
            start = position if is_first else words.ends[first - 1]
            end = text_end if is_last else words.starts[stop]
            if not is_first and not is_last:
                before = data[start : words.starts[first]]
                after = data[words.ends[stop - 1] : end]
                if before.tobytes().count(b"\n") >= after.tobytes().count(b"\n"):
                    start += len(before)
                else:
                    end -= len(after)
            kept_chunks.append(data[position:start].tobytes())
            span_start = offset + _count_code_points(kept_chunks[-1])
            position = end
            offset = span_start + _count_code_points(data[start:end].tobytes())
            spans.append({"start": span_start, "end": offset})
        return {
            "text": b"".join(kept_chunks) + data[position:text_end].tobytes(),
            "spans": spans,
            "n_removed_words": sum(stop - first for first, stop in runs),
        }


def _with_edits(
    docs: DataFrame, row: Column, rule: DedupUnitConfig, rank: Column | None
) -> DataFrame:
    """Return ``row`` and its ``edit`` for each row of ``docs``."""
    doc_key = struct("doc_id", F.hash("text").alias("version")).alias("owner")
    doc_order = _rank_documents(docs, doc_key, lit(0) if rank is None else rank)
    with _eager_shuffle_cleanup(docs.sparkSession):
        first_units = materialize(
            _find_first_occurrences(docs, doc_key, doc_order, rule), "repeat-winners"
        )
        joined = docs.select(doc_key, row.alias("row")).join(
            first_units.hint("merge"), "owner", "left"
        )
        results = materialize(_resolve_duplicate_units(joined, rule), "repeat-reviews")
    boundaries = materialize(
        results.select("owner", inline("borders")), "repeat-borders"
    )
    edit = map_texts(
        lambda texts, kept, extensions: DedupUnits(texts, rule).edits(kept, extensions),
        _EDIT_SCHEMA,
        col("pending.text"),
        col("winners"),
        col("extensions"),
    )
    extended = (
        results.where(col("is_pending"))
        .join(_compute_match_extensions(boundaries, rule), "owner", "left")
        .select(col("pending").alias("row"), prevent_inlining(edit).alias("edit"))
    )
    resolved = results.where(~col("is_pending")).select(
        col("settled").alias("row"), "edit"
    )
    return extended.union(resolved)


def _find_first_occurrences(
    docs: DataFrame, doc_key: Column, doc_order: DataFrame, rule: DedupUnitConfig
) -> DataFrame:
    """Find each document's first-occurrence units (``winners``).

    ``varied`` is the subset that also appears in a different context.
    """
    digests = map_texts(
        lambda texts: DedupUnits(texts, rule).digests(), _DIGESTS_SCHEMA, col("text")
    )
    return (
        docs.select(doc_key, prevent_inlining(digests).alias("digests"))
        .join(doc_order, "owner")
        .select("number", "digests.*")
        .select("number", inline(arrays_zip("high", "low", "unit", "context")))
        .groupBy("high", "low")
        .agg(
            F.min("number").alias("number"),
            min_by("unit", "number").alias("unit"),
            (F.min("context") != F.max("context")).alias("is_varied"),
        )
        .groupBy("number")
        .agg(
            collect_list("unit").alias("winners"),
            collect_list(when(col("is_varied"), col("unit"))).alias("varied"),
        )
        .join(doc_order, "number")
    )


def _resolve_duplicate_units(joined: DataFrame, rule: DedupUnitConfig) -> DataFrame:
    """Return each row's ``borders``, and the row as ``settled`` with its ``edit`` or ``pending``.

    Each text is stored once, in a column that only one downstream step reads.
    """
    result = map_texts(
        lambda texts, kept, varied: DedupUnits(texts, rule).reviews(kept, varied),
        _DEDUP_RESULT_SCHEMA,
        col("row.text"),
        col("winners"),
        col("varied"),
    )
    is_pending = col("review.is_pending")
    unedited_text = when(isnull("review.edit.text"), col("row.text"))
    return joined.select("*", prevent_inlining(result).alias("review")).select(
        "owner",
        "review.*",
        when(~is_pending, col("row").withField("text", unedited_text)).alias("settled"),
        when(is_pending, col("row")).alias("pending"),
        when(is_pending, col("winners")).alias("winners"),
    )


def _compute_match_extensions(
    boundaries: DataFrame, rule: DedupUnitConfig
) -> DataFrame:
    """Count context words each duplicate boundary shares with its original, per ``owner``."""
    originals = boundaries.where(col("kept")).select(
        "high", "low", struct("owner", "start", "before", "after").alias("original")
    )
    gap = col("start") - col("original.start") - (rule.passage_words or 0)
    max_before = when(col("owner") == col("original.owner"), gap)
    extension = struct(
        "unit",
        least(
            _common_prefix_length(col("before"), col("original.before")), max_before
        ).alias("before"),
        _common_prefix_length(col("after"), col("original.after")).alias("after"),
    )
    return (
        skew_join(boundaries.where(~col("kept")), originals, ["high", "low"], "owner")
        .groupBy("owner")
        .agg(collect_set(extension).alias("extensions"))
    )


def _rank_documents(docs: DataFrame, doc_key: Column, rank: Column) -> DataFrame:
    """Assign each distinct document key an increasing ``number``, ordered by rank and then key."""
    ranks = docs.select(doc_key, struct(rank).alias("rank"))
    ranked = (
        ranks.groupBy("owner").agg(F.min("rank").alias("rank")).orderBy("rank", "owner")
    )
    doc_order = ranked.select("owner", monotonically_increasing_id().alias("number"))
    return materialize(doc_order, "document-numbers").hint("merge")


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete the shuffle files of each query in the block as soon as it finishes.

    The files are as large as the corpus and would otherwise accumulate until garbage collection.
    """
    config_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    previous_value = spark.conf.get(config_key)
    spark.conf.set(config_key, True)
    try:
        yield
    finally:
        spark.conf.set(config_key, previous_value)


def _common_prefix_length(left: Column, right: Column) -> Column:
    """Return the length of the common prefix of two arrays."""
    is_equal = zip_with(left, right, lambda x, y: x.eqNullSafe(y))
    return array_position(array_append(is_equal, False), False) - 1


def _edited_text() -> Column:
    return coalesce(col("edit.text").cast("string"), "row.text")


def _normalize_word(word: bytes) -> bytes:
    if word.isascii():
        return word.lower()
    return (
        unicodedata.normalize("NFKC", word.decode(errors="replace")).casefold().encode()
    )


def _count_code_points(content: bytes) -> int:
    return len(content.decode(errors="replace"))


def main() -> None:
    """Write the texts without their repeats to a new folder."""
    parser = ArgumentParser(description=main.__doc__)
    parser.add_argument("data_dir", help="the folder with documents.parquet")
    parser.add_argument("output", help="the folder to write")
    args = parser.parse_args()
    builder = SparkSession.builder.appName("line-dedup").config(
        "spark.ui.enabled", "false"
    )
    spark = builder.getOrCreate()
    texts_without_repeats(spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
