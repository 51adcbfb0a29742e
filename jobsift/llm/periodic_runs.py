"""Detect and collapse periodic runs (tandem repeats) in text.

Generation loops, stuck scrapers and filler text all produce a *run*: a maximal sequence of
consecutive words that spans at least twice its smallest period. Words are split on ASCII
whitespace and compared exactly.

Each run ends in a *branching square*: a sequence that occurs twice in a row, followed by a word
that breaks the pattern. Each task finds these with an enhanced suffix array (Stoye and Gusfield,
2002; Abouelhoda, Kurtz and Ohlebusch, 2004) and left-rotates them to the start of their runs. This
takes O(n log n) steps for n words, regardless of the period, and requires no shuffle.
"""

from argparse import ArgumentParser
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_position,
    coalesce,
    col,
    floor,
    format_string,
    get,
    isnull,
    lit,
    regexp_replace,
    sha2,
    size,
    struct,
    transform,
    trim,
    when,
)

from jobsift.llm.batches import (
    Texts,
    lengths_to_bounds,
    prevent_inlining,
    range_coverage_mask,
    limit_arrow_batches,
    lists_of,
    map_texts,
    factorize_pairs,
    bounds_to_list_indices,
    concat_ranges,
    repartition_if_few_files,
    make_struct_array,
    sum_per_list,
)

MIN_RUN_WORDS = 12

# Maximum number of suffixes or words per array operation. Limits memory without affecting results.
_BLOCK = 1 << 20

_RUNS_SCHEMA = (
    "struct<n_words: long, runs: array<struct<start: long, length: long, period: long>>,"
    " n_dropped_words: long, text: binary>"
)


def find_runs(docs: DataFrame, min_words: int = MIN_RUN_WORDS) -> DataFrame:
    """Find and collapse the runs of at least ``min_words`` words in each row of ``docs``.

    Returns ``doc_id``, ``n_words``, ``runs`` (``start``, ``length`` and ``period`` in words, sorted
    by start and then period), ``n_dropped_words`` and the collapsed ``text``. A word is dropped,
    along with its preceding whitespace, if it falls in any run after that run's first period.

    Null and empty texts have no runs and are unchanged; long texts are not truncated. Rows with a
    null or duplicate ``doc_id`` are processed independently. Empty input returns no rows.
    """
    runs_df = docs.select(
        "doc_id", isnull("text").alias("is_null"), _runs_column(min_words)
    )
    return runs_df.select(
        "doc_id",
        "found.n_words",
        "found.runs",
        "found.n_dropped_words",
        when(~col("is_null"), col("found.text").cast("string")).alias("text"),
    )


def collapse_runs(docs: DataFrame, min_words: int = MIN_RUN_WORDS) -> DataFrame:
    """Return all rows and columns of ``docs``, with ``text`` collapsed as in ``find_runs``."""
    runs_df = docs.select(struct("*").alias("row"), _runs_column(min_words))
    text = when(col("row.text").isNotNull(), col("found.text").cast("string"))
    return runs_df.select(col("row").withField("text", text).alias("row")).select(
        "row.*"
    )


def build_run_report(docs: DataFrame, min_words: int = MIN_RUN_WORDS) -> DataFrame:
    """Build a corpus audit report with one summary row per ``find_runs`` result.

    Includes ``doc_id`` and ``n_runs``; the ``start``, ``length``, ``period`` and ``exponent_milli``
    (repetitions in thousandths) of the longest run (earliest on ties, null if there are no runs);
    ``runs_sha256``, the hash of one ``start,length,period`` line per run; and ``collapsed_sha256``,
    the hash of the remaining words joined by single spaces.
    """
    runs = col("runs")
    longest = get(
        runs, (array_position(runs.length, array_max(runs.length)) - 1).cast("int")
    )
    lines = transform(
        runs, lambda r: format_string("%d,%d,%d\n", r.start, r.length, r.period)
    )
    # Single spaces need no replacement, so the regex rarely matches in ordinary prose.
    normalized = regexp_replace(coalesce("text", lit("")), r"[ \t-\r]{2,}|[\t-\r]", " ")
    runs_df = find_runs(docs, min_words).withColumn("longest", longest)
    return runs_df.select(
        "doc_id",
        size(runs).cast("long").alias("n_runs"),
        "longest.*",
        floor(1000 * col("longest.length") / col("longest.period")).alias(
            "exponent_milli"
        ),
        sha2(array_join(lines, ""), 256).alias("runs_sha256"),
        sha2(trim(normalized), 256).alias("collapsed_sha256"),
        "n_words",
        "n_dropped_words",
    )


class EnhancedSuffixArray:
    """Suffix array (``suffixes``), inverse (``ranks``) and ``lcp`` array of non-negative integers.

    ``lcp[k]`` is the length of the longest common prefix of the suffixes ranked ``k - 1`` and ``k``.
    An *LCP interval* of depth d is a maximal range of ranks whose suffixes share a length-d prefix.
    """

    def __init__(self, symbols: np.ndarray):
        # The zero sentinel terminates every comparison, including backward scans that hit index -1.
        self.symbols = np.append(symbols + 1, 0)
        self.suffixes, self.ranks = _build_suffix_array(self.symbols)
        self.lcp = self._shared_prefixes()

    def runs(self) -> np.ndarray:
        """Return the starts, ends and smallest periods of all runs as a three-row array.

        Among squares with the same end, the shortest is rotated first. Squares that fit inside its
        run are multiples of its period and are merged into it. O(log n) others can share that end.
        """
        ends, periods = self.branching_squares()
        order = np.lexsort((periods, ends))
        ends = ends[order]
        periods = periods[order]
        results = [np.zeros((3, 0), np.int64)]
        while len(ends):
            is_shortest = np.diff(ends, prepend=-1) != 0
            end = ends[is_shortest]
            period = periods[is_shortest]
            length = 2 * period + self._agreeing(
                end - 2 * period - 1, end - period - 1, -1
            )
            results.append(np.stack([end - length, end, period]))
            is_longer = 2 * periods > length[np.cumsum(is_shortest) - 1]
            ends = ends[is_longer]
            periods = periods[is_longer]
        return np.hstack(results)

    def branching_squares(self) -> np.ndarray:
        """Return the ends and periods of all branching squares as a two-row array.

        The halves of a square start two suffixes in different children of an LCP interval whose
        depth equals the period. At least one is outside the largest child, so only the smaller
        children are checked for a match, one period forward and one period back. Each suffix
        belongs to at most log2(n) smaller children.
        """
        results = [np.zeros((2, 0), np.int64)]
        for (
            suffix,
            depth,
            interval,
            child,
            largest,
        ) in self._suffixes_of_smaller_children():
            next_rank = self.ranks[suffix + depth]
            prev_rank = self.ranks[np.maximum(suffix - depth, -1)]
            is_first_half = _in_range(next_rank, interval) & ~_in_range(
                next_rank, child
            )
            is_second_half = _in_range(prev_rank, largest)
            results.append(
                np.stack(
                    [
                        suffix[is_first_half] + 2 * depth[is_first_half],
                        depth[is_first_half],
                    ]
                )
            )
            results.append(
                np.stack(
                    [
                        suffix[is_second_half] + depth[is_second_half],
                        depth[is_second_half],
                    ]
                )
            )
        return np.hstack(results)

    def _suffixes_of_smaller_children(self) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield suffix blocks with depths and rank ranges of interval, child and largest child."""
        # Each positive LCP value separates two children of the enclosing interval of that depth.
        splits = np.flatnonzero(self.lcp)
        last = len(self.lcp) - 1
        if not len(splits):
            return
        starts = _find_previous_smaller(self.lcp, splits)
        stops = last - _find_previous_smaller(self.lcp[::-1], last - splits)
        order = np.argsort(starts * (last + 1) + stops, kind="stable")
        splits = splits[order]
        intervals = np.stack([starts[order], stops[order]])
        group_starts = np.flatnonzero(np.diff(intervals, prepend=-1).any(axis=0))
        intervals = intervals[:, group_starts]
        depths = self.lcp[splits[group_starts]]
        group_ends = np.append(group_starts[1:], len(splits))
        children = np.stack(
            [
                np.insert(splits, group_starts, intervals[0]),
                np.insert(splits, group_ends, intervals[1]),
            ]
        )
        child_bounds = lengths_to_bounds(group_ends - group_starts + 1)
        sizes = children[1] - children[0]
        size_keys = sizes * len(sizes) + np.arange(len(sizes))
        largest = np.maximum.reduceat(size_keys, child_bounds[:-1]) % len(sizes)
        parents = bounds_to_list_indices(child_bounds)
        smaller = np.delete(np.arange(len(sizes)), largest)
        block_starts = np.flatnonzero(np.diff(np.cumsum(sizes[smaller]) // _BLOCK)) + 1
        for block in np.split(smaller, block_starts):
            child = np.repeat(block, sizes[block])
            parent = parents[child]
            yield (
                self.suffixes[concat_ranges(children[0, block], sizes[block])],
                depths[parent],
                intervals.take(parent, axis=1),
                children.take(child, axis=1),
                children.take(largest[parent], axis=1),
            )

    def _shared_prefixes(self) -> np.ndarray:
        """Build the LCP array, zero at both ends (Kärkkäinen, Manzini and Puglisi, 2009).

        If a suffix and its predecessor in rank order are preceded by the same symbol, their LCP is
        one less than that of the two longer suffixes. Only the irreducible pairs are compared.
        """
        positions = np.arange(len(self.symbols))
        predecessors = self.suffixes[self.ranks - 1]
        irreducible = np.flatnonzero(
            self.symbols[positions - 1] != self.symbols[predecessors - 1]
        )
        irreducible = irreducible[self.ranks[irreducible] > 0]
        match_ends = positions.copy()
        match_ends[irreducible] += self._agreeing(
            irreducible, predecessors[irreducible], 1
        )
        return np.append(
            (np.maximum.accumulate(match_ends) - positions)[self.suffixes], 0
        )

    def _agreeing(self, left: np.ndarray, right: np.ndarray, step: int) -> np.ndarray:
        """Return the match length for each pair of distinct positions, advancing by ``step``."""
        lengths = np.zeros(len(left), np.int64)
        last = len(self.symbols) - 1
        active, width = np.flatnonzero(self.symbols[left] == self.symbols[right]), 1
        lengths[active] = 1
        while len(active):
            offsets = step * (lengths[active, None] + np.arange(width))
            left_idx, right_idx = (
                np.clip(pos[active, None] + offsets, -1, last) for pos in (left, right)
            )
            mismatches = self.symbols[left_idx] != self.symbols[right_idx]
            has_mismatch = mismatches.any(axis=1)
            lengths[active] += np.where(has_mismatch, mismatches.argmax(axis=1), width)
            active = active[~has_mismatch]
            width = min(2 * width, _BLOCK // (len(active) + 1) + 1)
        return lengths


def _runs_column(min_words: int) -> Column:
    result = map_texts(
        lambda texts: _collapse_runs_batch(texts, min_words), _RUNS_SCHEMA, col("text")
    )
    return prevent_inlining(result).alias("found")


def _collapse_runs_batch(texts: Texts, min_words: int) -> pa.Array:
    words = texts.split()
    # Assign disjoint symbols per text so the batch shares one suffix array and no run spans texts.
    symbols = factorize_pairs(
        bounds_to_list_indices(words.bounds), words.values.distinct()[1]
    )
    runs = EnhancedSuffixArray(symbols).runs()
    runs = runs[:, runs[1] - runs[0] >= min_words]
    starts, ends, periods = runs[:, np.lexsort((runs[2], runs[0]))]
    keep_mask = ~range_coverage_mask(
        words.ends[starts + periods - 1], words.ends[ends - 1], len(texts.data)
    )
    collapsed = Texts(
        texts.data[keep_mask], lengths_to_bounds(sum_per_list(keep_mask, texts.bounds))
    )
    run_bounds = np.searchsorted(starts, words.bounds)
    local_starts = starts - words.bounds[bounds_to_list_indices(run_bounds)]
    return make_struct_array(
        n_words=np.diff(words.bounds),
        runs=lists_of(
            run_bounds,
            make_struct_array(start=local_starts, length=ends - starts, period=periods),
        ),
        n_dropped_words=sum_per_list(
            range_coverage_mask(starts + periods, ends, len(words)), words.bounds
        ),
        text=collapsed.to_arrow().cast(pa.binary()),
    )


def _build_suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes by prefix doubling, re-sorting only ties (Larsson and Sadakane, 2007)."""
    suffixes = np.arange(len(symbols))
    ranks = np.zeros(len(symbols), np.int64)
    tied, keys, width = suffixes.copy(), symbols, 1
    while len(tied):
        order = np.argsort(keys)
        positions = suffixes[tied] = suffixes[tied][order]
        is_group_start = np.diff(keys[order], prepend=-1, append=-1) != 0
        ranks[positions] = np.maximum.accumulate(tied * is_group_start[:-1])
        is_tied = ~(is_group_start[:-1] & is_group_start[1:])
        tied = tied[is_tied]
        positions = positions[is_tied]
        keys = ranks[positions] * len(symbols) + ranks[positions + width]
        width = 2 * width
    return suffixes, ranks


def _find_previous_smaller(values: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the index of the previous smaller value for each of ``positions``. One must exist.

    The search ascends a tree of block minima (block sizes 1, 2, 4, ...), then descends to the match.
    """
    thresholds = values[positions]
    active = np.arange(len(positions))
    blocks = positions.copy()
    levels = []
    minima = values
    while len(active):
        in_prev_block = minima[blocks[active] - 1] < thresholds[active]
        levels.append((minima, active[in_prev_block]))
        blocks[active[in_prev_block]] -= 1
        active = active[~in_prev_block]
        blocks[active] //= 2
        minima = np.minimum(minima[:-1:2], minima[1::2])
    for minima, matched in reversed(levels):
        right_child = 2 * blocks[active] + 1
        blocks[active] = right_child - (minima[right_child] >= thresholds[active])
        active = np.concatenate([active, matched])
    return blocks


def _in_range(ranks: np.ndarray, spans: np.ndarray) -> np.ndarray:
    return (spans[0] <= ranks) & (ranks < spans[1])


def main() -> None:
    """Write each document's runs and collapsed text to a new folder."""
    parser = ArgumentParser(description=main.__doc__)
    parser.add_argument("data_dir", help="the folder with documents.parquet")
    parser.add_argument("output", help="the folder to write")
    parser.add_argument(
        "--min-words", type=int, default=MIN_RUN_WORDS, help="the shortest run"
    )
    args = parser.parse_args()
    builder = SparkSession.builder.appName("periodic-runs").config(
        "spark.ui.enabled", "false"
    )
    spark = builder.getOrCreate()
    limit_arrow_batches(spark)
    docs = repartition_if_few_files(
        spark.read.parquet(f"{args.data_dir}/documents.parquet")
    )
    find_runs(docs, args.min_words).write.parquet(args.output)


if __name__ == "__main__":
    main()
