"""Detect license names and license text in documents, and filter a corpus by license.

Each template in ``license_templates`` is compiled to a word-level automaton. A span matches only if
it contains all required text exactly, so a license with one word changed does not match the
original. Words are runs of ASCII letters, ASCII digits and non-ASCII characters, with A-Z
lowercased. The corpus is scanned once, without a shuffle.

License text from web pages and word processors often contains curly quotes, long dashes, bullets
and no-break spaces. The automata treat these as punctuation, even in the middle of a word.
"""

import re
from argparse import ArgumentParser
from collections import defaultdict
from collections.abc import Callable, Collection, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    count,
    explode_outer,
    lit,
    size,
    sort_array,
    struct,
)

from jobsift.llm.batches import (
    Texts,
    Words,
    build_byte_mask,
    prevent_inlining,
    limit_arrow_batches,
    lists_of,
    map_texts,
    bounds_to_list_indices,
    concat_ranges,
    remembering,
    make_struct_array,
)
from jobsift.llm.license_templates import KEY_PHRASES, TEMPLATES, LicenseTemplate

# The number of exactly matched template words that gives a score of 0.5.
SCORE_MIDPOINT_WORDS = 4

_SEPARATOR_MASK = build_byte_mask(
    [*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)]
)
_LOWERCASE_TABLE = np.frombuffer(bytes(range(256)).lower(), np.uint8)
# Unicode punctuation: Latin-1 punctuation, spaces and symbols, the General Punctuation block, the
# trademark and minus signs, geometric shapes used as bullets, and two additional space characters.
_PUNCTUATION_CODE_POINTS = [
    *(code for code in range(0xA0, 0xC0) if not chr(code).isalnum()),
    *range(0x2000, 0x2070),
    *(0x2122, 0x2212),
    *range(0x25A0, 0x2600),
    *(0x3000, 0xFEFF),
]
_TAG_PATTERN = re.compile(r'<<(beginOptional|endOptional|var)((?:;\s*\w+="[^"]*")*)>>')
_UNLIMITED = 2**40
_START_STATE = -1

_SCAN_SCHEMA = (
    "struct<n_words: long, matches: array<struct<template: string, label: string, first_word: long,"
    " n_words: long, n_exact_words: long, start: long, end: long, is_typeset: boolean>>>"
)


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's licenses and the count and positions of exact key phrase matches."""
    limit_arrow_batches(spark)
    docs = spark.read.schema("doc_id long, text string").parquet(
        f"{data_dir}/documents.parquet"
    )
    key_phrases = [template.name for template in KEY_PHRASES]
    base = F.filter(
        "matches", lambda match: match.template.isin(key_phrases) & ~match.is_typeset
    )
    return (
        scan_licenses(docs)
        .withColumn("base", base)
        .select(
            "doc_id",
            "n_words",
            size("base").cast("long").alias("n_base"),
            array_min("base.first_word").alias("first_word"),
            array_max("base.first_word").alias("last_word"),
            array_join(_labels(col("base")), ",").alias("base_labels"),
            array_join("labels", ",").alias("labels"),
            "score",
        )
    )


def scan_licenses(
    docs: DataFrame, templates: Sequence[LicenseTemplate] = TEMPLATES
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``matches``, ``labels`` and ``score`` for each input row.

    Each match has a ``template`` and ``label``, a zero-based ``first_word`` index, a length
    ``n_words``, the number of literal template words matched (``n_exact_words``), and ``start`` and
    ``end`` offsets in code points. ``is_typeset`` is true if the matched words contain Unicode
    punctuation. Matches are ordered by position and may overlap. If a template matches more than
    once at the same start, the match with the most exact words is returned. ``labels`` is distinct
    and sorted. ``score`` is 0 without a match and approaches 1 as the best match's
    ``n_exact_words`` grows.

    Null and empty texts have zero words, and long texts are not truncated. Rows with a null or
    duplicate ``doc_id`` each get their own result. Empty input returns no rows.
    """
    scanned = docs.select("doc_id", _scan(templates)).select("doc_id", "scan.*")
    n_exact = coalesce(array_max("matches.n_exact_words"), lit(0))
    return scanned.withColumns(
        {
            "labels": _labels(col("matches")),
            "score": n_exact / (n_exact + SCORE_MIDPOINT_WORDS),
        }
    )


def drop_by_license(
    docs: DataFrame,
    denylist: Collection[str],
    templates: Sequence[LicenseTemplate] = TEMPLATES,
) -> DataFrame:
    """Drop the rows of ``docs`` in which ``scan_licenses`` finds any label in ``denylist``.

    Raises ``ValueError`` for a label that no template has, since it would never filter anything.
    """
    if unknown := {*denylist} - {template.label for template in templates}:
        raise ValueError(f"no template has the label {', '.join(sorted(unknown))}")
    scan = _scan([template for template in templates if template.label in denylist])
    scanned = docs.select(struct("*").alias("row"), scan)
    return scanned.where(size("scan.matches") == 0).select("row.*")


def count_licenses(
    docs: DataFrame, by: str, templates: Sequence[LicenseTemplate] = TEMPLATES
) -> DataFrame:
    """Aggregate ``n_documents`` and ``n_words`` per ``label`` and ``group`` (the ``by`` column).

    Each row is counted once per label, or under a null label if it has none.
    """
    scanned = docs.select(col(by).alias("group"), _scan(templates))
    labelled = scanned.withColumn("label", explode_outer(_labels(col("scan.matches"))))
    return labelled.groupBy("group", "label").agg(
        count("*").alias("n_documents"), F.sum("scan.n_words").alias("n_words")
    )


class Transition(NamedTuple):
    """A transition to or from ``state`` that skips ``least`` to ``most`` wildcard words."""

    state: int
    least: int = 0
    most: int = 0


class TemplateAutomaton:
    """A template compiled to a position automaton (Glushkov, 1961), one state per literal word.

    Optional regions and alternatives give a state multiple successors, all with higher indices. A
    wildcard region lets a transition skip words. Leading and trailing wildcards have no effect.
    """

    def __init__(self, markup: str):
        self.words: list[bytes] = []
        self.successors: dict[int, list[Transition]] = defaultdict(list)
        frontier, optional_stack = {Transition(_START_STATE)}, []
        for literal, tag, attributes in _parse_markup_regions(markup):
            frontier = self._add_wording(frontier, literal)
            if tag == "var":
                frontier = self._add_replaceable(frontier, attributes)
            elif tag == "beginOptional":
                optional_stack.append(frontier)
            elif tag == "endOptional":
                if not optional_stack:
                    raise ValueError("an optional region ends that never began")
                frontier = frontier | optional_stack.pop()
        self.accepting = {edge.state for edge in frontier}
        if optional_stack:
            raise ValueError("an optional region never ends")
        if _START_STATE in self.accepting:
            raise ValueError("a template needs some mandatory wording")

    def _add_wording(self, frontier: set[Transition], literal: str) -> set[Transition]:
        if "<<" in literal:
            raise ValueError(f"malformed markup in {literal.strip()!r}")
        text = Texts.of([literal])
        for word in _words(text, _find_punctuation_bytes(text)).values.to_list():
            for edge in sorted(frontier):
                self.successors[edge.state].append(edge._replace(state=len(self.words)))
            frontier = {Transition(len(self.words))}
            self.words.append(word)
        return frontier

    def _add_replaceable(
        self, frontier: set[Transition], attributes: str
    ) -> set[Transition]:
        pattern = dict(re.findall(r'(\w+)="([^"]*)"', attributes)).get("match", ".+")
        pattern = {".+": ".{1,}", ".*": ".{0,}"}.get(pattern, pattern)
        if quantifier := re.fullmatch(r"\.\{(\d+),(\d*)\}", pattern):
            min_gap = int(quantifier[1])
            max_gap = int(quantifier[2] or _UNLIMITED)
            return {
                Transition(e.state, e.least + min_gap, e.most + max_gap)
                for e in frontier
            }
        if re.search(r"[\\()\[\]{}*+?]", pattern):
            raise ValueError(
                f"{pattern!r} is neither a choice of wordings nor a number of words"
            )
        return set().union(
            *(self._add_wording(frontier, choice) for choice in pattern.split("|"))
        )


class LicenseScanner:
    """Run template automata over a batch of texts.

    A *thread* is a partial match: the positions of its last and first words, and the number of
    template words matched so far. States are processed in order, each advancing all its threads in
    one vectorized step. Threads that reach the same state and position are merged, so a state holds
    at most one thread per occurrence of its word.
    """

    def __init__(self, templates: Sequence[LicenseTemplate]):
        self._names = pa.array([template.name for template in templates], pa.string())
        self._labels = pa.array([template.label for template in templates], pa.string())
        self._automata = [TemplateAutomaton(template.markup) for template in templates]
        vocabulary = sorted(
            {word for automaton in self._automata for word in automaton.words}
        )
        self._numbers = {word: token_id for token_id, word in enumerate(vocabulary)}

    def scan(self, texts: Texts) -> pa.Array:
        """Return the word count and license matches for each text."""
        raw_words = _words(texts)
        punctuation = _find_punctuation_bytes(texts)
        words = _words(texts, punctuation) if len(punctuation) else raw_words
        vocabulary = pa.array(list(self._numbers), pa.large_binary())
        tokens = (
            pc.index_in(words.values.to_arrow(), vocabulary).fill_null(-1).to_numpy()
        )
        get_positions = remembering(
            lambda word: np.flatnonzero(tokens == self._numbers[word])
        )
        rows = bounds_to_list_indices(words.bounds)
        results = [np.zeros((4, 0), np.int64)]
        for template_id, automaton in enumerate(self._automata):
            if accepted := list(_run_automaton(automaton, get_positions, rows)):
                matches = _select_best_threads(accepted, same=1)
                results.append(
                    np.vstack([matches, np.full(matches.shape[1], template_id)])
                )
        results = np.hstack(results)
        last, first, n_exact, template_ids = results[
            :, np.argsort(results[1], kind="stable")
        ]
        continuation_bytes = np.flatnonzero(texts.data >> 6 == 0b10)

        def to_code_point_offsets(byte_offsets: np.ndarray) -> np.ndarray:
            return byte_offsets - np.searchsorted(continuation_bytes, byte_offsets)

        text_start = to_code_point_offsets(texts.bounds[rows[first]])
        raw_first, raw_last = (
            np.searchsorted(raw_words.starts, words.starts[[first, last]], "right") - 1
        )
        n_punct_before = np.searchsorted(
            punctuation, [raw_words.starts[raw_first], raw_words.ends[raw_last]]
        )
        matches = make_struct_array(
            template=self._names.take(template_ids),
            label=self._labels.take(template_ids),
            first_word=raw_first - raw_words.bounds[rows[first]],
            n_words=raw_last - raw_first + 1,
            n_exact_words=n_exact,
            start=to_code_point_offsets(words.starts[first]) - text_start,
            end=to_code_point_offsets(words.ends[last]) - text_start,
            is_typeset=n_punct_before[0] < n_punct_before[1],
        )
        matches_per_text = lists_of(np.searchsorted(first, words.bounds), matches)
        return make_struct_array(
            n_words=np.diff(raw_words.bounds), matches=matches_per_text
        )


def _run_automaton(
    automaton: TemplateAutomaton,
    get_positions: Callable[[bytes], np.ndarray],
    rows: np.ndarray,
) -> Iterator[np.ndarray]:
    """Yield the threads of each accepting state reached. ``rows`` maps each word to its text."""
    pending = defaultdict(list)
    for edge in automaton.successors[_START_STATE]:
        if len(positions := get_positions(automaton.words[edge.state])):
            pending[edge.state].append(
                np.stack([positions, positions, np.ones_like(positions)])
            )
    while pending:
        state = min(pending)
        last, first, n_exact = threads = _select_best_threads(
            pending.pop(state), same=0
        )
        if state in automaton.accepting:
            yield threads
        for edge in automaton.successors.get(state, ()):
            # For each occurrence of the next word, extend the nearest preceding thread that
            # satisfies the minimum gap.
            positions = get_positions(automaton.words[edge.state])
            nearest = np.searchsorted(last, positions - edge.least) - 1
            in_range = (nearest >= 0) & (positions - last[nearest] <= edge.most + 1)
            in_range &= rows[positions] == rows[last[nearest]]
            if len(sources := nearest[in_range]):
                advanced = np.stack(
                    [positions[in_range], first[sources], n_exact[sources] + 1]
                )
                pending[edge.state].append(advanced)


def _select_best_threads(groups: list[np.ndarray], same: int) -> np.ndarray:
    """Deduplicate threads on array row ``same``, preferring most exact words, then shortest."""
    last, first, n_exact = threads = np.hstack(groups)
    threads = threads[:, np.lexsort((last - first, -n_exact, threads[same]))]
    return threads[:, np.diff(threads[same], prepend=-1) != 0]


def _parse_markup_regions(markup: str) -> Iterator[tuple[str, str | None, str | None]]:
    """Split markup into (literal text, following tag, tag attributes) tuples."""
    parts = [*_TAG_PATTERN.split(markup), None, None]
    return zip(parts[::3], parts[1::3], parts[2::3])


def _words(texts: Texts, separator_offsets: np.ndarray | None = None) -> Words:
    """Tokenize into lowercase words, also splitting on the bytes at ``separator_offsets``."""
    data = _LOWERCASE_TABLE[texts.data]
    if separator_offsets is not None:
        data[separator_offsets] = ord(" ")
    return Texts(data, texts.bounds).split(_SEPARATOR_MASK)


def _find_punctuation_bytes(texts: Texts) -> np.ndarray:
    """Return the offsets of all bytes encoding ``_PUNCTUATION_CODE_POINTS`` (2-3 each in UTF-8)."""
    leads = np.flatnonzero((texts.data >= 0xC2) & (texts.data < 0xF0))
    first, second, third = (
        texts.data.take(leads + n, mode="clip").astype(int) for n in range(3)
    )
    is_three_byte = first >= 0xE0
    prefix = (first & 0x1F) << 6 | second & 0x3F
    is_complete = (second >> 6 == 0b10) & (~is_three_byte | (third >> 6 == 0b10))
    is_punctuation = is_complete & np.isin(
        np.where(is_three_byte, prefix << 6 | third & 0x3F, prefix),
        _PUNCTUATION_CODE_POINTS,
    )
    offsets = concat_ranges(leads[is_punctuation], 2 + is_three_byte[is_punctuation])
    return offsets[offsets < len(texts.data)]


def _scan(templates: Sequence[LicenseTemplate]) -> Column:
    scan = map_texts(LicenseScanner(templates).scan, _SCAN_SCHEMA, col("text"))
    return prevent_inlining(scan).alias("scan")


def _labels(matches: Column) -> Column:
    return sort_array(array_distinct(matches.label))


def main() -> None:
    """Write the licenses that each document names or quotes, and where, to a new folder."""
    parser = ArgumentParser(description=main.__doc__)
    parser.add_argument("data_dir", help="the folder with documents.parquet")
    parser.add_argument("output", help="the folder to write")
    args = parser.parse_args()
    builder = SparkSession.builder.appName("licenses").config(
        "spark.ui.enabled", "false"
    )
    spark = builder.getOrCreate()
    limit_arrow_batches(spark)
    docs = spark.read.parquet(f"{args.data_dir}/documents.parquet")
    scan_licenses(docs).write.parquet(args.output)


if __name__ == "__main__":
    main()
