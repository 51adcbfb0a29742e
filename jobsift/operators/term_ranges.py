"""Partition layout and predicate pushdown for the postings and bitmaps tables.

Both tables are partitioned by *band*, which is derived from a term's leading letters, and sorted
by term. The terms that a join needs are pushed down to the scan, which prunes the partitions of
other bands and skips row groups whose dictionary contains none of the terms.
"""

import math
import sys
from functools import reduce
from itertools import groupby, takewhile
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, left, lit, replace, substring

from jobsift.operators import lookups
from jobsift.operators.partitioning import gathered
from jobsift.operators.requests import PREFIX_MARKER, strip_prefix_marker

POSTINGS_LAYOUT = ("band", "term", "id")
BITMAPS_LAYOUT = ("band", "term", "segment")

# Maximum number of range predicates to push down when there are too many terms for an IN list.
# Keep this small, because Spark also evaluates them on every row it reads.
MAX_RANGES = 24

_BANDS_PER_LETTER, _MOST_LETTERS = 26, 3
_DOCUMENT_BYTES_PER_BAND = 2**30
_PREFIX_LENGTHS = (0, 1, 2, 3, 4, 6, 8, 64)


class TermFilter(NamedTuple):
    """Pushdown predicates for a set of terms: one on ``band``, and one on each table's ``term``."""

    bands: Column
    lists: Column
    terms: Column

    def bitmaps(self, bitmaps: DataFrame) -> DataFrame:
        """Filter the bitmaps table, where a prefix is stored as a term of its own."""
        return bitmaps.where(self.bands & self.lists)

    def postings(self, postings: DataFrame) -> DataFrame:
        """Filter the postings table, where a prefix matches every term that starts with it."""
        return postings.where(self.bands & self.terms)


def band_letters(document_bytes: int) -> int:
    """Return the number of leading letters that determine the band in an index of this size."""
    target_bands = max(document_bytes / _DOCUMENT_BYTES_PER_BAND, 2)
    return min(math.ceil(math.log(target_bands, _BANDS_PER_LETTER)), _MOST_LETTERS)


def band_count(num_letters: int) -> int:
    """Return the number of bands when partitioning on ``num_letters`` leading letters."""
    return _BANDS_PER_LETTER**num_letters


def term_band(num_letters: int) -> Column:
    """Compute the band of ``term``. Letters of any script are distributed across the bands."""
    base = _BANDS_PER_LETTER
    return sum(
        F.ascii(substring("term", n + 1, 1)) % base * base**n
        for n in range(num_letters)
    )


def build_term_filter(terms: DataFrame, num_letters: int) -> TermFilter:
    """Build a filter that matches every ``term`` in ``terms``.

    A term ending in ``PREFIX_MARKER`` is a prefix. With too many terms or prefixes to list, the
    filter falls back to range predicates, which may also match other terms.
    """
    terms_with_band = gathered(terms).select("term", term_band(num_letters))
    term_rows = terms_with_band.distinct().take(lookups.MAX_LISTED + 1)
    prefixes = sorted(
        term[:-1] for term, _ in term_rows if term.endswith(PREFIX_MARKER)
    )
    if len(term_rows) > lookups.MAX_LISTED:
        return TermFilter(lit(True), *[_build_range_predicate(terms)] * 2)
    # A prefix too short to determine one band needs every band that its terms could fall in.
    strides = (
        (band, _BANDS_PER_LETTER ** _band_prefix_length(term, num_letters))
        for term, band in term_rows
    )
    all_bands = range(band_count(num_letters))
    bands = {
        candidate
        for band, stride in strides
        for candidate in all_bands[band % stride :: stride]
    }
    isin_predicate = lookups.pushdown_isin(
        "term", sorted(term for term, _ in term_rows)
    )
    if len(prefixes) > MAX_RANGES:
        postings_predicate = _build_range_predicate(terms)
    else:
        postings_predicate = reduce(
            or_, map(col("term").startswith, prefixes), isin_predicate
        )
    return TermFilter(
        lookups.pushdown_isin("band", sorted(bands)), isin_predicate, postings_predicate
    )


def _band_prefix_length(term: str, num_letters: int) -> int:
    return (
        min(len(term) - 1, num_letters) if term.endswith(PREFIX_MARKER) else num_letters
    )


def _build_range_predicate(terms: DataFrame) -> Column:
    """Build a predicate that covers ``terms`` with one range per shared prefix.

    Uses the longest prefix length that yields at most ``MAX_RANGES`` ranges.
    """
    lower_bound = strip_prefix_marker("term")
    upper_bound = replace("term", lit(PREFIX_MARKER), lit(chr(sys.maxunicode)))
    range_rows = (
        terms.select("term", explode(lit(list(_PREFIX_LENGTHS))).alias("length"))
        .groupBy("length", left("term", "length"))
        .agg(F.min(lower_bound).alias("low"), F.max(upper_bound).alias("high"))
        .orderBy("length", "low")
        .take(len(_PREFIX_LENGTHS) * MAX_RANGES + 1)
    )
    ranges_by_length = (
        list(group) for _, group in groupby(range_rows, lambda row: row.length)
    )
    *_, finest_ranges = takewhile(
        lambda ranges: len(ranges) <= MAX_RANGES, ranges_by_length
    )
    return reduce(
        or_, (col("term").between(row.low, row.high) for row in finest_ranges)
    )
