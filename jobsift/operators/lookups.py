"""Key lookups in large Parquet tables, using predicate pushdown to avoid a full scan.

A table sorted by its key and written with ``lookup_write_options`` has tight min/max statistics for
every page, and a Bloom filter or dictionary for every row group. ``Keys`` pushes the lookup values
down to the scan, which then skips the row groups and pages that contain none of them.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from heapq import nlargest
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from jobsift.operators import partitioning
from jobsift.operators.marks import (
    ROW_LOCATION_COLUMNS,
    join_deletion_vectors,
    build_deletion_vectors,
)
from jobsift.operators.partitioning import estimated_bytes, gathered
from jobsift.sources.scratch import materialize

# Push keys down to the scan when the table's key columns are over this many times their size.
LOOKUP_RATIO = 16

# Maximum number of keys in an IN filter. Larger key sets use a semi join instead.
MAX_LISTED = 20_000

# Parquet only checks page statistics against each value of an IN list if the list is this short.
# Longer lists are split into several, or combined with range filters where those are selective.
_SHORT_LIST, _SHORT_LISTS, _RANGES = 10, 6, 8

# Row group size scales with table size, clamped to the byte limits below. Tables that rely on
# dictionary filtering get more row groups, because thousands of terms are looked up at once.
_ROW_GROUPS_BY_KEY = 32
_ROW_GROUPS_BY_DICTIONARY = 256
_SMALLEST_ROW_GROUP = 64 * 1024
_LARGEST_ROW_GROUP = 16 * 1024 * 1024
_PAGE_ROWS = 512
# Kept low because a false positive on any of up to ``MAX_LISTED`` keys forces a row group read.
_FALSE_POSITIVE_RATE = 1e-6

# Even at its fastest level, Zstandard compresses text much better than Snappy.
_COMPRESSION_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 1,
}


@dataclass(frozen=True)
class Keys:
    """Integer or string lookup keys, held as ``rows`` and, for small sets, as sorted ``values``."""

    rows: DataFrame
    values: list | None

    @classmethod
    def of(cls, rows: DataFrame, column: str) -> "Keys":
        """Build a key set from the non-null values of ``column``."""
        keys = rows.select(column).dropna()
        collected = gathered(keys).distinct().take(MAX_LISTED + 1)
        return cls(
            keys,
            (
                sorted(key for (key,) in collected)
                if len(collected) <= MAX_LISTED
                else None
            ),
        )

    def find(self, table: DataFrame, column: str) -> DataFrame:
        """Return the rows of ``table`` whose ``column`` is one of the keys."""
        if self.values is not None:
            return table.where(pushdown_isin(column, self.values))
        in_range = table.where(col(column).between(*self._bounds))
        return in_range.join(self.rows.toDF(column).distinct(), column, "left_semi")

    def fetch(self, located: DataFrame, column: str) -> DataFrame:
        """Like ``find``, for wide rows with ``ROW_LOCATION_COLUMNS``. Only keys are shuffled."""
        matched = self.find(located, column)
        if self.values is None:
            in_range = located.where(col(column).between(*self._bounds))
            matched = join_deletion_vectors(
                in_range,
                materialize(build_deletion_vectors(matched), "marks"),
                "left_semi",
            )
        return matched.drop(*ROW_LOCATION_COLUMNS)

    @cached_property
    def _bounds(self) -> tuple:
        return self.rows.toDF("key").agg(F.min("key"), F.max("key")).first()


def prune_by_keys(table: DataFrame, rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Prune ``table`` before a join with ``rows`` on ``key``. Unmatched rows may remain.

    When ``rows`` is small, as in a streaming micro-batch, its keys are pushed down to the scan to
    skip row groups. A left or anti join can only broadcast its right side, so a large table is also
    semi-joined with those keys first, which avoids shuffling it.
    """
    keys = rows.select(*key)
    table_bytes = estimated_bytes(table.select(*key))
    key_bytes = estimated_bytes(keys)
    if key_bytes >= partitioning.BROADCAST_BYTES:
        return table
    pruned = table
    if table_bytes > LOOKUP_RATIO * key_bytes:
        pruned = Keys.of(keys, key[0]).find(pruned, key[0])
    if estimated_bytes(table) > partitioning.BROADCAST_BYTES:
        pruned = pruned.join(keys, list(key), "left_semi")
    return pruned.select(table.columns)


def pushdown_isin(column: str, values: list) -> Column:
    """Build a ``column IN values`` predicate that allows data skipping. Values must be sorted."""
    if len(values) <= _SHORT_LIST * _SHORT_LISTS:
        chunks = (
            values[i : i + _SHORT_LIST] for i in range(0, len(values), _SHORT_LIST)
        )
        return reduce(or_, map(col(column).isin, chunks), lit(False))
    # Use SQL because ``isin`` makes several JVM calls per value, which adds up to seconds.
    in_predicate = expr(f"`{column}` IN ({', '.join(map(_sql_literal, values))})")
    if isinstance(values[0], str):
        return in_predicate
    gaps = {i: high - low - 1 for i, (low, high) in enumerate(pairwise(values), 1)}
    split_points = nlargest(_RANGES - 1, filter(gaps.get, gaps), key=gaps.get)
    if 2 * sum(map(gaps.get, split_points)) < values[-1] - values[0]:
        return in_predicate
    boundaries = [0, *sorted(split_points), len(values)]
    ranges = (
        col(column).between(values[start], values[end - 1])
        for start, end in pairwise(boundaries)
    )
    return in_predicate & reduce(or_, ranges)


def lookup_write_options(
    table_bytes: int, bloom_column: str | None
) -> dict[str, object]:
    """Return Parquet write options tuned for data skipping in a table of about ``table_bytes``."""
    num_row_groups = _ROW_GROUPS_BY_KEY if bloom_column else _ROW_GROUPS_BY_DICTIONARY
    row_group_bytes = min(
        max(table_bytes // num_row_groups, _SMALLEST_ROW_GROUP), _LARGEST_ROW_GROUP
    )
    options = {"parquet.block.size": row_group_bytes, **_COMPRESSION_OPTIONS}
    if bloom_column is None:
        return options
    return options | {
        "parquet.page.row.count.limit": _PAGE_ROWS,
        # A dictionary would replace the Bloom filter and be decoded again for every key.
        f"parquet.enable.dictionary#{bloom_column}": False,
        f"parquet.bloom.filter.enabled#{bloom_column}": True,
        f"parquet.bloom.filter.fpp#{bloom_column}": _FALSE_POSITIVE_RATE,
        "parquet.bloom.filter.adaptive.enabled": True,
        f"parquet.bloom.filter.candidates.number#{bloom_column}": 8,
        "parquet.bloom.filter.max.bytes": row_group_bytes // 2,
    }


def _sql_literal(value: int | str) -> str:
    """Format a SQL literal. Non-alphanumeric strings are hex-encoded to avoid escaping."""
    if not isinstance(value, str):
        return f"{value:d}"
    return f"'{value}'" if value.isalnum() else f"string(X'{value.encode().hex()}')"
