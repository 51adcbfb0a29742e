"""Skew-tolerant ranking and running aggregates within groups.

A plain window function sends an entire group to one task. These operators produce the same results
while spreading large groups across tasks.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from enum import Enum

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    row_number,
    sort_array,
    spark_partition_id,
    struct,
    xxhash64,
)

from jobsift.operators.partitioning import estimated_bytes, is_large, salt_count
from jobsift.sources.scratch import materialize

# Inputs up to this size on disk are small enough that no group needs splitting.
UNSPLIT_BYTES = 2 * 1024 * 1024

_GROUP, _CHUNK = "_group", "_chunk"


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key by ``order_by``, aggregating map-side before the shuffle."""
    value_columns = [name for name in rows.columns if name not in keys]
    first_row = min_by(struct(*value_columns), struct(*order_by))
    return rows.groupBy(*keys).agg(first_row.alias("_first")).select(*keys, "_first.*")


def top_k(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group by ``order_by``, with a 1-based ``rank``.

    Spark applies the group limit before the shuffle, but only for small ``k``. For larger ``k`` on
    a large input, groups are first salted and each salt bucket is limited separately.
    """
    spark = rows.sparkSession
    if k > int(
        spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ) and is_large(rows):
        salt = pmod(xxhash64(*rows.columns), lit(salt_count(spark)))
        salted = rows.withColumn("_salt", salt)
        rows = _filter_by_rank(salted, [*keys, "_salt"], order_by, k).drop(
            "_salt", "rank"
        )
    return _filter_by_rank(rows, keys, order_by, k)


def collect_in_rank_order(value: Column) -> Column:
    """Aggregate ``value`` over a ``top_k`` group into an array ordered by ``rank``."""
    return sort_array(collect_list(struct("rank", value.alias("value"))))["value"]


def _filter_by_rank(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence, k: int
) -> DataFrame:
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn("rank", rank).where(col("rank") <= k)


class Frame(Enum):
    """The window frame of a running aggregate, relative to the current row."""

    BEFORE = "the earlier rows"
    THROUGH = "the earlier rows and the row itself"
    AFTER = "the later rows"
    ONWARD = "the row itself and the later rows"


@dataclass(frozen=True)
class Running:
    """A running ``F.sum``, ``F.min`` or ``F.max`` of ``value``; null if the frame has no values."""

    function: Callable[[Column], Column]
    value: Column
    frame: Frame = Frame.THROUGH

    def window(
        self, keys: Sequence[str], order_by: Sequence[str], own_row: bool = True
    ) -> WindowSpec:
        """Build the window spec. Frames over following rows sort descending for linear runtime."""
        direction = asc if self.frame in (Frame.BEFORE, Frame.THROUGH) else desc
        frame_end = 0 if own_row and self.frame in (Frame.THROUGH, Frame.ONWARD) else -1
        window_spec = Window.partitionBy(*keys).orderBy(*map(direction, order_by))
        return window_spec.rowsBetween(Window.unboundedPreceding, frame_end)

    def combine(self, left: Column, right: Column) -> Column:
        """Merge the partial aggregates of two row ranges."""
        if self.function is F.sum:
            return coalesce(left + right, left, right)
        return {F.min: least, F.max: greatest}[self.function](left, right)


@dataclass(frozen=True)
class OrderedGroups:
    """Rows range-partitioned by group and sort order into even chunks, for running aggregates.

    Each chunk computes its own running aggregates. Only a chunk's first and last groups can span
    other chunks, so at most two partial aggregates per chunk are carried over.
    """

    chunked: DataFrame
    chunk_ends: DataFrame | None
    order: Sequence[str]

    @classmethod
    def of(
        cls, rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> "OrderedGroups":
        """Group ``rows`` by ``keys``. ``order_by`` sorts ascending and must not produce ties."""
        partitioned = rows.repartitionByRange(*keys, *order_by).withColumn(
            _CHUNK, spark_partition_id()
        )
        # Range boundaries are sampled, so materialize to keep chunk assignments stable.
        chunked = materialize(partitioned, "chunks").withColumn(_GROUP, struct(*keys))
        if estimated_bytes(chunked) <= UNSPLIT_BYTES:
            return cls(chunked.withColumn(_CHUNK, lit(0)), None, order_by)
        boundary_groups = chunked.groupBy(_CHUNK).agg(
            array(F.min(_GROUP), F.max(_GROUP)).alias("ends")
        )
        return cls(
            chunked,
            boundary_groups.select(_CHUNK, explode("ends").alias(_GROUP)),
            order_by,
        )

    @property
    def rows(self) -> DataFrame:
        """The input rows, with any running aggregates added so far."""
        return self.chunked.drop(_GROUP, _CHUNK)

    def with_running(self, **aggregates: Running) -> "OrderedGroups":
        """Add a column for each of the named running ``aggregates``."""
        within_chunk = {
            name: agg.function(agg.value).over(agg.window([_GROUP, _CHUNK], self.order))
            for name, agg in aggregates.items()
        }
        rows = self.chunked.withColumns(within_chunk)
        if self.chunk_ends is not None:
            combined = {
                name: agg.combine(col(name), col(f"_carried.{name}"))
                for name, agg in aggregates.items()
            }
            rows = rows.join(
                self._carries(aggregates), [_GROUP, _CHUNK], "left"
            ).withColumns(combined)
        return replace(self, chunked=rows.drop("_carried"))

    def _carries(self, aggregates: dict[str, Running]) -> DataFrame:
        """Compute the carry-over from other chunks for each chunk's first and last groups."""
        partial_aggs, carry_columns = [], []
        for name, agg in aggregates.items():
            partial_aggs.append(agg.function(agg.value).alias(name))
            cross_chunk_window = agg.window([_GROUP], [_CHUNK], own_row=False)
            carry_columns.append(
                agg.function(name).over(cross_chunk_window).alias(name)
            )
        return (
            self.chunked.join(self.chunk_ends, [_GROUP, _CHUNK], "left_semi")
            .groupBy(_GROUP, _CHUNK)
            .agg(*partial_aggs)
            .select(_GROUP, _CHUNK, struct(*carry_columns).alias("_carried"))
        )
