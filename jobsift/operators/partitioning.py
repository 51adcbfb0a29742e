"""Size-based helpers for partitioning, broadcasting and handling skewed joins."""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from jobsift.session import get_parallelism

BROADCAST_BYTES = 64 * 1024 * 1024

# A key is hot if it accounts for this fraction of a large table's rows, so at most 200 keys are.
HOT_KEY_SHARE = 0.005
_MAX_SALTS = 2048

# Below this many bytes per core, a scan may have fewer row groups than there are cores.
_BYTES_PER_CORE = 32 * 1024 * 1024

# Size estimates above this mean the planner has no statistics for the input.
_UNKNOWN_BYTES = 2**56


def estimated_bytes(rows: DataFrame) -> int:
    """Return the planner's size estimate, based on file sizes. It overestimates after a join."""
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def scanned_bytes(rows: DataFrame) -> int:
    """Return the total size of the source tables that ``rows`` is derived from."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(leaves.apply(i).stats().sizeInBytes() for i in range(leaves.size()))


def is_large(rows: DataFrame) -> bool:
    """Return whether the source data is large enough that one group could overload a task."""
    return scanned_bytes(rows) > BROADCAST_BYTES


def file_count(rows: DataFrame) -> int:
    """Return the number of input files for ``rows``."""
    return len(rows._jdf.inputFiles())


def salt_count(spark: SparkSession) -> int:
    """Return the number of salt buckets to split a hot key into."""
    return min(get_parallelism(spark), _MAX_SALTS)


def repartition_if_small(
    rows: DataFrame, *keys: str, tasks_per_core: int = 1
) -> DataFrame:
    """Spread a small input across all cores before expensive work. Large inputs are unchanged."""
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    if estimated_bytes(rows) >= num_cores * _BYTES_PER_CORE:
        return rows
    return rows.repartition(num_cores * tasks_per_core, *keys)


def task_count(rows: DataFrame, task_bytes: int) -> int:
    """Return the task count that caps stored bytes per task at ``task_bytes``, min one per core."""
    size_bytes = min(estimated_bytes(rows), scanned_bytes(rows))
    required_tasks = (
        math.ceil(size_bytes / task_bytes) if size_bytes < _UNKNOWN_BYTES else 0
    )
    return max(required_tasks, rows.sparkSession.sparkContext.defaultParallelism)


def split_scan(scan: DataFrame, task_bytes: int) -> DataFrame:
    """Split a plain Parquet scan into tasks of about ``task_bytes``, without a shuffle.

    Spark plans one task per core unless a scan is large, so this unions several smaller scans.
    """
    spark = scan.sparkSession
    files = sorted(scan.inputFiles())
    num_cores = spark.sparkContext.defaultParallelism
    num_scans = min(math.ceil(task_count(scan, task_bytes) / num_cores), len(files))
    if num_scans <= 1:
        return scan
    reader = spark.read.schema(scan.schema)
    return reduce(
        DataFrame.union,
        (reader.parquet(*files[i::num_scans]) for i in range(num_scans)),
    )


def repartition_by_keys(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` before expensive work. The explicit count prevents AQE coalescing."""
    return rows.repartition(get_parallelism(rows.sparkSession), *keys)


def gathered(rows: DataFrame) -> DataFrame:
    """Coalesce a tiny input to one partition to group it without a shuffle. Otherwise a no-op."""
    return rows.coalesce(1) if scanned_bytes(rows) < BROADCAST_BYTES // 32 else rows


def will_be_broadcast(table: DataFrame) -> bool:
    """Return whether the estimated size of ``table`` is within the auto-broadcast threshold."""
    return (
        estimated_bytes(table) <= table.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def broadcast_if_small(rows: DataFrame, measured_bytes: int) -> DataFrame:
    """Hint a broadcast join if ``rows`` is small enough, and a sort-merge join otherwise.

    Use this for join sides that the planner would underestimate, such as the output of ``explode``.
    """
    return broadcast(rows) if measured_bytes <= BROADCAST_BYTES else rows.hint("merge")


def skew_join(
    rows: DataFrame,
    table: DataFrame,
    key: Sequence[str],
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Run an inner or left join where ``rows`` may be heavily skewed on ``key``.

    If both sides are large, one pass detects the hot keys. Their rows are salted by the ``salt_by``
    column, and only their few matches in ``table`` are replicated to each salt bucket. AQE handles
    skew similarly, but not when ``table`` comes directly from an aggregation.
    """
    if not is_large(rows) or will_be_broadcast(table):
        return rows.join(table, list(key), how)
    return _salted_join(rows, table, key, salt_by, how)


def skew_join_with_size(
    rows: DataFrame,
    table: DataFrame,
    measured_bytes: int,
    key: Sequence[str],
    salt_by: str,
) -> DataFrame:
    """Run an inner ``skew_join`` with a ``table`` whose size the planner would underestimate."""
    if measured_bytes <= BROADCAST_BYTES:
        return rows.join(broadcast(table), list(key))
    return _salted_join(rows, table.hint("merge"), key, salt_by, "inner")


def salt_count_per_key(rows: DataFrame, key: Sequence[str]) -> Column:
    """Return the number of salt buckets for each ``key``: one, unless it is hot in ``rows``."""
    key_hash = xxhash64(*key)
    [hot_hashes] = (
        rows.select(key_hash.alias("key")).freqItems(["key"], HOT_KEY_SHARE).first()
    )
    return when(key_hash.isin(hot_hashes), salt_count(rows.sparkSession)).otherwise(1)


def _salted_join(
    rows: DataFrame, table: DataFrame, key: Sequence[str], salt_by: str, how: str
) -> DataFrame:
    num_salts = salt_count_per_key(rows, key)
    salted = rows.withColumn("_salt", pmod(F.hash(salt_by), num_salts))
    replicated = table.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
    return salted.join(replicated, [*key, "_salt"], how).drop("_salt")
