"""SparkSession setup and concurrent execution of independent Spark actions."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# These settings only affect performance, not results.
RECOMMENDED_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike the INT96 default, this type has row-group statistics, enabling predicate pushdown.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Streaming state covers every delivered request and changed job. RocksDB keeps it off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Recording the Python call site of every column expression slows planning down.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One search generates more classes than the default codegen cache holds, forcing recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # No job adds classes to its session, but isolation makes executors query the driver for them.
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by ``conf``.

    Omit ``master`` when running under ``spark-submit``, which supplies it.
    """
    builder = SparkSession.builder.appName("jobsift")
    if master:
        builder = builder.master(master)
    return builder.config(map={**RECOMMENDED_CONF, **(conf or {})}).getOrCreate()


def get_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks to use for CPU-bound work on small inputs."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results in order.

    Waits for all actions to finish before returning or raising, so a failure never leaves a write
    running in the background.
    """
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
