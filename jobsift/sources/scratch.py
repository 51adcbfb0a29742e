"""Intermediate tables, kept in the shared folder that ``spark.checkpoint.dir`` names.

Nothing lives only on an executor, so a job survives the loss of any of them. The application works
in a subfolder of its own making, which it removes when it ends.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from jobsift.sources.files import Location

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_session_scratch_dirs: dict[tuple[str, str], str] = {}
_scoped_scratch_dir: ContextVar[str | None] = ContextVar("scoped_folder", default=None)


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the scratch directory."""
    return f"{_scoped_scratch_dir.get() or _get_session_scratch_dir(spark)}/{label}-{uuid4().hex}"


def materialize(
    df: DataFrame, label: str, read_session: SparkSession | None = None
) -> DataFrame:
    """Write ``df`` to the scratch directory and read it back, by default in the same session.

    This computes the DataFrame once and truncates its lineage. It also gives the planner accurate
    size statistics, so a later join broadcasts it only if it is small.
    """
    read_session = read_session or df.sparkSession
    path = new_scratch_path(read_session, label)
    df.write.parquet(path)
    return read_session.read.schema(df.schema).parquet(path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete data materialized in this context on exit, so streams do not accumulate files."""
    with Location(spark, _get_session_scratch_dir(spark)).temporary_child(
        "scope"
    ) as scope_dir:
        token = _scoped_scratch_dir.set(scope_dir)
        try:
            yield
        finally:
            _scoped_scratch_dir.reset(token)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to the temp directory in local mode only."""
    checkpoint_dir = (
        spark.conf.get(_CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise ValueError(
            f"set {_CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    return tempfile.gettempdir()


def _get_session_scratch_dir(spark: SparkSession) -> str:
    shared_dir = get_shared_dir(spark)
    key = (spark.sparkContext.applicationId, shared_dir)
    if key not in _session_scratch_dirs:
        _session_scratch_dirs[key] = Location(spark, shared_dir).child_until_exit(
            "jobsift"
        )
    return _session_scratch_dirs[key]
