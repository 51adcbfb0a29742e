"""Folder-backed tables with atomic multi-table commits.

Spark writes every change to a new subfolder. A versioned JSON manifest, written last, lists the
subfolders that make up each table. Readers use the latest manifest, so they never see a partial
write, and an interrupted job leaves the tables unchanged. Files are never overwritten or deleted.

Only one writer is supported at a time. A stale writer fails on commit, but simultaneous commits
are detected only on file systems where a rename refuses to overwrite, such as HDFS.
"""

import json
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from copy import deepcopy
from functools import reduce
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from jobsift.operators.lookups import lookup_write_options
from jobsift.operators.marks import (
    ROW_LOCATION_COLUMNS,
    DELETION_VECTOR_SCHEMA,
    join_deletion_vectors,
    build_deletion_vectors,
    with_row_location,
)
from jobsift.operators.partitioning import scanned_bytes, will_be_broadcast
from jobsift.sources.files import Location
from jobsift.sources.literals import create_literal_df

# Every change adds a layer to merge on read. Above this limit, the newest layers are compacted.
MAX_LAYERS = 12

Layout = Sequence[str | None]


def sorted_layout(*columns: str) -> Layout:
    """Return an unpartitioned layout sorted by ``columns``, for lookups on the first column."""
    return (None, *columns)


class TableFolder:
    """The tables and ``properties`` at ``path``, as of the last commit before instantiation.

    A table is a stack of merge-on-read layers. Each layer lists subfolders of ``rows`` and may
    reference a subfolder of ``removed`` keys (tombstones) that delete rows in earlier layers. The
    cost of a change therefore depends on the rows it affects, not on the table size. If the keys
    are too large to broadcast, the layer also stores deletion vectors (``marks``) so that readers
    avoid a shuffle.

    A table may be created with a ``layout``: its files are then partitioned by the first column
    and sorted by the rest, to support ``lookups``.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.version = self._newest_version()
        self._manifest = {"tables": {}, "properties": {}}
        if self.version:
            self._manifest = json.loads(self._manifest_file(self.version).read_text())
        self._in_transaction = False

    @property
    def properties(self) -> dict:
        """JSON metadata committed with the tables. Modify it inside a transaction."""
        return self._manifest["properties"]

    @contextmanager
    def transaction(self) -> Iterator[None]:
        """Commit all changes made in the block atomically, or roll back if it raises.

        A nested block joins the outer transaction. Reads through this object see uncommitted
        changes.
        """
        if self._in_transaction:
            yield
            return
        snapshot = deepcopy(self._manifest)
        self._in_transaction = True
        try:
            yield
            if self._manifest != snapshot:
                self._publish()
        except BaseException:
            self._manifest = snapshot
            raise
        finally:
            self._in_transaction = False

    def has(self, table: str) -> bool:
        """Return whether ``table`` exists, even if it is empty."""
        return table in self._manifest["tables"]

    def read(self, table: str, schema: StructType | None = None) -> DataFrame:
        """Read ``table``. A missing table is returned as empty if ``schema`` is given."""
        if self.has(table):
            return self._visible_rows(table, self._layers(table))
        if schema is None:
            raise FileNotFoundError(f"{self.path} has no table {table!r}")
        return create_literal_df(self.spark, schema)

    def located(self, table: str) -> DataFrame:
        """Read an unpartitioned table with the row location columns used by ``Keys.fetch``."""
        return self._visible_rows(table, self._layers(table), located=True)

    def replace(
        self, table: str, rows: DataFrame, layout: Layout = (), presorted: bool = False
    ) -> DataFrame:
        """Overwrite the table with ``rows`` and return them as written.

        Set ``presorted`` if the rows are already partitioned and sorted for the layout.
        """
        with self.transaction():
            self._create(table, rows.schema, layout)
            return self._add_rows(table, rows, presorted)

    def append(self, table: str, rows: DataFrame, layout: Layout = ()) -> DataFrame:
        """Append ``rows`` to the table and return them as written."""
        return (
            self._add_rows(table, rows)
            if self.has(table)
            else self.replace(table, rows, layout)
        )

    def upsert(
        self,
        table: str,
        rows: DataFrame,
        key: Sequence[str],
        delete_keys: DataFrame | None = None,
    ) -> DataFrame:
        """Upsert ``rows``, replacing all rows with the same ``key``, and return them as written.

        ``delete_keys`` overrides the keys to replace, so some can be deleted with no replacement.
        """
        if not self.has(table):
            return self.replace(table, rows)
        folder = self._write_rows(table, rows)
        removed = (
            folder
            if delete_keys is None
            else self._write(table, delete_keys.select(*key))
        )
        self._add_layer(table, {"removed": removed, "rows": [folder]}, key)
        return self._scan(table, [folder])

    def delete(self, table: str, keys: DataFrame) -> None:
        """Delete the rows that match ``keys`` on all of its columns, which must be non-null."""
        if self.has(table):
            self._add_layer(
                table, {"removed": self._write(table, keys), "rows": []}, keys.columns
            )

    def compact(self, table: str, start: int = 0) -> None:
        """Merge the layers from ``start`` onward. The default merges all, leaving no tombstones."""
        layers = self._layers(table)[start:]
        merged = {"rows": [self._write_rows(table, self._visible_rows(table, layers))]}
        if start and (
            tombstones := [layer["removed"] for layer in layers if "removed" in layer]
        ):
            keys = self._scan(table, tombstones).select(
                self._manifest["tables"][table]["key"]
            )
            merged["removed"] = self._write(table, keys.distinct())
            merged = self._with_marks(table, merged, self._layers(table)[:start])
        with self.transaction():
            self._layers(table)[start:] = [merged]

    def _publish(self) -> None:
        self._manifest_file(self.version + 1).create_text(json.dumps(self._manifest))
        self.version += 1

    def _create(self, table: str, schema: StructType, layout: Layout) -> None:
        metadata = {"schema": schema.jsonValue(), "layout": list(layout), "layers": []}
        self._manifest["tables"][table] = metadata

    def _add_rows(
        self, table: str, rows: DataFrame, presorted: bool = False
    ) -> DataFrame:
        folder = self._write_rows(table, rows, presorted)
        self._add_layer(table, {"rows": [folder]})
        return self._scan(table, [folder])

    def _add_layer(self, table: str, layer: dict, key: Sequence[str] = ()) -> None:
        with self.transaction():
            if key and list(key) != self._manifest["tables"][table].setdefault(
                "key", list(key)
            ):
                raise ValueError(f"{table!r} is not keyed by {list(key)}")
            self._layers(table).append(
                self._with_marks(table, layer, self._layers(table))
            )
            if len(self._layers(table)) > MAX_LAYERS:
                # Defer compacting a layer until the newer ones add up to its size, to limit
                # write amplification.
                sizes = list(map(self._bytes, self._layers(table)))
                eligible = (
                    i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])
                )
                self.compact(table, min([*eligible, len(sizes) - 2]))

    def _with_marks(self, table: str, layer: dict, earlier_layers: list[dict]) -> dict:
        """Add deletion vectors to ``layer`` if its removed keys are too large to broadcast.

        Partitioned tables always delete by key, because file names repeat across partitions.
        """
        if "removed" not in layer or self._layout(table)[0]:
            return layer
        key = self._manifest["tables"][table]["key"]
        keys = self._scan(table, [layer["removed"]]).select(key)
        if will_be_broadcast(keys):
            return layer
        deleted = self._visible_rows(table, earlier_layers, located=True).join(
            keys, key, "left_semi"
        )
        return layer | {"marks": self._write(table, build_deletion_vectors(deleted))}

    def _bytes(self, layer: dict) -> int:
        folders = {*layer["rows"], layer.get("removed")} - {None}
        return sum(
            Location(self.spark, f"{self.path}/{folder}").size() for folder in folders
        )

    def _visible_rows(
        self, table: str, layers: list[dict], located: bool = False
    ) -> DataFrame:
        dv_paths = [
            f"{self.path}/{layer['marks']}" for layer in layers[1:] if "marks" in layer
        ]
        rows = self._unremoved_rows(table, layers, located or bool(dv_paths))
        if dv_paths:
            rows = join_deletion_vectors(
                rows,
                self.spark.read.schema(DELETION_VECTOR_SCHEMA).parquet(*dv_paths),
                "left_anti",
            )
        return rows.drop(*ROW_LOCATION_COLUMNS) if dv_paths and not located else rows

    def _unremoved_rows(
        self, table: str, layers: list[dict], located: bool
    ) -> DataFrame:
        """Read ``layers``, applying only the tombstones of layers without deletion vectors."""

        def scan(folders: list[str]) -> DataFrame:
            rows = self._scan(table, folders)
            if located and not folders:
                return rows.withColumns({"_file": lit(""), "_row": lit(0).cast("long")})
            return with_row_location(rows) if located else rows

        without_dv = (
            (i, layer) for i, layer in enumerate(layers) if "marks" not in layer
        )
        tombstone_folders = {
            i: layer["removed"] for i, layer in without_dv if i and "removed" in layer
        }
        if not tombstone_folders:
            return scan([folder for layer in layers for folder in layer["rows"]])
        key = self._manifest["tables"][table]["key"]
        layer_dfs = (
            scan(layer["rows"]).withColumn("_written_in", lit(i))
            for i, layer in enumerate(layers)
        )
        tombstone_dfs = (
            self._scan(table, [folder]).select(*key, lit(i).alias("_removed_in"))
            for i, folder in tombstone_folders.items()
        )
        rows = reduce(DataFrame.unionByName, layer_dfs)
        tombstones = reduce(DataFrame.unionByName, tombstone_dfs)
        same_key = [col(f"stored.{name}") == col(f"removal.{name}") for name in key]
        is_deleted = [*same_key, col("_removed_in") > col("_written_in")]
        visible = rows.alias("stored").join(
            tombstones.alias("removal"), is_deleted, "left_anti"
        )
        return visible.drop("_written_in")

    def _layers(self, table: str) -> list[dict]:
        return self._manifest["tables"][table]["layers"]

    def _layout(self, table: str) -> Layout:
        return self._manifest["tables"][table].get("layout") or sorted_layout()

    def _schema(self, table: str) -> StructType:
        return StructType.fromJson(self._manifest["tables"][table]["schema"])

    def _scan(self, table: str, folders: list[str]) -> DataFrame:
        if not folders:
            return create_literal_df(self.spark, self._schema(table))
        paths = [f"{self.path}/{folder}" for folder in folders]
        reader = self.spark.read.schema(self._schema(table))
        # Spark's partition discovery supports only one root path per read.
        if self._layout(table)[0]:
            return reduce(DataFrame.unionByName, map(reader.parquet, paths))
        return reader.parquet(*paths)

    def _write_rows(self, table: str, rows: DataFrame, presorted: bool = False) -> str:
        rows = rows.select(self._schema(table).names)
        partition_column, *sort_by = self._layout(table)
        partition_by = [partition_column] if partition_column else []
        if not sort_by:
            return self._write(table, rows, *partition_by)
        options = lookup_write_options(
            scanned_bytes(rows), None if partition_by else sort_by[0]
        )
        if not presorted:
            rows = rows.hint("rebalance", *partition_by) if partition_by else rows
            rows = rows.sortWithinPartitions(*partition_by, *sort_by)
        return self._write(table, rows, *partition_by, **options)

    def _write(
        self, table: str, rows: DataFrame, *partition_by: str, **options: object
    ) -> str:
        folder = f"{table}/{self.version + 1:08d}-{uuid4().hex[:12]}"
        rows.write.options(**options).partitionBy(*partition_by).parquet(
            f"{self.path}/{folder}"
        )
        return folder

    def _manifest_file(self, version: int) -> Location:
        return Location(self.spark, f"{self.path}/_manifests/{version:08d}.json")

    def _newest_version(self) -> int:
        """Find the latest version. Versions are contiguous, so exponential search avoids a listing."""

        def is_missing(version: int) -> bool:
            return not self._manifest_file(version).exists()

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(range(1, upper_bound), True, key=is_missing)
