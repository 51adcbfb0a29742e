"""File system helpers, using the Hadoop API on the driver and PyArrow inside tasks."""

from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession


class Location:
    """A path on a Hadoop-compatible file system: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, uri: str):
        self.uri = uri
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(uri)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def child(self, name: str) -> "Location":
        """Return the location of ``name`` within this directory."""
        return Location(self._spark, f"{self.uri}/{name}")

    def size(self) -> int:
        """Return the total size in bytes of all files at or below this path."""
        return self._fs.getContentSummary(self._path).getLength()

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._fs.exists(self._path)

    def has_matches(self) -> bool:
        """Return whether this path, treated as a glob pattern, matches anything."""
        return bool(self._fs.globStatus(self._path))

    def names(self) -> list[str]:
        """List the names of the files and subdirectories in this directory."""
        return [entry.getPath().getName() for entry in self._fs.listStatus(self._path)]

    def read_text(self) -> str:
        """Read the entire file as UTF-8 text."""
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create a text file atomically; raise ``FileExistsError`` if it already exists."""
        temp_file = Location(self._spark, f"{self.uri}.{uuid4().hex}.draft")
        stream = self._fs.create(temp_file._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.move_to(self)

    def move_to(self, target: "Location") -> None:
        """Rename to ``target``, which must not exist."""
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise FileExistsError(f"cannot move {self.uri} to {target.uri}")

    def make_folder(self) -> str:
        """Create the directory and any missing parents, and return its fully qualified URI."""
        self._fs.mkdirs(self._path)
        return self._fs.makeQualified(self._path).toString()

    def child_until_exit(self, prefix: str) -> str:
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        child = self._new_child(prefix)
        self._fs.deleteOnExit(child._path)
        return child.uri

    @contextmanager
    def temporary_child(self, prefix: str) -> Iterator[str]:
        """Create a uniquely named subdirectory and delete it when the context exits."""
        child = self._new_child(prefix)
        try:
            yield child.uri
        finally:
            self._fs.delete(child._path, True)

    def _new_child(self, prefix: str) -> "Location":
        return Location(
            self._spark, self.child(f"{prefix}-{uuid4().hex}").make_folder()
        )


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads. Does not require a SparkSession."""
    fs, path = _resolve_arrow_path(uri)
    return fs.open_input_file(path)


@contextmanager
def create_file(uri: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename it on success, so failed or rerun tasks are safe."""
    fs, path = _resolve_arrow_path(uri)
    temp_path = f"{path}.{uuid4().hex}.draft"
    with fs.open_output_stream(temp_path, compression=None) as file:
        yield file
    fs.move(temp_path, path)


def _resolve_arrow_path(uri: str) -> tuple[FileSystem, str]:
    # Arrow uses the s3:// scheme where Hadoop uses s3a://.
    qualified_uri = (
        f"file:{uri}" if uri.startswith("/") else uri.replace("s3a://", "s3://", 1)
    )
    return FileSystem.from_uri(quote(qualified_uri, safe=":/@"))
