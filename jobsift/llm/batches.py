"""Helpers for vectorized UDFs that process text in chunks of about 1 MB, as flat numpy arrays.

Nested lists are stored as one flat array plus an array of offsets called *bounds*: list ``i`` is
``flat[bounds[i]:bounds[i + 1]]``.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, explode
from xxhash import xxh3_64_intdigest

from jobsift.operators.partitioning import file_count, repartition_if_small

# Intermediate arrays use tens of times this much memory. A longer text gets its own chunk.
CHUNK_BYTES = 768 * 1024

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batches(spark: SparkSession, chunk_bytes: int = CHUNK_BYTES) -> None:
    """Cap the size of the Arrow batches sent to Python workers. Does not affect results."""
    if spark._jconf.arrowMaxBytesPerBatch() > 2 * chunk_bytes:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, 2 * chunk_bytes)


def repartition_if_few_files(rows: DataFrame) -> DataFrame:
    """Repartition a small table before expensive work if it has fewer files than there are cores."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows if file_count(rows) >= cores else repartition_if_small(rows)


def remembering(function: Callable, size: int = 4096) -> Callable:
    """Memoize ``function`` with a bounded cache. Unlike ``lru_cache``, it can be pickled for tasks."""
    cache = {}

    def memoized(*args):
        if (result := cache.get(args)) is None:
            if len(cache) >= size:
                cache.clear()
            result = cache[args] = function(*args)
        return result

    return memoized


def build_byte_mask(byte_values: Iterable[int]) -> np.ndarray:
    """Build a 256-entry boolean lookup table that is true for each of ``byte_values``."""
    return np.isin(np.arange(256), list(byte_values))


WHITESPACE_MASK = build_byte_mask(b" \t\n\v\f\r")


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Return the bounds of consecutive lists with the given lengths."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def bounds_to_list_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the index of the list that contains each element."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def sum_per_list(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum each list of integers or booleans. Empty lists sum to 0."""
    non_empty = np.diff(bounds) > 0
    sums = np.zeros(len(non_empty), np.int64)
    sums[non_empty] = np.add.reduceat(values, bounds[:-1][non_empty], dtype=np.int64)
    return sums


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def range_coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` marking the positions covered by any ``[start, end)``."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def factorize(values: np.ndarray | pa.Array) -> np.ndarray:
    """Encode values as integer codes, assigned from 0 in order of first appearance."""
    return pa.array(values).dictionary_encode().indices.to_numpy().astype(np.int64)


def factorize_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Apply ``factorize`` to pairs of small non-negative integers."""
    return factorize(left * (right.max(initial=0) + 1) + right)


def distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate and sort pairs of non-negative 32-bit integers."""
    keys = np.sort(left.astype(np.int64) << 32 | right)
    return np.divmod(keys[np.diff(keys, prepend=-1) != 0], 1 << 32)


def duplicate_mask(numbers: np.ndarray) -> np.ndarray:
    """Mark the elements that duplicate an earlier one. ``numbers`` must come from ``factorize``."""
    return numbers <= np.maximum.accumulate(np.concatenate([[-1], numbers]))[:-1]


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mix of unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_values(values: list[bytes]) -> np.ndarray:
    """Return an unsigned 64-bit hash of each value that is stable across processes."""
    return np.fromiter(map(xxh3_64_intdigest, values), np.uint64, len(values))


def lists_of(bounds: np.ndarray, values: np.ndarray | pa.Array) -> pa.Array:
    """Build an Arrow list array from bounds and flat values."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values))


def make_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Build an Arrow struct array from named field arrays."""
    return pa.StructArray.from_arrays(
        [pa.array(field) for field in fields.values()], list(fields)
    )


@dataclass(frozen=True)
class Texts:
    """A batch of byte strings stored in one contiguous buffer."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, values: pa.Array | list) -> "Texts":
        """Build from bytes, or from strings encoded as UTF-8. Nulls become empty strings."""
        binary = pa.array(values).cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = binary.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(binary) + 1, 8 * binary.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def to_arrow(self) -> pa.Array:
        """Return the texts as a zero-copy Arrow binary array."""
        buffers = [None, pa.py_buffer(self.bounds), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def to_list(self) -> list[bytes]:
        """Return the texts as a list of ``bytes``."""
        return self.to_arrow().to_numpy(zero_copy_only=False).tolist()

    def chunks(self, size: int | None = None) -> Iterator[tuple[slice, "Texts"]]:
        """Yield ``(row slice, chunk)`` pairs of about ``size`` bytes (default ``CHUNK_BYTES``).

        Yields at least one chunk and never splits a text.
        """
        num_chunks = max(1, round(len(self.data) / (size or CHUNK_BYTES)))
        split_points = np.searchsorted(
            self.bounds, np.arange(1, num_chunks) * (len(self.data) / num_chunks)
        )
        starts = sorted({0, *split_points[split_points < len(self)].tolist()})
        for start, stop in zip(starts, [*starts[1:], len(self)]):
            bounds = self.bounds[start : stop + 1]
            yield slice(start, stop), Texts(
                self.data[bounds[0] : bounds[-1]], bounds - bounds[0]
            )

    def distinct(self) -> tuple["Texts", np.ndarray]:
        """Return the distinct texts and each original text's index into them."""
        encoded = self.to_arrow().dictionary_encode()
        return Texts.of(encoded.dictionary), encoded.indices.to_numpy().astype(np.int64)

    def split(self, separators: np.ndarray = WHITESPACE_MASK) -> "Words":
        """Split the texts into words on ``separators``, a mask from ``build_byte_mask``."""
        is_word_byte = (~separators)[self.data]
        starts, ends = find_true_runs(is_word_byte, self.bounds)
        values = Texts(self.data[is_word_byte], lengths_to_bounds(ends - starts))
        return Words(values, starts, ends, np.searchsorted(starts, self.bounds))


@dataclass(frozen=True)
class Words:
    """The words in a ``Texts`` batch: their bytes, start and end offsets, and per-text bounds."""

    values: Texts
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)


def find_true_runs(
    mask: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ends of the true runs in ``mask``. Runs never cross list boundaries."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[:-1] & mask[1:]
    continues_run[bounds] = False
    return (
        np.flatnonzero(mask & ~continues_run[:-1]),
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
    )


def map_texts(
    func: Callable[..., np.ndarray | pa.Array],
    result_type: str,
    text: Column,
    *extra_columns: Column,
) -> Column:
    """Apply ``func`` to chunks of ``text`` (as ``Texts``) and ``extra_columns`` (as Arrow arrays).

    ``func`` must return one value per text. Each task gets its own copy of it.
    """

    def map_text_chunks(texts: pa.Array, *columns: pa.Array) -> pa.Array:
        results = [
            pa.array(func(chunk, *(column[rows] for column in columns)))
            for rows, chunk in Texts.of(texts).chunks()
        ]
        return pa.concat_arrays(results)

    return arrow_udf(map_text_chunks, result_type)(text.cast("binary"), *extra_columns)


def prevent_inlining(expr: Column) -> Column:
    """Wrap an expensive expression in a ``select`` so that Spark does not inline it downstream."""
    return explode(array(expr))
