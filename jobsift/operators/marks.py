"""Deletion vectors for keeping or dropping many rows of a Parquet table without shuffling them.

A join with too many keys to broadcast shuffles entire rows, including long text columns. Here only
the keys are joined, and the matching rows are recorded in *deletion vectors*: one bit per row of a
file. These are much smaller than the keys, so they can be broadcast to a second scan.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    col,
    get,
    getbit,
    lit,
    shiftright,
    when,
)

from jobsift.operators.partitioning import estimated_bytes

ROW_LOCATION_COLUMNS = ("_file", "_row")
DELETION_VECTOR_SCHEMA = "marked_file string, stretch long, words array<long>"

# Each deletion vector row holds one chunk of this many 64-bit words.
_WORDS_PER_CHUNK = 16
_CHUNK_SHIFT = (64 * _WORDS_PER_CHUNK).bit_length() - 1

# Broadcast threshold for stored deletion vectors. At one bit per row, it covers over 100M rows.
_BROADCAST_BYTES = 16 * 1024 * 1024


def with_row_location(scan: DataFrame) -> DataFrame:
    """Add ``ROW_LOCATION_COLUMNS`` to a Parquet scan. File names must be unique."""
    file_name = col("_metadata.file_name")
    row_index = col("_metadata.row_index")
    return scan.select("*", file_name.alias("_file"), row_index.alias("_row"))


def build_deletion_vectors(df: DataFrame) -> DataFrame:
    """Encode the ``ROW_LOCATION_COLUMNS`` of ``df`` as ``DELETION_VECTOR_SCHEMA`` rows."""
    bit_mask = call_function("shiftleft", lit(1).cast("long"), _bit_index())
    words = (
        bit_or(when(_word_index() == i, bit_mask).otherwise(0))
        for i in range(_WORDS_PER_CHUNK)
    )
    chunk_index = shiftright("_row", _CHUNK_SHIFT).alias("stretch")
    chunks = df.groupBy(col("_file").alias("marked_file"), chunk_index)
    return chunks.agg(array(*words).alias("words"))


def join_deletion_vectors(
    df: DataFrame, deletion_vectors: DataFrame, how: str
) -> DataFrame:
    """Apply stored ``deletion_vectors`` to ``df`` with a ``left_semi`` or ``left_anti`` join."""
    join_condition = [
        col("_file") == col("marked_file"),
        shiftright("_row", _CHUNK_SHIFT) == col("stretch"),
        getbit(get("words", _word_index()), _bit_index()) == 1,
    ]
    can_broadcast = estimated_bytes(deletion_vectors) <= _BROADCAST_BYTES
    return df.join(
        broadcast(deletion_vectors) if can_broadcast else deletion_vectors,
        join_condition,
        how,
    )


def _word_index() -> Column:
    return (shiftright("_row", 6) % _WORDS_PER_CHUNK).cast("int")


def _bit_index() -> Column:
    return (col("_row") % 64).cast("int")
