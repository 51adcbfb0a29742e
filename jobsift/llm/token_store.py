"""Store token ids in raw binary shards, with a minimal perfect hash index from document to offset.

A store is a directory containing:

- ``shard-N.ids``: raw little-endian token ids, 16-bit if the vocabulary fits and 32-bit otherwise.
  Documents are sorted by id across shards, which a trainer can memory-map.
- ``index-N.mph``: the index for documents whose fingerprint modulo the number of index files is N.
  It holds the document count, the perfect hash pilots, and one ``SLOT_DTYPE`` record per document.
- ``catalog``: document ids and locations, as Parquet.
- ``manifest.json``: written last, as the commit marker for the store.

A fingerprint is the XXH64 of the 8-byte document id. This mapping is one-to-one, so lookups have
no false positives. Tasks access the directory through ``pyarrow.fs``.
"""

import itertools
import json
import math
import os
import struct
from argparse import ArgumentParser
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, floor, lit, octet_length, pmod, xxhash64
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

from jobsift.llm.batches import (
    CHUNK_BYTES,
    Texts,
    lengths_to_bounds,
    limit_arrow_batches,
    splitmix64,
)
from jobsift.llm.segments import SegmentEncoder, get_tokenizer_path
from jobsift.operators.partitioning import file_count, scanned_bytes
from jobsift.session import get_parallelism
from jobsift.sources.files import Location, create_file, open_file
from jobsift.sources.scratch import new_scratch_path

WORD_TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 2

# Per-worker memory limit for the cache of encoded segments; enough for over a million words.
MAX_CACHE_BYTES = 40 * 1024 * 1024

# Each distinct word in a chunk is looked up once, so larger chunks need fewer lookups per byte.
ENCODING_CHUNK_BYTES = 3 * 1024 * 1024

# ``start`` is a document's token offset in the whole store; ``offset`` is relative to its shard.
SLOT_DTYPE = np.dtype(
    [
        ("fingerprint", "<i8"),
        ("start", "<i8"),
        ("offset", "<i8"),
        ("n_tokens", "<i4"),
        ("shard", "<i4"),
    ]
)
_COUNT_DTYPE = np.dtype("<i8")
_LOCATION_FIELDS = ("start", "offset", "n_tokens", "shard")

KEYS_PER_INDEX_FILE = 1_000_000
_MIN_KEYS_PER_FILE = 1_000
_XXHASH64_SEED = 42
# ``tokenizers`` allocates about 1 KB per encoding, even for short inputs.
_ENCODE_BATCH_SIZE = 100

# Segments are concatenated for tokenization, each followed by a delimiter registered as a special
# token. No segment contains the delimiter, because text is always split between a letter and a comma.
_SEGMENT_END = "a,"
_SEGMENTS_PER_RUN = 32


def token_store_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token shards, fetch each via the index, and checksum its token ids."""
    limit_arrow_batches(spark, ENCODING_CHUNK_BYTES)
    docs_df = spark.read.schema("doc_id long, text string").parquet(
        f"{data_dir}/documents.parquet"
    )
    folder = new_scratch_path(spark, "tokens")
    tokenizer_file = get_tokenizer_path(WORD_TOKENIZER_FILE)
    store = write_token_store(
        docs_df, folder, tokenizer_file, EOS_TOKEN_ID, by_word=True
    )
    fetched_df = store.fetch(store.doc_ids(spark))
    return fetched_df.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


@dataclass(frozen=True)
class TokenStore:
    """Token store reader. Holds no SparkSession, so data loaders outside Spark can call ``get``."""

    folder: str
    id_type: str
    index_files: int

    @classmethod
    def open(cls, folder: str) -> "TokenStore":
        """Open the store in ``folder``, which must be a URI or an absolute path."""
        with open_file(f"{folder}/manifest.json") as manifest:
            return cls(folder, **json.loads(manifest.read()))

    def doc_ids(self, spark: SparkSession) -> DataFrame:
        """Return the ``doc_id`` of every stored document."""
        return spark.read.schema("doc_id long").parquet(f"{self.folder}/catalog")

    def get(self, doc_id: int) -> np.ndarray | None:
        """Return a document's token ids, or None. Uses four small reads regardless of store size."""
        if not self.index_files:
            return None
        key = np.array(
            [xxh64_intdigest(struct.pack("<q", doc_id), _XXHASH64_SEED)], np.uint64
        )
        [fingerprint] = key.view(np.int64)
        with open_file(
            _index_path(self.folder, fingerprint % self.index_files)
        ) as index_file:
            [key_count] = _read_array(index_file, _COUNT_DTYPE, 0)
            [bucket] = bucket_indices(key, key_count)
            pilot = _read_array(
                index_file,
                PILOT_DTYPE,
                _COUNT_DTYPE.itemsize + bucket * PILOT_DTYPE.itemsize,
            )
            [slot_id] = slot_indices(key, pilot, key_count)
            [slot] = _read_array(
                index_file,
                SLOT_DTYPE,
                _slot_table_offset(key_count) + slot_id * SLOT_DTYPE.itemsize,
            )
        if slot["fingerprint"] != fingerprint:
            return None
        return self._ids(slot["shard"], slot["offset"], slot["n_tokens"])

    def fetch(self, keys: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``start``, ``n_tokens`` and ``ids`` for each stored id in ``keys``.

        ``ids`` is packed as little-endian unsigned 32-bit integers. Null and unknown document ids
        are dropped, and repeated ones are deduplicated. Only keys are shuffled, never token data:
        first by index file, then by token range.
        """
        num_index_files = max(self.index_files, 1)
        lookup_keys_df = (
            keys.select(col("doc_id").cast("long"))
            .where(col("doc_id").isNotNull() & lit(self.index_files > 0))
            .distinct()
        )
        locations_df = _partition_by_index_file(
            lookup_keys_df, num_index_files
        ).mapInArrow(
            self._locate,
            "doc_id long, start long, offset long, n_tokens int, shard int",
        )
        chunk_id = floor(col("start") / CHUNK_BYTES)
        return (
            locations_df.repartition(get_parallelism(keys.sparkSession), chunk_id)
            .sortWithinPartitions("start")
            .mapInArrow(
                self._payloads, "doc_id long, start long, n_tokens long, ids binary"
            )
        )

    def _locate(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slots = None
        for batch in batches:
            if slots is None:
                with open_file(
                    _index_path(self.folder, TaskContext.get().partitionId())
                ) as index_file:
                    [key_count] = _read_array(index_file, _COUNT_DTYPE, 0)
                    pilots = _read_array(
                        index_file,
                        PILOT_DTYPE,
                        _COUNT_DTYPE.itemsize,
                        bucket_count(key_count),
                    )
                    slots = _read_array(
                        index_file, SLOT_DTYPE, _slot_table_offset(key_count), key_count
                    )
            fingerprints = batch["fingerprint"].to_numpy()
            keys = fingerprints.view(np.uint64)
            candidates = slots[
                slot_indices(keys, pilots[bucket_indices(keys, key_count)], key_count)
            ]
            locations = {
                "doc_id": batch["doc_id"],
                **{name: candidates[name].copy() for name in _LOCATION_FIELDS},
            }
            yield pa.record_batch(locations).filter(
                candidates["fingerprint"] == fingerprints
            )

    def _payloads(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Read each document's token ids, coalescing contiguous documents into a single read."""
        for batch in batches:
            starts, offsets, lengths, shards = (
                batch[name].to_numpy() for name in _LOCATION_FIELDS
            )
            has_gap = (np.diff(offsets) != lengths[:-1]) | (np.diff(shards) != 0)
            split_points = (
                np.flatnonzero(has_gap | (np.diff(starts // CHUNK_BYTES) != 0)) + 1
            )
            for start_row, end_row in zip(
                [0, *split_points], [*split_points, batch.num_rows]
            ):
                bounds = lengths_to_bounds(lengths[start_row:end_row])
                token_ids = self._ids(
                    shards[start_row], offsets[start_row], bounds[-1]
                ).astype("<u4")
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][start_row:end_row],
                        "start": starts[start_row:end_row],
                        "n_tokens": np.diff(bounds),
                        "ids": Texts(token_ids.view(np.uint8), 4 * bounds)
                        .to_arrow()
                        .cast(pa.binary()),
                    }
                )

    def _ids(self, shard: int, offset: int, count: int) -> np.ndarray:
        id_type = np.dtype(self.id_type)
        with open_file(_shard_path(self.folder, shard)) as file:
            return _read_array(file, id_type, offset * id_type.itemsize, count)


def write_token_store(
    docs_df: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    by_word: bool = False,
) -> TokenStore:
    """Encode each full text with ``tokenizers``, append ``end_id``, and write a token store.

    Each shard covers about ``spark.sql.files.maxPartitionBytes`` of input. ``by_word`` encodes each
    distinct word once, which is several times faster. It produces the same ids for tokenizers with
    GPT-2 or CLIP pre-tokenization, and must be disabled for others.

    A null or empty text is stored as just ``end_id``. Rows with a null id cannot be looked up and
    are dropped. Rows are deduplicated by id, keeping the text that sorts first. Empty input
    produces an empty store. Fails if ``folder`` already contains a store. Tasks are idempotent,
    since each writes to a unique temporary file and then renames it.
    """
    spark = docs_df.sparkSession
    folder = Location(spark, folder).make_folder()
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    tokenizer = Tokenizer.from_str(definition)
    id_type = "<u2" if max(end_id, *tokenizer.get_vocab().values()) < 2**16 else "<u4"
    special_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    word_encoder = None
    if by_word:
        word_encoder = SegmentEncoder(
            CachingEncoder(spark, definition, id_type), special_tokens
        )

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_encoder or partial(
            _packed_ids, _task_tokenizer(definition), id_type
        )
        shard = TaskContext.get().partitionId()
        tokens_written = 0
        with create_file(_shard_path(folder, shard)) as file:
            for batch in batches:
                for rows, texts in Texts.of(batch["text"]).chunks(ENCODING_CHUNK_BYTES):
                    packed = encode(texts)
                    token_ids = packed.data.view(id_type)
                    bounds = packed.bounds // token_ids.itemsize
                    file.write(np.insert(token_ids, bounds[1:], end_id))
                    offsets = tokens_written + bounds + np.arange(len(bounds))
                    tokens_written = offsets[-1]
                    yield pa.record_batch(
                        {
                            "doc_id": batch["doc_id"][rows],
                            "shard": np.full(len(texts), shard, np.int32),
                            "offset": offsets[:-1],
                            "n_tokens": pa.array(np.diff(offsets), pa.int32()),
                        }
                    )

    num_splits = math.ceil(
        _input_bytes(docs_df) / spark._jconf.filesMaxPartitionBytes()
    )
    locations_df = (
        docs_df.select(col("doc_id").cast("long"), "text")
        .where(col("doc_id").isNotNull())
        .repartitionByRange(
            max(num_splits, spark.sparkContext.defaultParallelism), "doc_id"
        )
        .groupBy("doc_id")
        .agg(F.min("text").alias("text"))
        .sortWithinPartitions("doc_id")
        .mapInArrow(write_shard, "doc_id long, shard int, offset long, n_tokens int")
    )
    locations_df.write.parquet(f"{folder}/catalog")
    catalog_df = spark.read.schema(locations_df.schema).parquet(f"{folder}/catalog")
    manifest = {"id_type": id_type, "index_files": _write_index(catalog_df, folder)}
    Location(spark, f"{folder}/manifest.json").create_text(json.dumps(manifest))
    return TokenStore.open(folder)


def _write_index(catalog_df: DataFrame, folder: str) -> int:
    """Write one perfect hash index file per task and return the number of files.

    Collects one row per shard to the driver.
    """
    shard_stats = (
        catalog_df.groupBy("shard").agg(F.sum("n_tokens"), F.count("*")).toArrow()
    )
    if not shard_stats.num_rows:
        return 0
    shards, token_counts, doc_counts = (
        column.to_numpy() for column in shard_stats.sort_by("shard").columns
    )
    shard_starts = lengths_to_bounds(token_counts)
    total_docs = int(doc_counts.sum())

    def write_index_file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        locations = pa.Table.from_batches(batches).sort_by("fingerprint")
        keys = locations["fingerprint"].to_numpy().view(np.uint64)
        key_count = locations.num_rows
        pilots = find_pilots(keys)
        slots = np.zeros(key_count, SLOT_DTYPE)
        slot_ids = slot_indices(
            keys, pilots[bucket_indices(keys, key_count)], key_count
        )
        for name in ("fingerprint", "offset", "n_tokens", "shard"):
            slots[name][slot_ids] = locations[name].to_numpy()
        slots["start"] = (
            shard_starts[np.searchsorted(shards, slots["shard"])] + slots["offset"]
        )
        with create_file(_index_path(folder, TaskContext.get().partitionId())) as file:
            file.write(
                np.array(key_count, _COUNT_DTYPE).tobytes()
                + pilots.tobytes()
                + slots.tobytes()
            )
        yield pa.record_batch({"keys": [key_count]})

    target_parallelism = min(
        get_parallelism(catalog_df.sparkSession), total_docs // _MIN_KEYS_PER_FILE
    )
    num_index_files = max(
        target_parallelism, math.ceil(total_docs / KEYS_PER_INDEX_FILE)
    )
    key_counts_df = _partition_by_index_file(catalog_df, num_index_files).mapInArrow(
        write_index_file, "keys long"
    )
    key_counts_df.write.format("noop").mode("append").save()
    return num_index_files


def _partition_by_index_file(rows: DataFrame, num_index_files: int) -> DataFrame:
    """Add a ``fingerprint`` column and repartition so that partition N matches index file N."""
    hashed_df = rows.withColumn("fingerprint", xxhash64("doc_id"))
    return hashed_df.repartitionById(
        num_index_files, pmod("fingerprint", lit(num_index_files)).cast("int")
    )


def _input_bytes(docs_df: DataFrame) -> int:
    """Return the size of the input files, or the total text size if the input is not file-based."""
    if file_count(docs_df):
        return scanned_bytes(docs_df)
    return docs_df.agg(F.sum(octet_length("text"))).first()[0] or 0


def _task_tokenizer(definition: str) -> Tokenizer:
    # Disable tokenizer parallelism, since Spark allocates one core per task.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_padding()
    tokenizer.no_truncation()
    return tokenizer


def _packed_ids(tokenizer: Tokenizer, id_type: str, texts: Texts) -> Texts:
    strings = [text.decode(errors="replace") for text in texts.to_list()]
    packed = []
    for start in range(0, len(strings), _ENCODE_BATCH_SIZE):
        batch = strings[start : start + _ENCODE_BATCH_SIZE]
        for encoding in tokenizer.encode_batch_fast(batch, add_special_tokens=False):
            packed.append(np.array(encoding.ids, id_type).tobytes())
    return Texts.of(packed)


def _shard_path(folder: str, shard: int) -> str:
    return f"{folder}/shard-{shard:07}.ids"


def _index_path(folder: str, partition_id: int) -> str:
    return f"{folder}/index-{partition_id:07}.mph"


def _slot_table_offset(key_count: int) -> int:
    return _COUNT_DTYPE.itemsize + bucket_count(key_count) * PILOT_DTYPE.itemsize


def _read_array(
    file: pa.NativeFile, kind: np.dtype, position: int, count: int = 1
) -> np.ndarray:
    return np.frombuffer(
        file.read_at(int(count) * kind.itemsize, position), kind, count
    )


class CachingEncoder:
    """Encodes segments with ``tokenizers``, caching the results in each Python worker.

    The cache is stored as Arrow columns, which use a quarter of the memory of a dict.
    """

    def __init__(
        self,
        spark: SparkSession,
        definition: str,
        id_type: str,
        capacity: int = MAX_CACHE_BYTES,
    ):
        self._definition = definition
        self._id_type = id_type
        self._capacity = capacity
        # Broadcasting an empty list gives each worker its own cache, which persists across tasks.
        self._remembered = spark.sparkContext.broadcast([])

    def __call__(self, texts: Texts) -> Texts:
        """Return the packed token ids of each segment. Segments must be distinct."""
        segments = texts.to_arrow()
        cache = self._remembered.value
        empty_batch = pa.record_batch({"segment": segments[:0], "ids": segments[:0]})
        cache_table = pa.Table.from_batches(cache or [empty_batch])
        # Use the chunk as the build side of the lookup, since its hash table fits in the CPU cache.
        match_indices = pc.index_in(cache_table["segment"], segments)
        hit_indices = match_indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(segments)), hit_indices)
        new_segments = segments.take(miss_indices)
        new_entries = pa.record_batch(
            {
                "segment": new_segments,
                "ids": self._encode(Texts.of(new_segments)).to_arrow(),
            }
        )
        token_ids = pa.concat_arrays(
            [
                *cache_table["ids"].filter(match_indices.is_valid()).chunks,
                new_entries["ids"],
            ]
        )
        order = np.empty(len(segments), np.int64)
        order[np.concatenate([hit_indices, miss_indices])] = np.arange(len(segments))
        if new_entries.num_rows and new_entries.nbytes <= self._capacity:
            # Evict the newest entries first, since common words are cached earliest.
            while (
                sum(batch.nbytes for batch in cache) + new_entries.nbytes
                > self._capacity
            ):
                cache.pop()
            cache.append(new_entries)
        return Texts.of(token_ids.take(order))

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = _task_tokenizer(self._definition)
        tokenizer.add_special_tokens([_SEGMENT_END])
        return tokenizer

    def _encode(self, texts: Texts) -> Texts:
        segments = texts.to_list()
        delimiter = _SEGMENT_END.encode()
        joined_segments = [
            delimiter.join(segments[start : start + _SEGMENTS_PER_RUN]) + delimiter
            for start in range(0, len(segments), _SEGMENTS_PER_RUN)
        ]
        delimited_ids = _packed_ids(
            self._tokenizer, "<u4", Texts.of(joined_segments)
        ).data.view("<u4")
        is_delimiter = delimited_ids == self._tokenizer.token_to_id(_SEGMENT_END)
        lengths = np.diff(np.flatnonzero(is_delimiter), prepend=-1) - 1
        token_ids = delimited_ids[~is_delimiter].astype(self._id_type)
        return Texts(
            token_ids.view(np.uint8), token_ids.itemsize * lengths_to_bounds(lengths)
        )


# Minimal perfect hash function using hash-and-displace (Belazzougui et al., 2009).
#
# Keys are hashed into buckets averaging two keys each. Each bucket stores a *pilot*, a seed that
# maps all its keys to slots without collisions. A single-key bucket encodes its slot directly as a
# negative pilot. As a result, ``n`` keys fill exactly ``n`` slots, and a lookup reads one pilot.
#
# Keys must be distinct, well-mixed unsigned 64-bit integers.

PILOT_DTYPE = np.dtype("<i4")


def bucket_count(key_count: int) -> int:
    """Return the number of buckets, and therefore pilots, for ``key_count`` keys."""
    return key_count // 2 + 1


def bucket_indices(keys: np.ndarray, key_count: int) -> np.ndarray:
    """Return each key's bucket index, which selects its pilot."""
    return (splitmix64(keys) % np.uint64(bucket_count(key_count))).astype(np.int64)


def slot_indices(keys: np.ndarray, pilots: np.ndarray, key_count: int) -> np.ndarray:
    """Return each key's slot given its bucket's pilot. Unknown keys map to another key's slot."""
    seeds = splitmix64(pilots.astype(np.uint64) + np.uint64(1))
    hashed_slots = (splitmix64(keys ^ seeds) % np.uint64(key_count)).astype(np.int64)
    return np.where(pilots < 0, ~pilots, hashed_slots)


def find_pilots(keys: np.ndarray) -> np.ndarray:
    """Find the pilots for ``keys``, placing buckets in batches of equal size, largest first."""
    key_count = len(keys)
    if len(np.unique(keys)) < key_count:
        raise ValueError("keys must be distinct")
    buckets = bucket_indices(keys, key_count)
    order = np.argsort(buckets, kind="stable")
    keys, buckets = keys[order], buckets[order]
    bucket_sizes = np.bincount(buckets, minlength=bucket_count(key_count))
    pilots = np.zeros(len(bucket_sizes), PILOT_DTYPE)
    is_free = np.ones(key_count, bool)
    key_by_slot = np.zeros(key_count, np.uint64)
    for size in range(bucket_sizes.max(), 1, -1):
        pending_buckets = np.flatnonzero(bucket_sizes == size)
        pending_keys = keys[bucket_sizes[buckets] == size].reshape(-1, size)
        for pilot in itertools.count():
            if not len(pending_buckets):
                break
            slots = slot_indices(pending_keys, np.array([pilot]), key_count)
            key_by_slot[slots] = pending_keys
            is_placed = (is_free[slots] & (key_by_slot[slots] == pending_keys)).all(
                axis=1
            )
            is_free[slots[is_placed]] = False
            pilots[pending_buckets[is_placed]] = pilot
            pending_buckets = pending_buckets[~is_placed]
            pending_keys = pending_keys[~is_placed]
    pilots[bucket_sizes == 1] = ~np.flatnonzero(is_free)
    return pilots


def main() -> None:
    """Write the documents' token shards and their index to a new folder."""
    parser = ArgumentParser(description=main.__doc__)
    parser.add_argument("data_dir", help="the folder with documents.parquet")
    parser.add_argument("output", help="the folder to write")
    args = parser.parse_args()
    builder = SparkSession.builder.appName("token-store").config(
        "spark.ui.enabled", "false"
    )
    spark = builder.getOrCreate()
    limit_arrow_batches(spark, ENCODING_CHUNK_BYTES)
    docs_df = spark.read.parquet(f"{args.data_dir}/documents.parquet")
    write_token_store(
        docs_df,
        args.output,
        get_tokenizer_path(WORD_TOKENIZER_FILE),
        EOS_TOKEN_ID,
        by_word=True,
    )


if __name__ == "__main__":
    main()
