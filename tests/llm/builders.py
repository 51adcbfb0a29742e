"""Builders for small document tables. All text is synthetic."""

import shutil
from collections.abc import Iterable
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from jobsift.sources.literals import create_literal_df

# Column names that the operators use internally.
COLLIDING_COLUMN_NAMES = (
    "row hits digest positions item_ids score quality label lot size fingerprint component_id node"
    " key stays rows owner winners edit version unit rank first ids n_tokens shard offset start"
    " stratum signals counts kept n_words"
).split()


def random_text(seed: int, num_words: int) -> str:
    """Generate ``num_words`` random words, deterministically for a given seed."""
    rng = Random(seed)
    syllables = [
        "ba",
        "ko",
        "mi",
        "ne",
        "ru",
        "sha",
        "te",
        "vo",
        "wen",
        "zi",
        "é",
        "ar",
    ]
    word_syllables = (
        rng.choices(syllables, k=rng.randint(1, 4)) for _ in range(num_words)
    )
    return " ".join(map("".join, word_syllables))


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n ",
    "one",
    "Two words",
    "It's  they'RE   we'll\n\n\n x  y  z  　 w\x1c \x1fq\x85 ",
    "İstanbul ΟΔΟΣ Straße é ́ ﬁ 漢字かな 🙂👍🏽 ࢏\U000323b0a 12345 ½",
    "a <|endoftext|>  <|endoftext|>b<|startoftext|> <|ENDOFTEXT|> <|endoftext",
    "nul\x00byte, dots... marks?!'s a.'s b,'t",
    "a" * 3001 + " " * 700 + "=" * 999,
    "same line\nsame line\n \n \nsame line\r\nsame line",
    "ho " * 200,
    "\n".join(random_text(seed, 40) for seed in range(900)),
]


def table(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema string."""
    struct_type = StructType.fromDDL(schema)
    return create_literal_df(
        spark, struct_type, [dict(zip(struct_type.names, row)) for row in rows]
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from (id, text) pairs, adding all ``COLLIDING_COLUMN_NAMES`` columns."""
    extra_columns = {name: lit(name) for name in COLLIDING_COLUMN_NAMES}
    return table(spark, "doc_id long, text string", rows).withColumns(extra_columns)


def labels(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from (id, label) pairs."""
    return table(spark, "doc_id long, label int", rows)


def collect_retained_rows(result_df: DataFrame) -> list[tuple]:
    """Collect (id, text) pairs from filtered ``documents``; fail if other columns changed."""
    assert result_df.columns == ["doc_id", "text", *COLLIDING_COLUMN_NAMES]
    rows = result_df.collect()
    assert all(list(row[2:]) == COLLIDING_COLUMN_NAMES for row in rows)
    return sort_nulls_first(row[:2] for row in rows)


def sort_nulls_first(rows: Iterable[tuple]) -> list[tuple]:
    """Return the rows as tuples in ascending order, nulls first."""
    return sorted(map(tuple, rows), key=lambda row: [(v is not None, v) for v in row])


def write_corpus(source_dir: Path, output_dir: Path) -> None:
    """Copy a corpus, adding ``EDGE_CASE_TEXTS`` with negative and very large ids."""
    for name in ("labels", "benchmark", "pages"):
        shutil.copyfile(source_dir / f"{name}.parquet", output_dir / f"{name}.parquet")
    source_table = pq.read_table(source_dir / "documents.parquet")
    edge_case_rows = [
        {"doc_id": (-1) ** n * (2**40 + n), "text": t}
        for n, t in enumerate(EDGE_CASE_TEXTS)
    ]
    combined_table = pa.concat_tables(
        [source_table, pa.Table.from_pylist(edge_case_rows, source_table.schema)]
    )
    pq.write_table(combined_table, output_dir / "documents.parquet")
