"""Small DataFrames built from Python values, such as a single request or a job's counters."""

from collections.abc import Iterable, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_literal_df(
    spark: SparkSession, schema: StructType, rows: Iterable[Mapping] = ()
) -> DataFrame:
    """Create a DataFrame from ``rows`` via Arrow, so the planner knows it is small or empty."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )
