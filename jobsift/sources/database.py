"""JDBC access to the system of record in a relational database."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from jobsift.schemas import STORED_TABLES
from jobsift.sources.literals import create_literal_df
from jobsift.sources.scratch import materialize


@dataclass(frozen=True)
class DatabaseStore:
    """Reads and appends to the ``companies``, ``jobs`` and ``job_skills`` tables at ``url``.

    ``options`` are Spark JDBC options, such as ``user`` and ``password``. ``connections`` limits
    the number of tasks that access the database concurrently.
    """

    spark: SparkSession
    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 16

    @property
    def companies(self) -> DataFrame:
        """The ``companies`` table."""
        return self.read("companies")

    @property
    def jobs(self) -> DataFrame:
        """The ``jobs`` table, including the stored annual pay columns."""
        return self.read("jobs")

    @property
    def job_skills(self) -> DataFrame:
        """The ``job_skills`` table, with one row per job and required skill."""
        return self.read("job_skills")

    def create_missing_tables(self) -> None:
        """Create missing tables from their schemas. Key constraints are left to the DBA."""
        for name, table in STORED_TABLES.items():
            empty_df = create_literal_df(self.spark, table.schema)
            empty_df.write.jdbc(
                self.url, name, mode="append", properties=dict(self.options)
            )

    def read(self, table: str) -> DataFrame:
        """Read a table in parallel, partitioned by key range, and cast to its declared schema."""
        table_def = STORED_TABLES[table]
        key = table_def.key[0]
        options = {"fetchsize": "10000", **self.options}
        bounds_query = (
            f"(SELECT MIN({key}) AS low, MAX({key}) AS high FROM {table}) bounds"
        )
        min_key, max_key = self.spark.read.jdbc(
            self.url, bounds_query, properties=options
        ).first()
        df = self.spark.read.jdbc(
            self.url,
            table,
            column=key,
            lowerBound=min_key or 0,
            upperBound=max_key or 0,
            numPartitions=self.connections,
            properties=options,
        )
        return df.select(
            [col(column.name).cast(column.dataType) for column in table_def.schema]
        )

    def append(self, table: str, df: DataFrame) -> DataFrame:
        """Insert ``df`` using one transaction per task. Its keys must not already exist."""
        # Materialize before writing, since the rows may be derived from the target table.
        df = materialize(df.select(STORED_TABLES[table].schema.names), table)
        options = {
            "numPartitions": str(self.connections),
            "batchsize": "5000",
            **self.options,
        }
        df.write.jdbc(self.url, table, mode="append", properties=options)
        return df
