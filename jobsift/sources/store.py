"""The system of record for companies, jobs and job skills.

All writes to these three core tables are validated against primary key, not-null and foreign key
constraints and recorded in a change log. Only ``copy_in`` and ``copy_rows``, which copy from
another store, skip validation.
"""

from collections.abc import Mapping, Sequence
from functools import partial, reduce
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from jobsift.operators.documents import Corpus
from jobsift.operators.integrity import (
    ConstraintError,
    anti_join,
    count_orphans,
    semi_join,
    reconcile,
    row_violations,
)
from jobsift.operators.lookups import Keys
from jobsift.schemas import (
    CHANGE_LOG,
    INPUT_TABLES,
    QUARANTINE,
    STORED_TABLES,
    StoredTable,
)
from jobsift.session import run_concurrently
from jobsift.sources.database import DatabaseStore
from jobsift.sources.table_folder import Layout, TableFolder, sorted_layout


class JobStore(TableFolder):
    """A folder-backed store for the core tables. A new folder is an empty store."""

    @property
    def companies(self) -> DataFrame:
        """The companies table."""
        return self.read("companies", STORED_TABLES["companies"].schema)

    @property
    def jobs(self) -> DataFrame:
        """The jobs table, including the stored annual pay."""
        return self.read("jobs", STORED_TABLES["jobs"].schema)

    @property
    def job_skills(self) -> DataFrame:
        """The skills required by each job."""
        return self.read("job_skills", STORED_TABLES["job_skills"].schema)

    @property
    def quarantine(self) -> DataFrame:
        """The feed rows that could not be loaded."""
        return self.read("quarantine", QUARANTINE)

    @property
    def position(self) -> dict:
        """The current change log position, JSON-serializable, for ``jobs_changed_since``."""
        return {"history": self.properties.get("history"), "version": self.version}

    def jobs_changed_since(self, position: dict | None) -> DataFrame | None:
        """Return the ``id`` of each job whose row, skills or company changed after ``position``.

        Returns ``None`` if the position is missing, belongs to another store, predates a
        ``copy_in``, or is ahead of this store, which may have been restored from a backup.
        """
        history_id = self.properties.get("history", "")
        if (
            not position
            or position["history"] != history_id
            or position["version"] > self.version
        ):
            return None
        log = self.read("change_log", CHANGE_LOG).where(
            col("version") > position["version"]
        )
        is_company = col("table_name") == "companies"
        company_jobs = Keys.of(log.where(is_company), "id").find(
            self.jobs, "company_id"
        )
        return (
            log.where(~is_company)
            .select("id")
            .union(company_jobs.select("id"))
            .distinct()
        )

    def jobs_with(self, ids: Keys) -> DataFrame:
        """Look up jobs by ``ids`` without shuffling the jobs table, for any number of keys."""
        return ids.fetch(self.located("jobs"), "id") if self.has("jobs") else self.jobs

    def insert(self, table: str, rows: DataFrame) -> DataFrame:
        """Insert ``rows`` and return them as stored.

        Raises ``ConstraintError`` and commits nothing if a primary key already exists or is
        duplicated, a required value is null, or a row references a missing company or job.
        Validation runs on the written files, so it sees the same data as readers would.
        """
        return self._store_checked(STORED_TABLES[table], rows, replaces=False)

    def append(self, table: str, rows: DataFrame, layout: Layout = ()) -> DataFrame:
        """Append ``rows`` to the table, delegating to ``insert`` for core tables."""
        if table in STORED_TABLES:
            return self.insert(table, rows)
        return super().append(table, rows, layout)

    def upsert(
        self,
        table: str,
        rows: DataFrame,
        key: Sequence[str],
        delete_keys: DataFrame | None = None,
    ) -> DataFrame:
        """Upsert ``rows`` by ``key`` and return them as stored.

        Core tables are validated as in ``insert``, except that a key may already exist. As in a
        database, an unchanged foreign key is not revalidated.
        """
        if table not in STORED_TABLES:
            return super().upsert(table, rows, key, delete_keys)
        if tuple(key) != STORED_TABLES[table].key or delete_keys is not None:
            raise ValueError(
                f"rows of {table} can only replace those with their primary key"
            )
        return self._store_checked(STORED_TABLES[table], rows, replaces=True)

    def delete(self, table: str, keys: DataFrame) -> None:
        """Delete the rows matching ``keys``. Core tables are matched on ``id`` or ``job_id`` only.

        Deleting a job cascades to its skills. Raises ``ConstraintError`` for a company that still
        has jobs.
        """
        if table not in STORED_TABLES:
            return super().delete(table, keys)
        key_column = STORED_TABLES[table].key[0]
        if keys.columns != [key_column]:
            raise ValueError(f"rows of {table} are deleted by {key_column} alone")
        if table == "companies":
            jobs = semi_join(self.jobs, keys.toDF("company_id"), ["company_id"])
            _raise_on_violations(table, jobs.agg(lit("foreign_key"), F.count("*")))
        with self.transaction():
            log_changes = partial(self._note_changes, table, keys)
            run_concurrently(
                self.spark, partial(super().delete, table, keys), log_changes
            )
            if table == "jobs":
                self.delete("job_skills", keys.toDF("job_id"))

    def replace(
        self, table: str, rows: DataFrame, layout: Layout = (), presorted: bool = False
    ) -> DataFrame:
        """Overwrite the table with ``rows``. Not allowed for core tables."""
        if table in STORED_TABLES:
            raise ValueError(
                f"{table} can be replaced only by copy_in, which checks nothing"
            )
        return super().replace(table, rows, layout, presorted)

    def copy_in(self, **tables: DataFrame) -> None:
        """Overwrite the named tables with data from another store, skipping validation."""
        with self.transaction():
            for name, rows in tables.items():
                self._create_stored(STORED_TABLES[name], rows)
            self.properties["history"] = uuid4().hex
            run_concurrently(
                self.spark, *(partial(self._add_rows, *item) for item in tables.items())
            )

    def copy_rows(self, table: str, rows: DataFrame) -> None:
        """Append ``rows`` from another store, skipping validation."""
        with self.transaction():
            if not self.has(table):
                self._create_stored(STORED_TABLES[table], rows)
            self._note_changes(table, self._add_rows(table, rows))

    def _create_stored(self, table: StoredTable, rows: DataFrame) -> None:
        self._create(
            table.name,
            rows.select(table.schema.names).schema,
            sorted_layout(*table.key),
        )

    def _store_checked(
        self, table: StoredTable, rows: DataFrame, replaces: bool
    ) -> DataFrame:
        """Write ``rows``, exposing them only after validation, even in an outer transaction."""
        existing = getattr(self, table.name)
        if replaces and list(table.key) == table.schema.names:
            # If every column is part of the key, updates are no-ops, so only insert new rows.
            rows, replaces = anti_join(rows, existing, table.key), False
        with self.transaction():
            if not self.has(table.name):
                self._create_stored(table, rows)
            folder = self._write_rows(table.name, rows)
            written = self._scan(table.name, [folder])
            run_concurrently(
                self.spark,
                lambda: _raise_on_violations(
                    table.name, self._violations(table, written, replaces)
                ),
                lambda: self._note_changes(table.name, written),
            )
            if replaces:
                self._add_layer(
                    table.name, {"removed": folder, "rows": [folder]}, table.key
                )
            else:
                self._add_layer(table.name, {"rows": [folder]})
        return written

    def _violations(
        self, table: StoredTable, rows: DataFrame, replaces: bool
    ) -> DataFrame:
        """Count the ``rows`` that would violate each constraint."""
        checks = row_violations(table, rows)
        existing = semi_join(getattr(self, table.name), rows, table.key)
        if not replaces:
            checks = checks.union(existing.agg(lit("primary_key"), F.count("*")))
        if fk := table.foreign_key:
            to_check = (
                rows.join(existing, [*table.key, fk.column], "left_anti")
                if replaces
                else rows
            )
            orphans = count_orphans(to_check, fk.column, getattr(self, fk.parent))
            checks = checks.union(orphans.select(lit("foreign_key"), "orphans"))
        return checks

    def _note_changes(self, table: str, rows: DataFrame) -> None:
        self.properties.setdefault("history", uuid4().hex)
        version = lit(self.version + 1).cast("long")
        entries = rows.select(version, lit(table), STORED_TABLES[table].key[0])
        self.append("change_log", entries.toDF(*CHANGE_LOG.names))


def _raise_on_violations(table: str, violations: DataFrame) -> None:
    if errors := [
        f"{rule} ({count} rows)" for rule, count in violations.collect() if count
    ]:
        raise ConstraintError(f"refused to write {table}: {', '.join(errors)}")


def open_target_store(
    spark: SparkSession, location: str, jdbc_options: Mapping[str, str] | None = None
) -> JobStore | DatabaseStore:
    """Open a store to publish to: a database if ``location`` is a JDBC URL, otherwise a folder."""
    if not location.startswith("jdbc:"):
        return JobStore(spark, location)
    database = DatabaseStore(spark, location, jdbc_options or {})
    database.create_missing_tables()
    return database


def publish_tables(source: Corpus, target: JobStore | DatabaseStore) -> None:
    """Copy rows missing from ``target``, deduplicated and parent tables first, unvalidated."""
    append_rows = target.copy_rows if isinstance(target, JobStore) else target.append
    for name, table in STORED_TABLES.items():
        missing = anti_join(getattr(source, name), getattr(target, name), table.key)
        # Only key-only tables, such as job_skills, may contain duplicates in the source.
        deduplicated = (
            missing.distinct() if list(table.key) == table.schema.names else missing
        )
        append_rows(name, deduplicated.select(table.schema.names))


def reconcile_tables(source: Corpus, target: Corpus) -> DataFrame:
    """Compare the non-derived columns of ``source`` and ``target``, per ``table_name``."""
    reports = []
    for name, table in STORED_TABLES.items():
        source_df = getattr(source, name).select(INPUT_TABLES[name].names)
        report = reconcile(source_df, getattr(target, name), table.key)
        reports.append(report.select(lit(name).alias("table_name"), "*"))
    return reduce(DataFrame.unionByName, reports)
