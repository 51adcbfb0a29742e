"""Primary key, not-null and foreign key constraint checks, implemented with joins."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from jobsift.operators.lookups import prune_by_keys
from jobsift.operators.partitioning import skew_join
from jobsift.schemas import STORED_TABLES, TEXT, StoredTable


class ConstraintError(ValueError):
    """Raised when a write is rejected because its rows violate a table constraint."""


def anti_join(df: DataFrame, stored: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return the rows of ``df`` whose key is not in ``stored``."""
    return df.join(
        prune_by_keys(stored.select(*key_cols), df, key_cols),
        list(key_cols),
        "left_anti",
    )


def semi_join(stored: DataFrame, df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return the rows of ``stored`` whose key is in ``df``."""
    return prune_by_keys(stored, df, key_cols).join(
        df.select(*key_cols), list(key_cols), "left_semi"
    )


def repair_company_links(jobs: DataFrame, companies: DataFrame) -> DataFrame:
    """Set ``company_id`` to null where it references no company, keeping every job."""
    company_ids = companies.select(
        col("id").alias("company_id"), col("id").alias("known_company")
    )
    joined = skew_join(
        jobs,
        prune_by_keys(company_ids, jobs, ["company_id"]),
        ["company_id"],
        "id",
        "left",
    )
    return joined.withColumn("company_id", col("known_company")).drop("known_company")


def drop_orphans(df: DataFrame, fk_col: str, parents: DataFrame) -> DataFrame:
    """Keep only the rows whose ``fk_col`` references an id in ``parents``."""
    parent_ids = prune_by_keys(parents.select(col("id").alias(fk_col)), df, [fk_col])
    return df.join(parent_ids, fk_col, "left_semi")


def count_orphans(df: DataFrame, fk_col: str, parents: DataFrame) -> DataFrame:
    """Return a single-row count of ``orphans``: rows whose non-null ``fk_col`` has no parent."""
    per_parent = (
        df.where(col(fk_col).isNotNull()).groupBy(col(fk_col).alias("id")).count()
    )
    orphans = anti_join(per_parent, parents, ["id"])
    return orphans.agg(coalesce(F.sum("count"), lit(0)).alias("orphans"))


def row_violations(table: StoredTable, df: DataFrame) -> DataFrame:
    """Count ``violations`` per ``rule_name`` for the primary key and required columns in ``df``."""
    required_cols = [name for name in table.required if name in df.columns]
    not_null_rules = [f"not_null:{name}" for name in required_cols]
    per_key = df.groupBy(*table.key).agg(
        count("*").alias("copies"),
        *(
            count_if(isnull(name)).alias(rule)
            for name, rule in zip(required_cols, not_null_rules)
        ),
    )
    is_key_complete = reduce(and_, map(isnotnull, table.key))
    per_key = per_key.withColumn(
        "primary_key", when(is_key_complete, col("copies") - 1).otherwise(0)
    )
    totals = per_key.agg(
        *(
            coalesce(F.sum(rule), lit(0)).alias(rule)
            for rule in (*not_null_rules, "primary_key")
        )
    )
    return totals.unpivot([], None, "rule_name", "violations")


def audit_constraints(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count ``violations`` per ``table_name`` and ``rule_name``, including zero counts."""
    reports = []
    for name, df in tables.items():
        table = STORED_TABLES[name]
        report = row_violations(table, df)
        if foreign_key := table.foreign_key:
            orphans = count_orphans(df, foreign_key.column, tables[foreign_key.parent])
            report = report.union(orphans.select(lit("foreign_key"), "orphans"))
        reports.append(report.select(lit(name).alias("table_name"), "*"))
    return reduce(DataFrame.unionByName, reports)


def differing_columns(left: str, right: str, columns: Sequence[str]) -> Column:
    """Return the names of the ``columns`` that differ between two structs (null-safe)."""
    names = (
        when(~col(left)[name].eqNullSafe(col(right)[name]), name) for name in columns
    )
    return array_compact(array(*names))


def reconcile(
    source: DataFrame, target: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Report the target's row, null and empty-string counts and ``mismatches`` per source column.

    A mismatch is a key that exists on only one side, or whose values differ between the two.
    """
    # Deduplicate the source so that duplicate keys do not fan out the target's rows in the join.
    expected = source.select(*key_cols, struct("*").alias("original")).dropDuplicates(
        list(key_cols)
    )
    actual = target.select(*key_cols, struct(*source.columns).alias("copy"))
    joined = expected.join(actual, list(key_cols), "full")

    def build_column_report(name: str, is_text: bool) -> Column:
        source_value = col("original")[name]
        target_value = col("copy")[name]
        is_mismatch = (
            isnull("original") | isnull("copy") | ~source_value.eqNullSafe(target_value)
        )
        return struct(
            lit(name).alias("column_name"),
            count("copy").alias("row_count"),
            (count("copy") - count(target_value)).alias("null_count"),
            count_if(target_value == "" if is_text else lit(False)).alias(
                "empty_count"
            ),
            count_if(is_mismatch).alias("mismatches"),
        )

    reports = [
        build_column_report(field.name, field.dataType == TEXT)
        for field in source.schema
    ]
    return joined.agg(array(*reports).alias("reports")).select(inline("reports"))
