"""Measure how much data a query reads using Spark's scan metrics."""

from pyspark.sql import DataFrame


def count_scanned_rows(df: DataFrame) -> int:
    """Run a join-free query and return the number of rows in the row groups and pages it scans."""
    df.collect()
    scans = df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(
        scans.apply(n).metrics().apply("numOutputRows").value()
        for n in range(scans.size())
    )
