"""Facet counts per field value, and the filter options shown before a query is entered."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lower

from jobsift.operators.matching import SearchBatch
from jobsift.operators.ordering import top_k
from jobsift.settings import DEFAULT_SETTINGS, SearchSettings


def facet_distribution(
    df: DataFrame, facets: Sequence[str], settings: SearchSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return ``doc_count`` and ``rank`` for each ``facet``'s first values in lexicographic order.

    Values are grouped case-insensitively, and each group is labeled with its minimum value.
    """
    settings.require_filterable(*facets)
    counts = (
        _count_facet_values(df, [], facets)
        .groupBy("facet", lower("value").alias("folded"))
        .agg(F.min("value").alias("value"), F.sum("count").alias("doc_count"))
    )
    top_values = top_k(counts, ["facet"], ["value"], settings.max_facet_values)
    return top_values.select("facet", "rank", "value", "doc_count")


def city_list(df: DataFrame, settings: SearchSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Return the city filter options as a 1-based ``position`` and a ``city``."""
    cities = facet_distribution(df, ["city"], settings)
    return cities.select(col("rank").alias("position"), col("value").alias("city"))


def hit_facets(batch: SearchBatch, facets: Sequence[str]) -> DataFrame:
    """Return the ``hit_count`` per request for each ``facet``'s first lowercased values."""
    settings = batch.index.settings
    settings.require_filterable(*facets)
    counts = (
        _count_facet_values(batch.hits(facets), ["search_id"], facets)
        .groupBy("search_id", "facet", lower("value").alias("value"))
        .agg(F.sum("count").alias("hit_count"))
    )
    top_values = top_k(
        counts, ["search_id", "facet"], ["value"], settings.max_facet_values
    )
    return batch.per_request(top_values.drop("rank"))


def _count_facet_values(
    df: DataFrame, group_cols: list[str], facets: Sequence[str]
) -> DataFrame:
    """Count rows by ``group_cols``, ``facet`` and case-sensitive, non-empty ``value``."""
    string_df = df.select(*group_cols, *(col(name).cast("string") for name in facets))
    unpivoted = string_df.unpivot(group_cols, list(facets), "facet", "value").where(
        col("value") != ""
    )
    return unpivoted.groupBy(*group_cols, "facet", "value").count()
