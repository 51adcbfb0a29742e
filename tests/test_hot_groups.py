"""Tests that operators which split skewed groups across tasks match single-task results."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, percentile, pmod, row_number, when

from jobsift.operators.components import connected_components
from jobsift.operators.ordering import (
    Frame,
    OrderedGroups,
    Running,
    first_per_key,
    top_k,
)
from jobsift.queries.market import QUARTILES, exact_percentiles
from tests import brute_force
from tests.builders import rows_of

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def skewed(spark):
    """Return a DataFrame with half its rows on one key, a quarter on a null key, and some null values."""
    id_col = col("id")
    return spark.range(2000).select(
        "id",
        when(id_col % 2 == 0, 7).when(id_col % 4 == 1, id_col % 101).alias("key"),
        when(id_col % 5 != 0, pmod(F.hash(id_col), lit(300))).alias("value"),
    )


def test_running_aggregates_match_native_window_functions(skewed):
    aggregates = {
        f"{function.__name__}_{frame.name}": Running(function, col("value"), frame)
        for function in (F.sum, F.min, F.max)
        for frame in Frame
    }
    groups = OrderedGroups.of(skewed, ["key"], ["id"])
    chunk_sizes_df = groups.chunked.where(col("key") == 7).groupBy("_chunk").count()
    assert chunk_sizes_df.agg(F.max("count")).first()[0] < 500

    bounds = {
        Frame.BEFORE: (Window.unboundedPreceding, -1),
        Frame.THROUGH: (Window.unboundedPreceding, Window.currentRow),
        Frame.AFTER: (1, Window.unboundedFollowing),
        Frame.ONWARD: (Window.currentRow, Window.unboundedFollowing),
    }
    window = Window.partitionBy("key").orderBy("id")
    expected_cols = [
        aggregate.function("value")
        .over(window.rowsBetween(*bounds[aggregate.frame]))
        .alias(name)
        for name, aggregate in aggregates.items()
    ]
    assert rows_of(groups.with_running(**aggregates).rows) == rows_of(
        skewed.select("*", *expected_cols)
    )


@pytest.mark.parametrize("k", [3, 40])
def test_top_k_matches_row_number_with_and_without_salting(skewed, set_conf, k):
    set_conf("spark.sql.optimizer.windowGroupLimitThreshold", 10)
    window = Window.partitionBy("key").orderBy("value", "id")
    ranked_df = skewed.withColumn("rank", row_number().over(window))
    expected = rows_of(ranked_df.where(col("rank") <= k))
    assert rows_of(top_k(skewed, ["key"], ["value", "id"], k)) == expected


def test_first_per_key_keeps_entire_row_including_nulls(skewed):
    first_rows_df = first_per_key(skewed, ["key"], ["id"]).where(col("key") == 7)
    assert rows_of(first_rows_df, "id", "value") == [(0, None)]


def test_exact_percentiles_match_builtin_percentile(skewed):
    non_null_df = skewed.dropna(subset="value")
    builtin_cols = [
        percentile("value", quantile).alias(name)
        for name, quantile in QUARTILES.items()
    ]
    expected_df = non_null_df.groupBy("key").agg(
        count("*").alias("size"), *builtin_cols
    )
    assert rows_of(
        exact_percentiles(non_null_df, ["key"], "value", QUARTILES)
    ) == rows_of(expected_df)


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(6)
    chain = rng.sample(range(-100, 100), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((2000, leaf) for leaf in range(1000, 1200)),
        (5, 5),
        (999, 999),
    ]
    edges += [
        (rng.randrange(3000, 3300), rng.randrange(3000, 3300)) for _ in range(150)
    ]
    rng.shuffle(edges)
    components_df = connected_components(
        spark.createDataFrame(edges, "a long, b long"), links_per_pass=40
    )
    assert rows_of(components_df) == sorted(
        brute_force.find_component_roots(edges).items()
    )
