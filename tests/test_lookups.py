"""Tests that key lookups on sorted tables return the same rows as a join while skipping most data."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, explode, lit, md5

from jobsift.operators import lookups
from jobsift.operators.lookups import Keys, prune_by_keys
from jobsift.queries.loading import new_companies
from jobsift.sources.store import JobStore
from tests.builders import rows_of, table
from tests.scans import count_scanned_rows

NUMBERS = [-(2**63), -5, 0, 1, 2, 2**31, 2**63 - 1, *range(100, 800, 7)]
TEXTS = [
    "",
    " ",
    "it's",
    "a\\",
    "${x}",
    "`",
    "é",
    "漢字",
    "a*",
    "%",
    "\n",
    "--",
    "0",
    "NULL",
    "🙂",
]
TEXTS += map(str, range(1, 70))


@pytest.mark.parametrize("most_listed", [3, 1_000])
@pytest.mark.parametrize(("kind", "values"), [("long", NUMBERS), ("string", TEXTS)])
def test_key_lookup_finds_rows_above_and_below_in_list_limit(
    spark, monkeypatch, most_listed, kind, values
):
    monkeypatch.setattr(lookups, "MAX_LISTED", most_listed)
    keys_df = spark.createDataFrame(zip([None, *values[:-2] * 2]), f"key {kind}")
    stored_df = spark.createDataFrame(zip([None, *values]), f"id {kind}")
    assert rows_of(Keys.of(keys_df, "key").find(stored_df, "id")) == sorted(
        zip(values[:-2])
    )


def test_small_batch_skips_most_row_groups_of_large_store(spark, tmp_path):
    ids_df = spark.range(0, 600_000, 2).repartition(4)
    text_cols = dict.fromkeys(
        ["name", "city", "state", "country"], md5(col("id").cast("string"))
    )
    store = JobStore(spark, tmp_path)
    store.copy_in(companies=ids_df.withColumns({**text_cols, "employee_count": lit(1)}))
    files = [path.removeprefix("file://") for path in store.companies.inputFiles()]
    assert sum(pq.read_metadata(path).num_row_groups for path in files) > 30

    # Odd IDs fall within every row group's min/max range, so only Bloom filters can rule them out.
    batch_ids = [2, 300_000, *range(1, 600_000, 2_000)]
    batch_df = spark.range(1).select(explode(lit(batch_ids)).alias("id"))
    matched_df = prune_by_keys(store.companies.select("id"), batch_df, ["id"])
    assert (
        rows_of(matched_df) == [(2,), (300_000,)]
        and count_scanned_rows(matched_df) < 300_000 / 20
    )
    feed_df = table(
        spark, "company_feed", [{"row_no": n, "company_id": str(n)} for n in batch_ids]
    )
    assert rows_of(new_companies(feed_df, store.companies), "id") == list(
        zip(batch_ids[2:])
    )
