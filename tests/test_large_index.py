"""Tests for shuffling, caching and partitioning when building a large index."""

import re
from urllib.parse import urlparse

import pyarrow.parquet as pq

from jobsift.operators.documents import search_documents
from jobsift.operators.partitioning import split_scan
from jobsift.queries import indexing
from jobsift.queries.indexing import IndexFolder, build_index, upsert_index
from tests.builders import corpus, job, rows_of, job_skill_rows
from tests.test_index import collect_index_tables
from tests.test_search_pruning import get_executed_plan, plans

__all__ = ["plans"]

JOBS = [
    job(n, f"Nurse {n % 7}", description="night care", company_id=n % 3)
    for n in range(60)
]


def test_postings_and_bitmaps_are_written_once_with_no_shuffle_or_cache(
    spark, tmp_path, monkeypatch, plans
):
    baseline_index, direct_index = (
        IndexFolder(spark, tmp_path / name) for name in ("gathered", "direct")
    )
    changed_jobs = [job(1, "Cook"), job(70, "Night Cook")]
    build_index(baseline_index, corpus(spark, [JOBS[0], *changed_jobs, *JOBS[2:]]))
    plans.clear()
    monkeypatch.setattr(indexing, "BAND_FILE_BYTES", 0)
    build_index(direct_index, corpus(spark, JOBS))
    upsert_index(direct_index, corpus(spark, changed_jobs))
    inversion_plans = [
        plan for plan in plans if "MapInArrow" in plan and "bitmaps#" in plan
    ]
    assert len(inversion_plans) == 2
    assert not re.search("Exchange|InMemoryTableScan", "".join(inversion_plans))
    assert collect_index_tables(direct_index) == collect_index_tables(baseline_index)


def test_posting_ids_are_delta_encoded(spark, tmp_path):
    index = IndexFolder(spark, tmp_path)
    build_index(index, corpus(spark, JOBS))
    for file in index.read("postings").inputFiles():
        columns = (
            pq.read_metadata(urlparse(file).path).row_group(0).to_dict()["columns"]
        )
        [id_metadata] = [
            column for column in columns if column["path_in_schema"] == "id"
        ]
        assert (
            "DELTA_BINARY_PACKED" in id_metadata["encodings"]
            and not id_metadata["has_dictionary_page"]
        )


def test_split_scan_creates_more_partitions_than_cores(spark, tmp_path):
    spark.range(0, 1_200, numPartitions=12).write.parquet(f"{tmp_path}/rows")
    source_df = spark.read.parquet(f"{tmp_path}/rows")
    split_df = split_scan(source_df, 100)
    assert source_df.rdd.getNumPartitions() < 12 <= split_df.rdd.getNumPartitions()
    assert rows_of(split_df) == rows_of(source_df)


def test_descriptions_are_not_shuffled_by_company(spark, as_if_large):
    companies = [{"id": 1, "name": "Acme"}]
    documents_df = search_documents(
        corpus(spark, JOBS, companies=companies, job_skills=job_skill_rows(1, "Go"))
    )
    shuffle_inputs = re.findall(
        r"hashpartitioning\(company_id.*\n(.*)", get_executed_plan(documents_df)
    )
    assert shuffle_inputs and not any("description" in node for node in shuffle_inputs)
    assert rows_of(documents_df.where("id < 3"), "id", "company_name", "skills") == [
        (0, "", []),
        (1, "Acme", ["Go"]),
        (2, "", []),
    ]
