"""Tests for the physical plan properties that determine how the text operators scale."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from jobsift.llm.bpe import (
    BYTE_TOKENIZER_FILE,
    BytePairCodec,
    encode_documents,
    encode_with_digests,
)
from jobsift.llm.decontamination import compute_benchmark_overlap, drop_contaminated
from jobsift.llm.licenses import drop_by_license, scan_licenses
from jobsift.llm.line_dedup import remove_duplicate_spans
from jobsift.llm.periodic_runs import collapse_runs, build_run_report
from jobsift.llm.quality_classifier import (
    drop_low_quality,
    fit_quality_model,
    score_quality,
)
from jobsift.llm.segments import get_tokenizer_path
from jobsift.sources.scratch import materialize
from tests.llm.builders import labels


def plan_of(frame: DataFrame) -> str:
    return frame._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def docs(spark, corpus_dir):
    return spark.read.parquet(f"{corpus_dir}/documents.parquet")


def test_scoring_searching_and_encoding_are_single_pass_without_shuffle(
    spark, corpus_dir, docs
):
    benchmark_df = spark.read.parquet(f"{corpus_dir}/benchmark.parquet")
    model = fit_quality_model(docs, labels(spark, []))
    codec = BytePairCodec(get_tokenizer_path(BYTE_TOKENIZER_FILE))
    results = [
        score_quality(docs, model),
        drop_low_quality(docs, model, 0.3),
        compute_benchmark_overlap(docs, benchmark_df),
        drop_contaminated(docs, benchmark_df),
        encode_documents(docs, codec).where(col("n_tokens") > 0),
        encode_with_digests(docs),
        scan_licenses(docs),
        drop_by_license(docs, ["mit"]),
        build_run_report(docs),
        collapse_runs(docs),
    ]
    for plan in map(plan_of, results):
        assert plan.count("text_chunks(") == 1 and "Exchange" not in plan, plan


def test_span_dedup_reshuffles_only_texts_pending_span_extension(docs, monkeypatch):
    plans, tables = [], {}

    def materialize_spy(df: DataFrame, label: str) -> DataFrame:
        plans.append(plan_of(df))
        return tables.setdefault(label, materialize(df, label))

    monkeypatch.setattr("jobsift.llm.line_dedup.materialize", materialize_spy)
    plans.append(plan_of(remove_duplicate_spans(docs)))
    assert [plan.count("text_chunks(") for plan in plans] == [0, 1, 1, 0, 1]
    assert ["documents.parquet" in plan for plan in plans] == [
        True,
        True,
        True,
        False,
        False,
    ]
    assert 0 < tables["repeat-reviews"].where("is_pending").count() < docs.count() / 3
    assert "partial_min" in plans[1] and "Window" not in "".join(plans)
    assert "SortAggregate" not in plans[1]


def test_doc_id_filter_is_pushed_down_through_encoder(docs):
    assert "EqualTo(doc_id,7)" in plan_of(
        encode_with_digests(docs).where(col("doc_id") == 7)
    )
