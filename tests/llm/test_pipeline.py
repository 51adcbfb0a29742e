"""Per-stage and end-to-end tests for the corpus pipeline."""

import shutil

import pandas as pd
import pytest

import corpus_pipeline
from tests.llm.builders import (
    EDGE_CASE_TEXTS,
    documents,
    sort_nulls_first,
    collect_retained_rows,
    table,
)


def test_removes_injected_defects_and_keeps_clean_documents(
    spark, sample_dir, tmp_path
):
    for name in ("labels", "benchmark"):
        shutil.copyfile(f"{sample_dir}/{name}.parquet", tmp_path / f"{name}.parquet")
    sample_pdf = pd.read_parquet(f"{sample_dir}/documents.parquet")
    high_quality_pdf = sample_pdf.merge(
        pd.read_parquet(tmp_path / "labels.parquet")
    ).query("quality == 1")
    words = high_quality_pdf.query("lang == 'en'").text.str.split().explode()

    def generate_text(seed: int, n_words: int = 200) -> str:
        return " ".join(words.sample(n_words, random_state=seed))

    # Synthetic texts sampled from the corpus's words; "junk" is deliberately corrupted.
    passage = generate_text(0, 60)
    long_text = generate_text(1, 4_000)
    question = pd.read_parquet(tmp_path / "benchmark.parquet").text[0]
    injected_texts = {
        "clean": generate_text(2),
        "junk": generate_text(3).replace(" ", "%%% "),
        "original": long_text,
        "copy": long_text,
        "near copy": long_text + " end",
        "first host": f"{generate_text(4)} {passage} {generate_text(5)}",
        "second host": f"{generate_text(6)} {passage} {generate_text(7)}",
        "leak": f"{generate_text(8, 80)} {question}".replace(" ", "-", 95),
    }
    doc_ids = dict(zip(injected_texts, range(-len(injected_texts), 0)))
    injected_pdf = pd.DataFrame(
        {"doc_id": doc_ids.values(), "text": injected_texts.values(), "n_chars": 0}
    )
    pd.concat([sample_pdf, injected_pdf]).to_parquet(
        tmp_path / "documents.parquet", index=False
    )

    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert 0.7 * len(sample_pdf) < result_df.count() < 0.9 * len(sample_pdf)
    baseline_df = corpus_pipeline.encode(spark, spark.createDataFrame(injected_pdf), "")
    tokens_before, tokens_after = (
        dict(df["doc_id", "n_tokens"].collect()) for df in (baseline_df, result_df)
    )
    tokens_removed = {
        name: tokens_before[id_] - tokens_after[id_]
        for name, id_ in doc_ids.items()
        if id_ in tokens_after
    }
    assert tokens_removed.pop("second host") > 40
    assert tokens_removed == {"clean": 0, "original": 0, "first host": 0}


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[:-1])
def test_stage_handles_edge_case_rows_and_empty_input(spark, corpus_dir, name, stage):
    rows = [
        *enumerate(EDGE_CASE_TEXTS, -50),
        (None, "no id"),
        (-1, "twice over"),
        (-1, "twice over"),
    ]
    retained_rows = collect_retained_rows(
        stage(spark, documents(spark, rows), corpus_dir)
    )
    assert {(-50, None), (None, "no id"), (-1, "twice over"), rows[-4]} <= set(
        retained_rows
    )
    assert collect_retained_rows(stage(spark, documents(spark, []), corpus_dir)) == []


def test_encode_stage_handles_all_edge_case_rows(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "no id"), (3, "one")]
    encoded_df = corpus_pipeline.encode(spark, documents(spark, rows), "")
    assert sort_nulls_first(
        encoded_df.select("doc_id", encoded_df.n_tokens > 0).collect()
    ) == sort_nulls_first((doc_id, bool(text)) for doc_id, text in rows)


def test_empty_corpus_returns_empty_result(spark, corpus_dir, tmp_path):
    for name in ("labels", "benchmark"):
        shutil.copyfile(f"{corpus_dir}/{name}.parquet", tmp_path / f"{name}.parquet")
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert (
        corpus_pipeline.run(spark, str(tmp_path)).select("doc_id", "n_tokens").collect()
        == []
    )


def test_dedup_passages_recomputes_n_chars(spark):
    line = "one two three four five six seven eight"
    rows = [(1, line, 39), (2, f"Né\n{line}", 42), (3, None, None)]
    docs = table(spark, "doc_id long, text string, n_chars long", rows)
    deduped_df = corpus_pipeline.dedup_passages(spark, docs, "")
    assert deduped_df.dtypes == docs.dtypes
    assert sorted(map(tuple, deduped_df.collect())) == [rows[0], (2, "Né", 2), rows[2]]
