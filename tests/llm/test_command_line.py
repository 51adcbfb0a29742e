"""Tests for running the text operators as scripts. The conversation data is synthetic."""

import runpy

import pytest

from jobsift import llm
from jobsift.llm.token_store import TokenStore
from tests.llm.builders import documents, sort_nulls_first, table


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    """Provide a function that runs a script in the test session and returns its output path."""

    def run_script(module: str, data_dir: object) -> str:
        output_dir = f"{tmp_path}/{module} output"
        monkeypatch.setattr("sys.argv", [module, str(data_dir), output_dir])
        runpy.run_path(f"{llm.__path__[0]}/{module}.py", run_name="__main__")
        return output_dir

    return run_script


def test_jobs_read_input_dir_and_write_results(spark, tmp_path, run):
    inputs = {
        "documents": documents(spark, [(1, "a quoted line"), (2, None)]).select(
            "doc_id", "text"
        ),
        "benchmark": table(spark, "item_id long, text string", [(7, "Quoted line")]),
        "messages": table(
            spark, "conv_id long, role string, text string", [(1, "user", "Hello")]
        ),
        "tools": table(spark, "name string, parameters string", []),
    }
    for name, df in inputs.items():
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    report_df = spark.read.parquet(run("decontamination", tmp_path)).select(
        "doc_id", "contaminated"
    )
    assert sort_nulls_first(report_df.collect()) == [(1, True), (2, False)]
    assert TokenStore.open(run("token_store", tmp_path)).get(2).tolist() == [2]
    assert spark.read.parquet(run("tool_calls", tmp_path)).first().kind == "message"


def test_repair_job_writes_conversations_and_audits(spark, tmp_path, run):
    schema = "conv_id long, turn long, role string, text string"
    table(spark, schema, [(1, 5, "user", "Hi.")]).write.parquet(
        f"{tmp_path}/conversations.parquet"
    )
    output_dir = run("conversation_repair", tmp_path)
    turns_df = spark.read.parquet(f"{output_dir}/conversations.parquet").select(
        "turn", "role", "text"
    )
    assert sort_nulls_first(turns_df.collect()) == [
        (0, "user", "Hi."),
        (1, "assistant", ""),
    ]
    assert spark.read.parquet(f"{output_dir}/audits.parquet").first().audit == "KI"


@pytest.mark.parametrize(
    ("module", "source", "key"),
    [
        ("bpe", "documents", "doc_id"),
        ("html_extraction", "pages", "page_id"),
        ("licenses", "documents", "doc_id"),
        ("line_dedup", "documents", "doc_id"),
        ("periodic_runs", "documents", "doc_id"),
        ("quality_classifier", "documents", "doc_id"),
        ("quality_rules", "documents", "doc_id"),
        ("simhash", "documents", "doc_id"),
        ("toxicity", "documents", "doc_id"),
    ],
)
def test_job_writes_one_row_per_input_row(spark, data_root, run, module, source, key):
    input_df = spark.read.parquet(f"{data_root}/sf0.001/{source}.parquet")
    output_df = spark.read.parquet(run(module, data_root / "sf0.001"))
    assert sorted(output_df.select(key).collect()) == sorted(
        input_df.select(key).collect()
    )
