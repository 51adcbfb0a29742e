"""Tests for TableFolder and scratch storage."""

import random
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import lit, raise_error

from jobsift.schemas import ID, TEXT, build_schema
from jobsift.session import run_concurrently
from jobsift.sources import table_folder
from jobsift.sources.literals import create_literal_df
from jobsift.sources.scratch import materialize, scratch_scope, get_shared_dir
from jobsift.sources.table_folder import TableFolder
from tests.builders import rows_of

SCHEMA = build_schema(id=ID, value=TEXT)


def frame(spark, values: dict):
    return create_literal_df(
        spark, SCHEMA, [{"id": key, "value": value} for key, value in values.items()]
    )


def test_transaction_commits_atomically(spark, tmp_path):
    writer = TableFolder(spark, tmp_path)
    with writer.transaction():
        writer.append("one", frame(spark, {1: "a"}))
        writer.append("two", frame(spark, {2: "b"}))
        assert writer.has("one") and not TableFolder(spark, tmp_path).has("one")
    reader = TableFolder(spark, tmp_path)
    assert (reader.version, reader.has("one"), reader.has("two")) == (1, True, True)


def test_failed_write_rolls_back_transaction(spark, tmp_path):
    folder = TableFolder(spark, tmp_path)
    folder.append("t", frame(spark, {1: "a"}))
    failing_df = spark.range(4).withColumn("value", raise_error("stop").cast("string"))
    with pytest.raises(Exception, match="stop"), folder.transaction():
        folder.delete("t", spark.range(9))
        folder.append("t", failing_df)
    assert rows_of(folder.read("t")) == [(1, "a")]
    assert rows_of(TableFolder(spark, tmp_path).read("t")) == [(1, "a")]


def test_rejects_conflicting_writer(spark, tmp_path):
    first_writer = TableFolder(spark, tmp_path)
    second_writer = TableFolder(spark, tmp_path)
    first_writer.append("t", frame(spark, {1: "first"}))
    with pytest.raises(FileExistsError):
        second_writer.append("t", frame(spark, {2: "second"}))
    assert rows_of(TableFolder(spark, tmp_path).read("t")) == [(1, "first")]


def test_random_deletes_appends_and_upserts_match_dict_model(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(table_folder, "MAX_LAYERS", 3)
    rng = random.Random(5)
    folder = TableFolder(spark, tmp_path)
    expected = dict.fromkeys(range(12), "initial")
    folder.replace("t", frame(spark, expected))
    for step in range(9):
        values = dict.fromkeys(rng.sample(range(16), 4), f"step {step}")
        if step % 3 == 0:
            folder.delete("t", frame(spark, values).select("id"))
            expected = {
                key: value for key, value in expected.items() if key not in values
            }
        elif step % 3 == 1:
            folder.append(
                "t",
                frame(spark, {key: values[key] for key in values.keys() - expected}),
            )
            expected = values | expected
        else:
            folder.upsert("t", frame(spark, values), ["id"])
            expected |= values
        assert rows_of(TableFolder(spark, tmp_path).read("t")) == sorted(
            expected.items()
        )
    folder.compact("t")
    assert rows_of(folder.read("t")) == sorted(expected.items())


@pytest.mark.parametrize("layout", [(), ("value", "id")])
def test_compacts_small_layers_without_rewriting_base_layer(
    spark, tmp_path, monkeypatch, layout
):
    monkeypatch.setattr(table_folder, "MAX_LAYERS", 3)
    folder = TableFolder(spark, tmp_path)
    base_df = spark.range(50_000).withColumn("value", lit("old"))
    base_files = set(folder.replace("t", base_df, layout).inputFiles())
    for step in range(1, 4):
        folder.append("t", frame(spark, {-step: "new"}))
        folder.upsert("t", frame(spark, {step: "new"}), ["id"])
        folder.delete("t", frame(spark, {10 + step: ""}).select("id"))
        assert len(folder._layers("t")) <= 3
    assert base_files <= set(folder.read("t").inputFiles())
    assert rows_of(folder.read("t").groupBy("value").count()) == [
        ("new", 6),
        ("old", 49_994),
    ]


def test_scratch_tables_use_shared_dir_and_are_deleted_on_scope_exit(spark):
    def materialize_and_get_first_file(df) -> Path:
        return Path(materialize(df, "test").inputFiles()[0].removeprefix("file:"))

    unscoped_file = materialize_and_get_first_file(spark.range(3))
    with scratch_scope(spark):
        [scoped_file] = run_concurrently(
            spark, lambda: materialize_and_get_first_file(spark.range(3))
        )
        assert scoped_file.exists()
    assert unscoped_file.exists() and not scoped_file.exists()
    assert unscoped_file.is_relative_to(get_shared_dir(spark).removeprefix("file:"))


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared"}, sparkContext=context
    )
    assert get_shared_dir(configured_session) == "hdfs:///shared"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))
