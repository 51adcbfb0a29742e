"""Shared corpus fixtures for the text operator tests."""

import pyarrow.parquet as pq
import pytest

from tests.llm.builders import write_corpus


@pytest.fixture(scope="session")
def corpus_dir(data_root, tmp_path_factory) -> str:
    """Copy the smallest corpus, add edge-case documents, and return its path."""
    output_dir = tmp_path_factory.mktemp("corpus")
    write_corpus(data_root / "sf0.001", output_dir)
    return str(output_dir)


@pytest.fixture(scope="session")
def corpus_texts(corpus_dir) -> dict[int, str]:
    """Return the corpus texts keyed by ascending id, with nulls replaced by empty strings."""
    rows = (
        pq.read_table(f"{corpus_dir}/documents.parquet").sort_by("doc_id").to_pylist()
    )
    return {row["doc_id"]: row["text"] or "" for row in rows}
