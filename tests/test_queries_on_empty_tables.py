"""Tests for every query on a dataset where all tables except search_requests are empty."""

import pytest
from tests.comparison import connect
from tests.rough_data import write_empty_dataset

QUERIES_REQUIRING_FILES = ("load_csv_folder", "csv_to_search")


@pytest.fixture(scope="module")
def empty_dir(data_root, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    write_empty_dataset(data_root / "sf0.001", folder, keep=("search_requests",))
    return str(folder)


@pytest.fixture(scope="module")
def results(run_ahead, empty_dir):
    return run_ahead(empty_dir)


@pytest.mark.parametrize("name", QUERIES_REQUIRING_FILES)
def test_loading_fails_without_files(name, results):
    with pytest.raises(FileNotFoundError, match="no companies files"):
        results[name].result()
