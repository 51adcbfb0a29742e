"""Tests that scan and candidate pruning reduce work without changing search results."""

import re
from dataclasses import replace
from functools import partial

import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc_nulls_last,
    explode,
    input_file_name,
    length,
    lit,
    sequence,
    struct,
)

from jobsift.operators import lookups
from jobsift.operators.bitmaps import explode_members
from jobsift.operators.features import FEATURES
from jobsift.operators.fuzzy import typo_keys
from jobsift.operators.matching import SearchBatch, expand_words
from jobsift.operators.ordering import top_k
from jobsift.operators.requests import explode_words
from jobsift.queries.indexing import IndexFolder, build_index
from jobsift.queries.searching import (
    NEWEST_FIRST,
    Sort,
    select_top_candidates,
    index_jobs,
    select_page_candidates,
    page_hits,
    build_ranking_keys,
    build_search_responses,
    get_top_hits,
)
from jobsift.schemas import ANNUAL_MAX
from jobsift.session import run_concurrently
from jobsift.settings import RANKING_RULES, SearchSettings
from jobsift.sources.scratch import materialize
from tests import brute_force
from tests.builders import corpus, job, request_row, rows_of, table
from tests.scans import count_scanned_rows


@pytest.fixture(scope="module")
def index(spark, sample_dir):
    return index_jobs(spark, sample_dir)


@pytest.fixture(scope="module")
def saved(spark, sample_dir, index) -> SearchBatch:
    return SearchBatch.prepare(
        index, spark.read.parquet(f"{sample_dir}/search_requests.parquet")
    )


@pytest.fixture(scope="module")
def all_hits(saved) -> DataFrame:
    return materialize(saved.scored_hits([NEWEST_FIRST.field]), "hits")


@pytest.fixture
def plans(set_conf, monkeypatch) -> list[str]:
    """Capture the physical plan of each DataFrame written to Parquet during the test."""
    set_conf("spark.sql.maxMetadataStringLength", 100_000)
    captured_plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer: DataFrameWriter, path: str) -> None:
        captured_plans.append(get_executed_plan(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return captured_plans


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def find_table_scans(table_name: str, plans: list[str]) -> list[str]:
    return re.findall(rf"FileScan .*/{table_name}/.*", "\n".join(plans))


def prepare_search_batch(index, *parameters) -> SearchBatch:
    requests_df = table(
        index.documents.sparkSession, "search_requests", [request_row(1, *parameters)]
    )
    return SearchBatch.prepare(index, requests_df)


def test_top_hits_match_full_ranking_across_ranking_rules(spark, saved, all_hits):
    def assert_matches_full_ranking(*rules: str) -> None:
        settings = SearchSettings(ranking_rules=rules)
        pruned_df = get_top_hits(
            replace(saved, index=replace(saved.index, settings=settings)), 7
        )
        expected_df = top_k(
            all_hits, ["search_id"], [*build_ranking_keys(settings), "id"], 7
        )
        assert rows_of(pruned_df, *expected_df.columns) == rows_of(expected_df), rules

    run_concurrently(
        spark,
        partial(assert_matches_full_ranking, *RANKING_RULES),
        partial(assert_matches_full_ranking, "proximity", "exactness", "words", "sort"),
        partial(assert_matches_full_ranking, "attribute", "exactness", "typo", "words"),
        partial(assert_matches_full_ranking, "sort", "words"),
    )


def test_scores_only_top_k_candidates(saved, all_hits):
    scored_df = select_top_candidates(
        saved, [(saved.index.settings, NEWEST_FIRST)], lit(20)
    )
    tier = struct(-col("words"), "typos")
    page_df = top_k(all_hits, ["search_id"], [tier, "id"], 20)
    last_tiers_df = page_df.groupBy("search_id").agg(F.max(tier).alias("last_tier"))
    eligible_df = all_hits.join(last_tiers_df, "search_id").where(
        tier <= col("last_tier")
    )
    key_cols = ("search_id", "id")
    is_phrase = col("words") > 1
    is_single_word = col("words") == 1
    assert rows_of(scored_df.where(is_phrase), *key_cols) == rows_of(
        eligible_df.where(is_phrase), *key_cols
    )
    assert (
        2 * scored_df.where(is_single_word).count()
        < all_hits.where(is_single_word).count()
    )


def test_skips_scoring_tiers_that_end_before_page_offset(
    spark, sample_dir, index, all_hits
):
    requests_df = spark.read.parquet(f"{sample_dir}/search_requests.parquet")
    pagination_cols = {"page": lit(4), "page_size": lit(25)}
    batch = SearchBatch.prepare(index, requests_df.withColumns(pagination_cols))
    ranked_df = top_k(
        all_hits, ["search_id"], [*build_ranking_keys(index.settings), "id"], 100
    )
    page_df = page_hits(batch, [])
    assert rows_of(page_df) == rows_of(
        batch.per_request(ranked_df.where("rank > 75")), *page_df.columns
    )
    top_candidates_df = select_top_candidates(
        batch, [(index.settings, NEWEST_FIRST)], lit(100)
    )
    tie_groups = rows_of(
        select_page_candidates(batch).groupBy("search_id", "ahead").count()
    )
    assert all(offset < 100 and offset + count > 75 for _, offset, count in tie_groups)
    assert 0 < sum(count for *_, count in tie_groups) < top_candidates_df.count()


def test_reads_positions_only_for_terms_in_selected_tiers(spark, tmp_path):
    titles = ["night nurse ward", "night nurse", "night nruse", "ward"]
    jobs_df = table(
        spark, "jobs", [job(n, title=title) for n, title in enumerate(titles)]
    )
    folder = IndexFolder(spark, tmp_path)
    build_index(folder, corpus(spark)._replace(jobs=jobs_df))
    batch = prepare_search_batch(folder.open(), "night nurse ward")
    tiers_df = batch.tiers()

    def collect_terms(condition: str) -> set[str]:
        return {
            term
            for (term,) in rows_of(
                batch.postings_for(tiers_df.where(condition)), "term"
            )
        }

    assert collect_terms("words = 3") == {"night", "nurse", "ward"}
    assert collect_terms("words = 2 and typos = 0") == {"night", "nurse"}
    assert collect_terms("words = 2") == {"night", "nurse", "nruse"}
    assert collect_terms("words = 4") == set()


def test_broad_batch_skips_block_pruning_and_scans_postings_once(saved, plans):
    page_hits(saved, [])
    assert saved.candidate_blocks is None
    assert (
        len(find_table_scans("postings", plans))
        == len(find_table_scans("bitmaps", plans))
        == 1
    )
    assert not any(
        "description" in scan for scan in find_table_scans("documents", plans)
    )


def test_batch_selects_only_required_postings(saved, index, monkeypatch):
    expected_count = index.postings.join(saved.expansions, "term", "left_semi").count()
    assert saved.postings.count() == expected_count < index.postings.count() / 2
    monkeypatch.setattr(lookups, "MAX_LISTED", 50)
    range_filtered_df = replace(saved).postings
    assert (
        range_filtered_df.join(saved.expansions, "term", "left_semi").count()
        == expected_count
    )


def test_computes_exact_hit_counts_from_bitmaps(saved, all_hits, plans):
    counts_df = saved.hit_counts()
    assert rows_of(counts_df) == rows_of(all_hits.groupBy("search_id").count())
    assert not find_table_scans(
        "postings", [get_executed_plan(counts_df)]
    ) and "getbit" not in get_executed_plan(counts_df)
    assert 10 * saved.tiers().count() < all_hits.count()


def test_pushes_down_key_term_and_filter_predicates(index, plans):
    batch = prepare_search_batch(index, "C# developer", "Austin", 60_000.0)
    page_hits(batch, [])
    [typo_keys_scan] = find_table_scans("typo_keys", plans)
    assert "In(key, " in typo_keys_scan and not find_table_scans("vocabulary", plans)
    assert 10 * count_scanned_rows(batch.postings) < index.postings.count()
    for scan in find_table_scans("documents", plans):
        assert "LessThanOrEqual(city_key,austin)" in scan and "description" not in scan
        assert (
            f"Or(IsNull({ANNUAL_MAX}),GreaterThanOrEqual({ANNUAL_MAX},60000.0))" in scan
        )
    assert re.search(r"WindowGroupLimit .*, 20, Partial", plans[-1])
    # No job in Austin matches both words, so only the unfiltered search needs term positions.
    assert batch.tiers().where("words > 1").isEmpty() and not find_table_scans(
        "postings", plans
    )
    page_hits(prepare_search_batch(index, "C# developer"), [])
    [postings_scan] = find_table_scans("postings", plans)
    assert re.search(
        r"PartitionFilters: \[band#\d+ IN .*In\(term, \[csharp,", postings_scan
    )


def test_page_lookup_reads_only_matching_row_groups(index, plans):
    page_df = page_hits(
        prepare_search_batch(index, "developer"), ["display_description"]
    )
    assert not find_table_scans("postings", plans)
    [scan] = find_table_scans("documents", [get_executed_plan(page_df)])
    ids = sorted(hit.id for hit in page_df.collect())
    pushed_ids = ",".join(re.findall(r"In\(id, \[([\d,]+)\]\)", scan))
    assert len(ids) == 20 and pushed_ids == ",".join(map(str, ids))
    assert (
        3 * count_scanned_rows(index.documents.where(lookups.pushdown_isin("id", ids)))
        < 2 * 5_000
    )


def test_short_prefix_reads_one_posting_list_for_all_expansions(index):
    batch = prepare_search_batch(index, "s")
    assert batch.expansions.count() > 500
    assert {term for (term,) in rows_of(batch.bitmaps, "term")} - {"s"} == {"s*"}
    prefix_postings_df = index.postings.where(col("term").startswith("s"))
    bitmap_members_df = explode_members(batch.bitmaps).join(
        index.documents, ["block", "bit"]
    )
    assert set(rows_of(bitmap_members_df, "id", "attr")) == set(
        rows_of(prefix_postings_df, "id", "attr")
    )
    assert batch.postings.count() == prefix_postings_df.count()
    files_read = batch.postings.select(input_file_name()).distinct().count()
    assert 10 * files_read < len(index.postings.inputFiles())


def test_finds_documents_with_sparse_ids_across_segments(spark, tmp_path):
    def get_title(n: int) -> str:
        return ["cook", "night nurse", "nurse by night", "nruse", "nurse"][n % 5]

    row_numbers, id_step = range(40_000), 2**47 + 1
    title_col = lit(list(map(get_title, range(5))))[(col("n") % 5).cast("int")]
    row_number_col = explode(sequence("id", lit(row_numbers[-1])))
    jobs_df = table(spark, "jobs", [job(0)]).withColumn("n", row_number_col)
    jobs_df = jobs_df.withColumns({"id": -id_step * col("n"), "title": title_col})
    folder = IndexFolder(spark, tmp_path)
    build_index(folder, corpus(spark)._replace(jobs=jobs_df))
    assert folder.read("bitmaps").select("segment").distinct().count() > 4
    batch = prepare_search_batch(folder.open(), "nurse ni")
    expected = {n: brute_force.features("nurse ni", [[get_title(n)]]) for n in range(5)}
    assert rows_of(batch.scored_hits(), "id", *FEATURES) == sorted(
        (-id_step * n, *expected[n % 5]) for n in row_numbers if expected[n % 5]
    )


def test_rare_first_word_enables_block_pruning(index, plans):
    rare_terms_df = index.vocabulary.where(
        (col("doc_freq") == 1) & (length("term") == 3)
    )
    [rare_term] = rare_terms_df.agg(F.max("term")).first()
    batch = prepare_search_batch(index, f"{rare_term} and")
    matching_doc = (
        index.postings.where(col("term") == rare_term)
        .join(index.documents, "id")
        .first()
    )
    assert batch.candidate_blocks.values == [matching_doc.block]
    assert rows_of(page_hits(batch, []), "id") == [(matching_doc.id,)]
    [postings_scan] = find_table_scans("postings", plans)
    assert f"EqualTo(id,{matching_doc.id})" in postings_scan
    assert (
        10 * count_scanned_rows(batch.candidate_blocks.find(index.documents, "block"))
        < 5_000
    )
    assert (
        prepare_search_batch(index, f"developer {rare_term}").candidate_blocks is None
    )


@pytest.mark.parametrize(
    "changes",
    [{}, {"tolerate_typos": False}, {"one_typo_length": 3, "two_typos_length": 6}],
)
def test_stored_and_derived_typo_keys_expand_to_same_terms(saved, index, changes):
    settings = SearchSettings(**changes)
    words_df = explode_words(saved.searches)
    typo_keys_df = typo_keys(index.vocabulary, settings) if changes else index.typo_keys
    index = replace(index, settings=settings, typo_keys=typo_keys_df)
    expansions_df = replace(saved, lists=index.lists_of(words_df)).expansions
    expected_df = expand_words(words_df, index.vocabulary, settings)
    in_vocabulary_df = expansions_df.join(index.vocabulary, "term", "left_semi")
    assert rows_of(in_vocabulary_df, *expected_df.columns) == rows_of(expected_df)


def test_large_index_selects_only_top_hits_per_tier(index, as_if_large, set_conf):
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", 700)
    sorts = Sort(ANNUAL_MAX, descending=True), Sort(ANNUAL_MAX, descending=False)
    candidates_df = select_top_candidates(
        prepare_search_batch(index), [(index.settings, sort) for sort in sorts], lit(5)
    )
    ids = {job_id for (job_id,) in rows_of(candidates_df, "id")}
    assert len(ids) <= 2 * 5 * index.bitmaps.select("segment").distinct().count()
    for order in (desc_nulls_last, asc_nulls_last):
        assert {
            row.id for row in index.documents.orderBy(order(ANNUAL_MAX), "id").take(5)
        } <= ids


def test_large_phrase_search_gives_same_scores_without_shuffling_postings(
    saved, all_hits, as_if_large, plans
):
    hits_df = saved.scored_hits([NEWEST_FIRST.field])
    assert not find_table_scans("postings", [*plans, get_executed_plan(hits_df)])
    assert rows_of(hits_df) == rows_of(all_hits)


def test_large_phrase_search_matches_tokens_without_shuffling_positions(
    saved, all_hits, monkeypatch, plans
):
    monkeypatch.setattr("jobsift.operators.partitioning.BROADCAST_BYTES", 0)
    hits_df = saved.scored_hits([NEWEST_FIRST.field])
    assert rows_of(hits_df) == rows_of(all_hits)
    assert not any(
        "description" in scan for scan in find_table_scans("documents", plans)
    )
    assert not re.search(
        r"Exchange hashpartitioning.*\n.*positions#", get_executed_plan(hits_df)
    )


def test_response_computes_page_and_total_in_one_bitmap_scan(saved, plans):
    responses_df = build_search_responses(saved)
    assert (
        len(find_table_scans("bitmaps", [*plans, get_executed_plan(responses_df)])) == 1
    )
