"""Run searches against a persisted index, using the settings it was built with.

``SearchBatch`` finds the hits and their ranking features. The jobs in this module rank, paginate
and count those hits and write the responses, for a single search or a table of requests.

A page is computed in three steps, each on fewer rows: count the hits per tier, score and sort the
hits in tiers that can reach the page, and look up the page's documents by id.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import zip_longest

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    inline,
    least,
    lit,
    min_by,
    sequence,
    struct,
    to_json,
    when,
)

from jobsift.functions.salary import with_annual_pay
from jobsift.operators import facets
from jobsift.operators.bitmaps import select_tiers, rank_tiers
from jobsift.operators.documents import DOCUMENT_FIELDS, Corpus, search_documents
from jobsift.operators.features import FEATURES
from jobsift.operators.inversion import term_postings
from jobsift.operators.lookups import Keys
from jobsift.operators.matching import SearchBatch, SearchIndex, expand_words
from jobsift.operators.members import TopKSpec
from jobsift.operators.ordering import collect_in_rank_order, top_k
from jobsift.operators.partitioning import skew_join
from jobsift.operators.requests import parse_requests, explode_words
from jobsift.queries.indexing import IndexFolder, build_index, count_terms
from jobsift.schemas import (
    ANNUAL_MAX,
    COMPANIES,
    INPUT_JOBS,
    JOB_SKILLS,
    SEARCH_REQUESTS,
)
from jobsift.settings import DEFAULT_SETTINGS, SearchSettings, camel_case
from jobsift.sources.exports import export
from jobsift.sources.literals import create_literal_df
from jobsift.sources.scratch import materialize, new_scratch_path, scratch_scope

TRIAL_RULES = ("words", "typo", "attribute", "exactness", "proximity", "sort")

LIST_FIELDS = ("display_title", "company_name")
CARD_FIELDS = (*LIST_FIELDS, "city", ANNUAL_MAX, "listed_at_timestamp")


@dataclass(frozen=True)
class Sort:
    """The document field and direction used by the ``sort`` rule. Nulls sort last."""

    field: str = "listed_at_timestamp"
    descending: bool = True


NEWEST_FIRST = Sort()

# The settings that define the ranking rules, paired with the spec for their ``sort`` rule.
RankingConfig = tuple[SearchSettings, Sort]


def index_jobs(spark: SparkSession, data_dir: str) -> SearchIndex:
    """Build and open the index (documents, postings and vocabulary) used by the searches below."""
    companies = spark.read.schema(COMPANIES.schema).parquet(
        f"{data_dir}/companies.parquet"
    )
    jobs = with_annual_pay(
        spark.read.schema(INPUT_JOBS).parquet(f"{data_dir}/jobs.parquet")
    )
    job_skills = spark.read.schema(JOB_SKILLS.schema).parquet(
        f"{data_dir}/job_skills.parquet"
    )

    folder = IndexFolder(spark, new_scratch_path(spark, "index"))
    build_index(folder, Corpus(companies, jobs, job_skills))
    return folder.open()


def search_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first page for "C# developer" at $60,000 a year or more, with ranking features."""
    index = index_jobs(spark, data_dir)
    return search(index, "C# developer", min_salary_annual=60_000)


def search_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every saved search and write the hits on its requested page."""
    requests = spark.read.schema(SEARCH_REQUESTS).parquet(
        f"{data_dir}/search_requests.parquet"
    )
    index = index_jobs(spark, data_dir)
    return answer_requests(index, requests, new_scratch_path(spark, "results"))


def match_query_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the indexed terms that match each word of each saved search, with edit distances."""
    companies = spark.read.schema(COMPANIES.schema).parquet(
        f"{data_dir}/companies.parquet"
    )
    jobs = with_annual_pay(
        spark.read.schema(INPUT_JOBS).parquet(f"{data_dir}/jobs.parquet")
    )
    job_skills = spark.read.schema(JOB_SKILLS.schema).parquet(
        f"{data_dir}/job_skills.parquet"
    )
    requests = spark.read.schema(SEARCH_REQUESTS).parquet(
        f"{data_dir}/search_requests.parquet"
    )

    words = explode_words(parse_requests(requests, DEFAULT_SETTINGS))
    documents = search_documents(Corpus(companies, jobs, job_skills))
    postings = term_postings(documents, DEFAULT_SETTINGS)
    vocabulary = materialize(count_terms(postings, DEFAULT_SETTINGS), "vocabulary")
    matches = words.join(expand_words(words, vocabulary, DEFAULT_SETTINGS), "word")
    return matches.select("request_id", "token_no", "token", "term", "distance")


def match_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all hits for each saved search, with their matched word and typo counts."""
    requests = spark.read.schema(SEARCH_REQUESTS).parquet(
        f"{data_dir}/search_requests.parquet"
    )
    batch = SearchBatch.prepare(index_jobs(spark, data_dir), requests)
    hits = batch.listed(batch.tiers())
    return batch.per_request(hits).select("request_id", "id", "words", "typos")


def rank_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all hits and their ranking features for each saved search with a non-empty query."""
    requests = spark.read.schema(SEARCH_REQUESTS).parquet(
        f"{data_dir}/search_requests.parquet"
    )
    batch = SearchBatch.prepare(index_jobs(spark, data_dir), requests).where(
        col("text") != ""
    )
    return batch.per_request(batch.scored_hits())


def export_results_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each saved search's full response as JSON, then read it back and summarize it."""
    requests = spark.read.schema(SEARCH_REQUESTS).parquet(
        f"{data_dir}/search_requests.parquet"
    )
    index = index_jobs(spark, data_dir)
    return summarize_responses(
        export_answers(index, requests, new_scratch_path(spark, "export"))
    )


def ranked_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each saved search's hits up to the pagination limit, with their page numbers."""
    requests = spark.read.schema(SEARCH_REQUESTS).parquet(
        f"{data_dir}/search_requests.parquet"
    )
    batch = SearchBatch.prepare(index_jobs(spark, data_dir), requests)
    return export(get_pageable_hits(batch), new_scratch_path(spark, "pages"))


def sort_by_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each saved search's first page with salary as the sort field, in both directions."""
    requests = spark.read.schema(SEARCH_REQUESTS).parquet(
        f"{data_dir}/search_requests.parquet"
    )
    batch = SearchBatch.prepare(index_jobs(spark, data_dir), requests)
    settings = batch.index.settings
    rankings = {
        "desc": (settings, Sort(ANNUAL_MAX, descending=True)),
        "asc": (settings, Sort(ANNUAL_MAX, descending=False)),
    }
    hits = get_top_hits_by_ranking(batch, rankings, settings.default_page_size)
    return batch.per_request(hits).select(
        "request_id", col("ranking").alias("direction"), "rank", "id", ANNUAL_MAX
    )


def compare_ranking_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how first pages change when the attribute and exactness rules precede proximity."""
    requests = spark.read.schema(SEARCH_REQUESTS).parquet(
        f"{data_dir}/search_requests.parquet"
    )
    batch = SearchBatch.prepare(index_jobs(spark, data_dir), requests)
    return compare_rankings(
        batch, replace(batch.index.settings, ranking_rules=TRIAL_RULES)
    )


def search_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each saved search's hits by city, state and work type."""
    requests = spark.read.schema(SEARCH_REQUESTS).parquet(
        f"{data_dir}/search_requests.parquet"
    )
    batch = SearchBatch.prepare(index_jobs(spark, data_dir), requests)
    return facets.hit_facets(batch, ["city", "state", "work_type"])


def total_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reported hit count for each saved search, without ranking the hits."""
    requests = spark.read.schema(SEARCH_REQUESTS).parquet(
        f"{data_dir}/search_requests.parquet"
    )
    batch = SearchBatch.prepare(index_jobs(spark, data_dir), requests)
    return compute_total_hits(batch).select("request_id", "total_hits")


def estimate_total_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each saved search's uncapped hit count, computed exactly from bitmaps."""
    requests = spark.read.schema(SEARCH_REQUESTS).parquet(
        f"{data_dir}/search_requests.parquet"
    )
    batch = SearchBatch.prepare(index_jobs(spark, data_dir), requests)
    document_count = lit(batch.index.documents.count()).cast("long")
    estimates = batch.per_request(batch.hit_counts(), "left").fillna(0, ["hits"])
    return estimates.select(
        "request_id",
        least("hits", document_count).alias("estimated_hits"),
        document_count.alias("total_indexed_jobs"),
    )


def search(
    index: SearchIndex,
    q: str | None = None,
    city: str | None = None,
    min_salary_annual: float | None = None,
    page: int | None = None,
    page_size: int | None = None,
    sort: Sort = NEWEST_FIRST,
    fields: Sequence[str] = CARD_FIELDS,
) -> DataFrame:
    """Return one sorted page of hits with ``rank``, ``id``, ``fields`` and the ranking features."""
    hits = page_hits(
        _prepare_single_request_batch(
            index, q, city, min_salary_annual, page, page_size
        ),
        fields,
        sort,
    )
    return hits.drop("request_id").orderBy("rank").limit(index.settings.max_page_size)


def execute_search(
    index: SearchIndex,
    q: str | None = None,
    city: str | None = None,
    min_salary_annual: float | None = None,
    page: int | None = None,
    page_size: int | None = None,
    sort: Sort = NEWEST_FIRST,
) -> dict:
    """Run a single search and return its response as a dict.

    The keys are ``hits``, ``totalHits``, ``totalIndexedJobs``, ``page`` and ``pageSize``.
    Intermediate tables are cleaned up, so it is safe to call repeatedly in a long-running session.
    """
    with scratch_scope(index.documents.sparkSession):
        batch = _prepare_single_request_batch(
            index, q, city, min_salary_annual, page, page_size
        )
        response = build_search_responses(batch, sort).drop("requestId")
        [[payload]] = response.select(
            to_json(struct("*"), {"ignoreNullFields": "false"})
        ).collect()
    return json.loads(payload)


def answer_requests(
    index: SearchIndex,
    requests: DataFrame,
    output: str,
    fields: Sequence[str] = LIST_FIELDS,
) -> DataFrame:
    """Write each request's page of hits to the ``output`` directory and return the written rows."""
    hits = page_hits(SearchBatch.prepare(index, requests), fields)
    return export(hits.select("request_id", "rank", "id", *fields), output)


def export_answers(index: SearchIndex, requests: DataFrame, output: str) -> DataFrame:
    """Write each request's full response to ``output`` as JSON Lines and read the result back."""
    return export(
        build_search_responses(SearchBatch.prepare(index, requests)), output, "json"
    )


def build_ranking_keys(
    settings: SearchSettings, sort: Sort = NEWEST_FIRST
) -> list[Column]:
    """Return one numeric sort key per ranking rule, in rule order. Lower values rank first."""
    settings.require_sortable(sort.field)
    sort_value = col(sort.field).cast("double")
    keys_by_rule = {
        "words": -col("words"),
        "typo": col("typos"),
        "proximity": col("proximity"),
        "attribute": col("attribute"),
        "sort": coalesce(
            -sort_value if sort.descending else sort_value, lit(float("inf"))
        ),
        "exactness": -col("exactness"),
    }
    return [keys_by_rule[rule] for rule in settings.ranking_rules]


def select_top_candidates(
    batch: SearchBatch,
    rankings: Sequence[RankingConfig],
    depth: Column,
    fields: Sequence[str] = (),
) -> DataFrame:
    """Return scored hits that may be in their search's top ``depth`` under any of ``rankings``.

    A hit is pruned only if at least ``depth`` hits rank ahead of its tier, so pages are unaffected.
    """
    for settings, sort in rankings:
        settings.require_sortable(sort.field)
    tiers = batch.tiers()
    rules = [settings.ranking_rules for settings, _ in rankings]
    top_tiers = select_tiers(tiers, rank_tiers(tiers, rules, depth)).drop(
        "ahead", "skipped"
    )
    fields = sorted({*fields, *(sort.field for _, sort in rankings)})
    return batch.scored(top_tiers, fields, best=_build_top_k_spec(rankings, depth))


def select_page_candidates(
    batch: SearchBatch, sort: Sort = NEWEST_FIRST, tiers: DataFrame | None = None
) -> DataFrame:
    """Return scored hits that may appear on a requested page of their search.

    Tiers before those pages are counted but not scored. ``ahead`` is a rank offset: hits with the
    same value take the ranks that follow it. Pass ``tiers`` to reuse the batch's computed tiers.
    """
    tiers = batch.tiers() if tiers is None else tiers
    rules = batch.index.settings.ranking_rules
    page_tiers = rank_tiers(tiers, [rules], col("depth"), col("skipped"))
    top_k_spec = _build_top_k_spec([(batch.index.settings, sort)], col("depth"))
    return batch.scored(
        select_tiers(tiers, page_tiers).drop("skipped"), [sort.field], best=top_k_spec
    )


def build_sort_key(settings: SearchSettings, sort: Sort = NEWEST_FIRST) -> Column:
    """Return the key for the ``sort`` rule, or a constant if that rule is not configured."""
    keys_by_rule = dict(zip(settings.ranking_rules, build_ranking_keys(settings, sort)))
    return keys_by_rule.get("sort", lit(0.0))


def get_top_hits(
    batch: SearchBatch, k: int, sort: Sort = NEWEST_FIRST, fields: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``k`` hits per ``search_id`` with ``rank``, breaking ties by ascending id."""
    settings = batch.index.settings
    hits = select_top_candidates(batch, [(settings, sort)], lit(k), fields).drop(
        "depth"
    )
    return top_k(hits, ["search_id"], [*build_ranking_keys(settings, sort), "id"], k)


def get_top_hits_by_ranking(
    batch: SearchBatch, rankings: dict[str, RankingConfig], k: int
) -> DataFrame:
    """Compute ``get_top_hits`` for each named ``ranking`` in a single pass over the index."""
    keys_by_ranking = {
        name: build_ranking_keys(*ranking) for name, ranking in rankings.items()
    }
    key_names = [f"key_{n}" for n in range(max(map(len, keys_by_ranking.values())))]

    def build_key_struct(ranking: str) -> Column:
        padded_keys = zip_longest(keys_by_ranking[ranking], key_names, fillvalue=lit(0))
        key_columns = (key.cast("double").alias(name) for key, name in padded_keys)
        return struct(lit(ranking).alias("ranking"), *key_columns)

    hits = select_top_candidates(batch, list(rankings.values()), lit(k)).drop("depth")
    hits = hits.select("*", inline(array(*map(build_key_struct, rankings))))
    return top_k(hits, ["search_id", "ranking"], [*key_names, "id"], k).drop(*key_names)


def page_hits(
    batch: SearchBatch,
    fields: Sequence[str],
    sort: Sort = NEWEST_FIRST,
    tiers: DataFrame | None = None,
) -> DataFrame:
    """Return each request's page of hits with ``rank``, ``id``, document ``fields`` and features.

    Ranking uses only ids and numeric columns. The remaining ids are pushed down into the document
    scan, which skips row groups that contain none of them.
    """
    sort_keys = [*build_ranking_keys(batch.index.settings, sort), "id"]
    depth = col("depth")
    hits = select_page_candidates(batch, sort, tiers)
    group_keys = ["search_id", "ahead"]
    shallow_depth = batch.extent.shallow_depth or 0
    full_depth = batch.extent.full_depth or 0
    if full_depth > shallow_depth > 0:
        # Prune shallow searches first, within each task. Each hit of a deep search forms its own
        # group, so none is dropped.
        hits = hits.withColumn("alone", when(depth > shallow_depth, col("id")))
        hits = top_k(hits, [*group_keys, "alone"], sort_keys, shallow_depth).drop(
            "alone", "rank"
        )
    overall_rank = (col("ahead") + col("rank")).cast("int")
    ranked_hits = top_k(hits, group_keys, sort_keys, full_depth).withColumn(
        "rank", overall_rank
    )
    requested_ranks = batch.requests.select(
        "request_id",
        "search_id",
        explode(sequence("first_rank", "last_rank")).alias("rank"),
    )
    page = skew_join(requested_ranks, ranked_hits, ["search_id", "rank"], "request_id")
    page = materialize(page.select("request_id", "rank", "id", *FEATURES), "page")
    enriched_hits = page.join(
        Keys.of(page, "id").find(batch.index.documents, "id"), "id"
    )
    return enriched_hits.select("request_id", "rank", "id", *fields, *FEATURES)


def get_pageable_hits(batch: SearchBatch) -> DataFrame:
    """Return all hits up to ``max_total_hits``, paginated at the default page size."""
    settings = batch.index.settings
    offset = col("rank") - 1
    return batch.per_request(get_top_hits(batch, settings.max_total_hits)).select(
        "request_id",
        "rank",
        (floor(offset / settings.default_page_size) + 1).cast("int").alias("page_no"),
        (offset % settings.default_page_size + 1).alias("position_on_page"),
        "id",
    )


def compute_total_hits(batch: SearchBatch, tiers: DataFrame | None = None) -> DataFrame:
    """Return each request's pagination values and ``total_hits``, capped at ``max_total_hits``."""
    hit_counts = batch.per_request(
        batch.hit_counts(tiers), "left", ["page", "page_size"]
    )
    hit_counts = hit_counts.fillna(0, ["hits"])
    capped_count = least("hits", lit(batch.index.settings.max_total_hits))
    return hit_counts.select(
        "request_id", "page", "page_size", capped_count.alias("total_hits")
    )


def build_search_responses(batch: SearchBatch, sort: Sort = NEWEST_FIRST) -> DataFrame:
    """Build one row per request in the JSON response schema, including requests with no hits."""
    hit = struct(*(col(name).alias(camel_case(name)) for name in DOCUMENT_FIELDS))
    tiers = batch.tiers()
    hits = page_hits(
        batch, [name for name in DOCUMENT_FIELDS if name != "id"], sort, tiers
    )
    pages = hits.groupBy("request_id").agg(collect_in_rank_order(hit).alias("hits"))
    return (
        compute_total_hits(batch, tiers)
        .join(pages, "request_id", "left")
        .select(
            col("request_id").alias("requestId"),
            coalesce("hits", array()).alias("hits"),
            col("total_hits").alias("totalHits"),
            lit(batch.index.documents.count()).cast("long").alias("totalIndexedJobs"),
            "page",
            col("page_size").alias("pageSize"),
        )
    )


def compare_rankings(batch: SearchBatch, trial: SearchSettings) -> DataFrame:
    """Compare each request's first page under the current and ``trial`` ranking rules."""
    current = batch.index.settings
    rankings = {"current": (current, NEWEST_FIRST), "trial": (trial, NEWEST_FIRST)}
    pages = get_top_hits_by_ranking(batch, rankings, current.default_page_size)
    ranks = pages.groupBy("search_id", "id").agg(
        F.max(when(col("ranking") == "current", col("rank"))).alias("current_rank"),
        F.max(when(col("ranking") == "trial", col("rank"))).alias("trial_rank"),
    )
    counts = {
        "page_hits": F.count("current_rank"),
        "shared_hits": F.count(col("current_rank") + col("trial_rank")),
        "same_rank_hits": count_if(col("current_rank") == col("trial_rank")),
    }
    summary = ranks.groupBy("search_id").agg(
        *(count.cast("int").alias(name) for name, count in counts.items()),
        min_by("id", "current_rank").alias("current_top_id"),
        min_by("id", "trial_rank").alias("trial_top_id"),
    )
    return batch.per_request(summary, "left").fillna(0, list(counts))


def summarize_responses(responses: DataFrame) -> DataFrame:
    return responses.select(
        col("requestId").alias("request_id"),
        "page",
        col("pageSize").alias("page_size"),
        col("totalHits").alias("total_hits"),
        col("totalIndexedJobs").alias("total_indexed_jobs"),
        col("hits.id").alias("hit_ids"),
        col("hits.displayTitle").alias("hit_titles"),
    )


def _build_top_k_spec(rankings: Sequence[RankingConfig], depth: Column) -> TopKSpec:
    return TopKSpec([build_sort_key(*ranking) for ranking in rankings], depth)


def _prepare_single_request_batch(
    index: SearchIndex, *parameters: object
) -> SearchBatch:
    request = dict(zip(SEARCH_REQUESTS.names, (0, *parameters), strict=True))
    requests = create_literal_df(
        index.documents.sparkSession, SEARCH_REQUESTS, [request]
    )
    return SearchBatch.prepare(index, requests)
