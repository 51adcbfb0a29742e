"""Fallback searches on stored titles that need no index: trigram similarity and substring match.

Both compare distinct query texts with distinct titles, and only for candidate pairs produced by an
equi-join on a shared character n-gram.
"""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_max,
    col,
    collect_list,
    concat,
    explode,
    explode_outer,
    get,
    instr,
    least,
    left,
    lit,
    lower,
    octet_length,
    posexplode,
    regexp_extract_all,
    size,
    sort_array,
    struct,
)

from jobsift.functions.salary import with_annual_pay
from jobsift.functions.text import trigrams
from jobsift.operators.partitioning import (
    skew_join,
    skew_join_with_size,
    repartition_if_small,
)
from jobsift.schemas import INPUT_JOBS, SEARCH_REQUESTS
from jobsift.sources.scratch import materialize

MIN_TRIGRAM_SIMILARITY = Fraction(3, 10)

# A substring query's join key is its prefix, using the longest of these lengths that fits.
_ANCHOR_LENGTHS = (1, 3, 6)
_BYTES_PER_ROW, _BYTES_PER_TRIGRAM = 64, 16


def title_trigram_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the jobs whose title is similar to each saved search's query text."""
    jobs = with_annual_pay(
        spark.read.schema(INPUT_JOBS).parquet(f"{data_dir}/jobs.parquet")
    )
    requests = spark.read.schema(SEARCH_REQUESTS).parquet(
        f"{data_dir}/search_requests.parquet"
    )
    return find_similar_titles(jobs, requests)


def title_substring_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the jobs whose title contains each saved search's query text."""
    jobs = with_annual_pay(
        spark.read.schema(INPUT_JOBS).parquet(f"{data_dir}/jobs.parquet")
    )
    requests = spark.read.schema(SEARCH_REQUESTS).parquet(
        f"{data_dir}/search_requests.parquet"
    )
    return find_titles_containing(jobs, requests)


def find_similar_titles(
    jobs: DataFrame, requests: DataFrame, threshold: Fraction = MIN_TRIGRAM_SIMILARITY
) -> DataFrame:
    """Return request-job pairs whose query and title reach a trigram Jaccard ``threshold``."""
    queries = requests.select("request_id", lower("q").alias("q"))
    job_titles = jobs.select("id", lower("title").alias("folded"))
    overlap = size("shared")
    union_size = size("by_rarity") + size("trigrams") - overlap
    # Exploding prevents Spark from recomputing the intersection for each reference to it.
    intersection = explode(array(array_intersect("by_rarity", "trigrams")))
    matches = (
        find_trigram_candidates(
            _repartition_distinct_titles(job_titles),
            queries.select("q").distinct(),
            threshold,
        )
        .withColumn("shared", intersection)
        # Deduplicate pairs that joined on several trigrams by keeping the row for the rarest.
        .where(get("shared", 0) == col("trigram"))
        .where(overlap * threshold.denominator >= union_size * threshold.numerator)
        .select("folded", "q", (overlap / union_size).alias("similarity"))
    )
    results = skew_join(job_titles, matches, ["folded"], "id").join(queries, "q")
    return results.select("request_id", "id", "similarity")


def find_trigram_candidates(
    titles: DataFrame, texts: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return candidate pairs of title (``folded``) and query (``q``), with a shared ``trigram``.

    Uses prefix filtering: ``by_rarity`` sorts a query's trigrams by ascending frequency in titles.
    A pair's rarest shared trigram must be followed by enough others to reach the threshold, so the
    most frequent ones are never used as join keys (Xiao et al., "Efficient Similarity Joins for
    Near Duplicate Detection", 2008).
    """
    title_trigrams = _explode_trigrams(titles, "folded")
    frequencies = title_trigrams.groupBy("trigram").count()
    by_rarity = sort_array(collect_list(struct("count", "trigram")))["trigram"]
    query_trigrams = _explode_trigrams(texts, "q").join(frequencies, "trigram", "left")
    query_trigrams = materialize(
        query_trigrams.groupBy("q").agg(by_rarity.alias("by_rarity")), "texts"
    )
    query_size = size("by_rarity")
    title_size = size("trigrams")
    remaining = query_size - col("pos")
    probes = query_trigrams.select("*", posexplode("by_rarity").alias("pos", "trigram"))
    probes = probes.where(
        remaining * threshold.denominator >= query_size * threshold.numerator
    )
    row_bytes = octet_length("q") + _BYTES_PER_TRIGRAM * query_size + _BYTES_PER_ROW
    probe_bytes = probes.agg(F.sum(row_bytes)).first()[0] or 0
    max_overlap = least(remaining, title_size)
    can_match = (
        max_overlap * threshold.denominator
        >= (query_size + title_size - max_overlap) * threshold.numerator
    )
    return skew_join_with_size(
        title_trigrams, probes, probe_bytes, ["trigram"], "folded"
    ).where(can_match)


def find_titles_containing(jobs: DataFrame, requests: DataFrame) -> DataFrame:
    """Return case-insensitive substring matches of queries in job titles, with ``match_start``."""
    queries = requests.where(col("q") != "").select("request_id", lower("q").alias("q"))
    anchor_length = array_max(
        F.filter(lit(list(_ANCHOR_LENGTHS)), lambda n: n <= F.length("q"))
    )
    anchors = (
        queries.select("q").distinct().withColumn("anchor", left("q", anchor_length))
    )
    anchor_bytes = (
        anchors.agg(F.sum(octet_length("q") + _BYTES_PER_ROW)).first()[0] or 0
    )
    job_titles = jobs.select("id", "title", lower("title").alias("folded"))
    ngrams = [
        regexp_extract_all("folded", lit(f"(?s)(?=(.{{{length}}}))."), 1)
        for length in _ANCHOR_LENGTHS
    ]
    anchor = explode(array_distinct(concat(*ngrams)))
    title_ngrams = _repartition_distinct_titles(job_titles).withColumn("anchor", anchor)
    matches = (
        skew_join_with_size(title_ngrams, anchors, anchor_bytes, ["anchor"], "folded")
        .withColumn("match_start", instr("folded", col("q")))
        .where(col("match_start") > 0)
    )
    results = skew_join(job_titles, matches, ["folded"], "id").join(queries, "q")
    return results.select("request_id", "id", "match_start", "title")


def _repartition_distinct_titles(job_titles: DataFrame) -> DataFrame:
    """Deduplicate titles and use extra partitions, since each title fans out in the join."""
    return repartition_if_small(
        job_titles.select("folded").distinct(), "folded", tasks_per_core=3
    )


def _explode_trigrams(texts: DataFrame, column: str) -> DataFrame:
    """Return one row per ``trigram`` of each text, keeping the full ``trigrams`` array."""
    with_trigrams = texts.withColumn("trigrams", trigrams(column))
    return with_trigrams.withColumn("trigram", explode_outer("trigrams")).dropna(
        subset="trigram"
    )
