"""Term usage reports for tuning the term dictionary, typo tolerance and stop words."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    call_function,
    col,
    count,
    count_distinct,
    desc,
    explode,
    inline,
    left,
    length,
    lit,
    lower,
    sequence,
)

from jobsift.functions.salary import with_annual_pay
from jobsift.functions.spelling import max_allowed_typos
from jobsift.functions.text import contains_any, pieces, tokenize_for_search
from jobsift.operators.documents import Corpus, search_documents
from jobsift.operators.fuzzy import find_fuzzy_matches
from jobsift.operators.inversion import term_postings
from jobsift.operators.ordering import top_k
from jobsift.operators.partitioning import repartition_if_small
from jobsift.queries.indexing import count_terms
from jobsift.schemas import COMPANIES, INPUT_JOBS, JOB_SKILLS
from jobsift.settings import DEFAULT_SETTINGS, SYMBOL_TERMS, TEXT_FIELDS
from jobsift.sources.scratch import materialize, new_scratch_path
from jobsift.sources.table_folder import TableFolder

COMPLETIONS_PER_PREFIX = 5
# A term is common if it accounts for at least this fraction of all description tokens.
COMMON_TERM_SHARE = 0.002


def missed_rewrites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report dictionary term variants, such as ``(c#)``, that rewriting and search both miss."""
    companies = spark.read.schema(COMPANIES.schema).parquet(
        f"{data_dir}/companies.parquet"
    )
    jobs = with_annual_pay(
        spark.read.schema(INPUT_JOBS).parquet(f"{data_dir}/jobs.parquet")
    )
    job_skills = spark.read.schema(JOB_SKILLS.schema).parquet(
        f"{data_dir}/job_skills.parquet"
    )

    terms = [term for term, _ in SYMBOL_TERMS]
    return (
        search_documents(Corpus(companies, jobs, job_skills))
        .withColumn("skills", array_join("skills", " "))
        .unpivot("id", list(TEXT_FIELDS), "field", "text")
        .where(contains_any(lower("text"), terms))
        .select("id", "field", explode(pieces("text")).alias("piece"))
        .where(contains_any(col("piece"), terms))
        .groupBy("field", "piece")
        .agg(
            count("*").alias("occurrences"),
            count_distinct("id").alias("doc_count"),
            F.min("id").alias("first_id"),
        )
    )


def typo_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the other terms each title word fuzzy-matches, to help choose protected words."""
    companies = spark.read.schema(COMPANIES.schema).parquet(
        f"{data_dir}/companies.parquet"
    )
    jobs = with_annual_pay(
        spark.read.schema(INPUT_JOBS).parquet(f"{data_dir}/jobs.parquet")
    )
    job_skills = spark.read.schema(JOB_SKILLS.schema).parquet(
        f"{data_dir}/job_skills.parquet"
    )

    documents = search_documents(Corpus(companies, jobs, job_skills))
    postings = term_postings(documents, DEFAULT_SETTINGS)
    vocabulary = materialize(count_terms(postings, DEFAULT_SETTINGS), "vocabulary")
    title_words = vocabulary.where(col("title_doc_freq") > 0).select(
        col("term").alias("token"),
        max_allowed_typos(col("term"), DEFAULT_SETTINGS).alias("budget"),
        lit(False).alias("half_typed"),
        col("doc_freq").alias("term_docs"),
    )
    matches = find_fuzzy_matches(
        title_words.where(col("budget") > 0), vocabulary.select("term", "doc_freq")
    )
    return matches.where(col("token") != col("term")).select(
        col("token").alias("term"),
        col("term").alias("neighbor"),
        "distance",
        "term_docs",
        col("doc_freq").alias("neighbor_docs"),
    )


def prefix_completions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the five most common title words for every prefix, for search-as-you-type."""
    jobs = spark.read.schema(INPUT_JOBS).parquet(f"{data_dir}/jobs.parquet")
    prefixes = (
        jobs.groupBy("title")
        .count()
        .withColumn(
            "term", explode(array_distinct(tokenize_for_search("title", SYMBOL_TERMS)))
        )
        .groupBy("term")
        .agg(F.sum("count").alias("title_count"))
        .withColumn("length", explode(sequence(lit(1), length("term"))))
        .withColumn("prefix", left("term", "length"))
    )
    top_terms = top_k(
        prefixes, ["prefix"], [desc("title_count"), "term"], COMPLETIONS_PER_PREFIX
    )
    target = TableFolder(spark, new_scratch_path(spark, "completions"))
    return target.replace(
        "completions", top_terms.select("prefix", "rank", "term", "title_count")
    )


def approx_common_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent description terms with estimated counts, as stop word candidates.

    Each task keeps a fixed-size frequent-items sketch, so the vocabulary is never shuffled.
    As a fraction of all tokens, the count error is under a quarter of ``COMMON_TERM_SHARE``, and
    terms with a frequency as low as half that threshold may be included.
    """
    jobs = spark.read.schema(INPUT_JOBS).parquet(f"{data_dir}/jobs.parquet")
    terms = repartition_if_small(jobs.select("id", "description"), "id").select(
        explode(tokenize_for_search("description", SYMBOL_TERMS)).alias("term")
    )
    max_reported = int(2 / COMMON_TERM_SHARE)
    max_tracked = int(20 / COMMON_TERM_SHARE)
    sketch = call_function(
        "approx_top_k", col("term"), lit(max_reported), lit(max_tracked)
    )
    return (
        terms.agg(sketch.alias("items"), count("*").alias("total_tokens"))
        .select(inline("items").alias("term", "estimated_count"), "total_tokens")
        .where(col("estimated_count") >= 0.75 * COMMON_TERM_SHARE * col("total_tokens"))
    )
