"""Mine synonym candidates for the term dictionary.

Context similarity alone is not enough, since antonyms such as ``inside`` and ``outside`` also share
contexts. A pair is proposed only if it appears in query reformulations or is an abbreviation.
"""

from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    col,
    concat,
    concat_ws,
    count,
    count_distinct,
    desc,
    explode,
    get,
    greatest,
    isnull,
    length,
    lit,
    ln,
    posexplode_outer,
    regexp_like,
    regexp_replace,
    size,
    sqrt,
    substring,
    when,
)

from jobsift.functions.salary import with_annual_pay
from jobsift.functions.spelling import max_allowed_typos, typo_distance
from jobsift.functions.text import tokenize_for_search
from jobsift.operators.ordering import top_k
from jobsift.operators.partitioning import skew_join, repartition_if_small
from jobsift.operators.search_log import mark_settled, with_next_request
from jobsift.schemas import INPUT_JOBS, RESULT_VIEWS, SEARCH_LOG
from jobsift.session import run_concurrently
from jobsift.settings import DEFAULT_SETTINGS, SearchSettings
from jobsift.sources.scratch import materialize

# A search within this interval of the previous one is treated as a query reformulation.
MAX_REFORMULATION_GAP = timedelta(minutes=2)

# Reformulations per pair that are discounted as noise (a change of intent). The discount is higher
# if the term occurs in jobs, since those visitors saw results before changing their query.
CHANCE_REWORDINGS = 1
CHANCE_REWORDINGS_IF_USED = 3

# Minimum share of a context's occurrences for a word to be a candidate expansion of an abbreviation.
MIN_CONTEXT_SHARE = 0.005

_PAIR_COLUMNS = ["term", "synonym"]


def learn_synonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose dictionary entries from query reformulations and abbreviations in job text."""
    jobs = with_annual_pay(
        spark.read.schema(INPUT_JOBS).parquet(f"{data_dir}/jobs.parquet")
    )
    search_log = spark.read.schema(SEARCH_LOG).parquet(f"{data_dir}/search_log.parquet")
    result_views = spark.read.schema(RESULT_VIEWS).parquet(
        f"{data_dir}/result_views.parquet"
    )

    view_log = views_to_search_log(result_views)
    return propose_synonyms(jobs, search_log, view_log)


def propose_synonyms(
    jobs: DataFrame,
    *logs: DataFrame,
    k: int = 3,
    min_score: float = 0.5,
    settings: SearchSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return up to ``k`` synonyms per ``term``, drawn from title words more frequent than the term.

    ``logs`` have the ``search_log`` schema. The ``score`` is a noisy-OR of two signals:

    - Most visitors who replaced the term chose the synonym, and few did the reverse.
    - The term abbreviates the synonym, and the two have similar contexts in titles and descriptions.

    Excludes misspellings, which typo tolerance already handles, and protected words such as
    ``fsharp``, which must remain distinct.
    """
    substitutions = reduce(
        DataFrame.unionByName,
        (_extract_term_substitutions(log, settings) for log in logs),
    )
    cooccurrences, reformulations = run_concurrently(
        jobs.sparkSession,
        lambda: materialize(
            _count_cooccurrences(jobs.where(~col("is_synthetic")), settings), "contexts"
        ),
        lambda: materialize(_aggregate_reformulations(substitutions), "rewordings"),
    )
    words = cooccurrences.groupBy("word").agg(F.sum("count"), F.max("in_title"))
    words = materialize(words.toDF("word", "uses", "in_title"), "words")
    vectors = materialize(
        _build_context_vectors(cooccurrences.drop("in_title"), words), "vectors"
    )
    term, synonym = map(col, _PAIR_COLUMNS)
    edit_distance = typo_distance(
        term, synonym, max_allowed_typos(term, settings), half_typed=lit(False)
    )
    terms = words.select(col("word").alias("term"), col("uses").alias("term_uses"))
    title_words = words.where(col("in_title")).select(
        col("word").alias("synonym"), "uses"
    )
    pairs = (
        reformulations.join(_find_abbreviations(vectors), _PAIR_COLUMNS, "full")
        .join(terms, "term", "left")
        .join(title_words, "synonym")
        .fillna(0)
        .where(edit_distance.isNull() & ~term.isin(*settings.protected_words))
        .where(col("uses") > col("term_uses"))
    )
    pairs = materialize(pairs, "pairs")
    noise_discount = when(col("term_uses") > 0, CHANCE_REWORDINGS_IF_USED).otherwise(
        CHANCE_REWORDINGS
    )
    net_reformulations = greatest(
        col("rewording_visitors") - col("returning") - noise_discount, lit(0)
    )
    reformulation_score = net_reformulations / (col("leaving") + 1)
    abbreviation_score = col("context_similarity") * _is_abbreviation().cast("int")
    scored = (
        pairs.join(_compute_context_similarities(pairs, vectors), _PAIR_COLUMNS, "left")
        .fillna(0)
        .withColumn(
            "score",
            F.round(1 - (1 - reformulation_score) * (1 - abbreviation_score), 4),
        )
        .where(col("score") >= min_score)
    )
    return top_k(scored, ["term"], [desc("score"), "synonym"], k).select(
        "term", "rank", "synonym", "score", "context_similarity", "rewording_visitors"
    )


def views_to_search_log(result_views: DataFrame) -> DataFrame:
    """Convert browser-reported result views to the log schema that ``propose_synonyms`` expects."""
    renamed = result_views.withColumnsRenamed(
        {"view_id": "log_id", "viewed_at": "requested_at"}
    )
    return renamed.withColumn("opened_job_id", lit(None).cast("long"))


def _extract_term_substitutions(log: DataFrame, settings: SearchSettings) -> DataFrame:
    """Return one row per reformulation whose only change was replacing ``term`` with ``synonym``."""
    settled = mark_settled(log).where(col("is_settled") & col("visitor_id").isNotNull())
    searches = settled.withColumn(
        "words", tokenize_for_search("query_text", settings.term_rules)
    )
    return (
        with_next_request(searches, "words", MAX_REFORMULATION_GAP)
        .withColumn("dropped", array_except("words", "next_words"))
        .withColumn("added", array_except("next_words", "words"))
        .where(isnull("opened_job_id") & (size("dropped") == 1) & (size("added") == 1))
        .select(
            get("dropped", 0).alias("term"),
            get("added", 0).alias("synonym"),
            "visitor_id",
        )
    )


def _aggregate_reformulations(substitutions: DataFrame) -> DataFrame:
    """Count the distinct visitors who made each substitution, as ``rewording_visitors``.

    ``returning`` is the count for the reverse pair, and ``leaving`` is the total for the term.
    """
    counts = substitutions.groupBy(_PAIR_COLUMNS).agg(
        count_distinct("visitor_id").alias("rewording_visitors")
    )
    counts = materialize(counts, "swaps")
    term_totals = counts.groupBy("term").agg(
        F.sum("rewording_visitors").alias("leaving")
    )
    reverse_counts = counts.toDF("synonym", "term", "returning")
    return counts.join(term_totals, "term").join(reverse_counts, _PAIR_COLUMNS, "left")


def _count_cooccurrences(jobs: DataFrame, settings: SearchSettings) -> DataFrame:
    """Count occurrences of each ``word`` per ``context``, which is the previous or the next word."""
    texts = repartition_if_small(jobs, "id").unpivot(
        [], ["title", "description"], "field", "text"
    )
    contexts = array(
        concat_ws("", lit("<"), get("words", col("at") - 1)),
        concat_ws("", lit(">"), get("words", col("at") + 1)),
    )
    return (
        texts.withColumn("words", tokenize_for_search("text", settings.term_rules))
        .select("field", "words", posexplode_outer("words").alias("at", "word"))
        .select("field", "word", explode(contexts).alias("context"))
        .dropna(subset="word")
        .groupBy("word", "context")
        .agg(
            count("*").alias("count"), F.max(col("field") == "title").alias("in_title")
        )
    )


def _build_context_vectors(cooccurrences: DataFrame, words: DataFrame) -> DataFrame:
    """Build an L2-normalized context vector per word, weighted by positive PMI times sqrt(count)."""
    total = words.agg(F.sum("uses")).first()[0] or 0
    context_totals = cooccurrences.groupBy("context").agg(
        F.sum("count").alias("of_context")
    )
    lift = col("count") / col("uses") * total / col("of_context")
    weighted = (
        skew_join(
            skew_join(cooccurrences, words, ["word"], "context"),
            context_totals,
            ["context"],
            "word",
        )
        .withColumn("weight", sqrt("count") * ln(lift))
        .where(col("weight") > 0)
    )
    norms = weighted.groupBy("word").agg(
        sqrt(F.sum(col("weight") ** 2)).alias("length")
    )
    return skew_join(weighted, norms, ["word"], "context").select(
        "word",
        "context",
        "in_title",
        (col("count") / col("of_context")).alias("share"),
        (col("weight") / col("length")).alias("weight"),
    )


def _find_abbreviations(vectors: DataFrame) -> DataFrame:
    """Find pairs where the term abbreviates a title word that is frequent in a shared context."""
    with_initial = vectors.withColumn("initial", substring("word", 1, 1))
    terms = with_initial.select(col("word").alias("term"), "context", "initial")
    frequent_words = with_initial.where(
        col("in_title") & (col("share") >= MIN_CONTEXT_SHARE)
    )
    frequent_words = frequent_words.select(
        col("word").alias("synonym"), "context", "initial"
    )
    candidates = skew_join(terms, frequent_words, ["context", "initial"], "term")
    return candidates.where(_is_abbreviation()).select(_PAIR_COLUMNS).distinct()


def _compute_context_similarities(pairs: DataFrame, vectors: DataFrame) -> DataFrame:
    """Compute each pair's ``context_similarity``: the cosine similarity of their full vectors."""
    term_vectors = vectors.select(col("word").alias("term"), "context", "weight")
    synonym_vectors = vectors.select(
        col("word").alias("synonym"), "context", col("weight").alias("other_weight")
    )
    shared_contexts = pairs.join(term_vectors, "term").join(
        synonym_vectors, ["synonym", "context"]
    )
    cosine = F.round(F.sum(col("weight") * col("other_weight")), 4).alias(
        "context_similarity"
    )
    return shared_contexts.groupBy(_PAIR_COLUMNS).agg(cosine)


def _is_abbreviation() -> Column:
    """Check that ``term`` is a subsequence of ``synonym``, same initial and at most half as long."""
    term, synonym = map(col, _PAIR_COLUMNS)
    is_short = (length(term) >= 2) & (2 * length(term) <= length(synonym))
    # Unlike a LIKE pattern, this possessive regex never backtracks.
    subsequence_pattern = concat(lit("^"), regexp_replace(term, "(.)", "[^$1]*+$1"))
    same_initial = substring(term, 1, 1) == substring(synonym, 1, 1)
    return (
        is_short
        & same_initial
        & term.rlike(r"^\p{L}+$")
        & regexp_like(synonym, subsequence_pattern)
    )
