"""Search request parsing: defaults, limits, validation and query tokenization.

A request's ``text`` is its tokens joined by spaces. A trailing ``*`` marks the last token as a
prefix, because the user may still be typing it, as in ``csharp dev*``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    isnull,
    least,
    lit,
    posexplode,
    rtrim,
    split,
    substring_index,
    when,
)

from jobsift.functions.numbers import parse_double, parse_long
from jobsift.functions.text import (
    ends_with_alphanumeric,
    normalize_filter_key,
    empty_to_null,
    rewrite_terms,
    tokens,
)
from jobsift.settings import SearchSettings

PREFIX_MARKER = "*"

# Prefixes up to this length have their own bitmaps, keyed by the prefix plus PREFIX_MARKER.
PREFIX_LETTERS = 2

# Requests with equal values in these columns return the same hits.
SEARCH_KEY = ["text", "city_key", "floor"]


def search_text(rewritten_q: Column, settings: SearchSettings) -> Column:
    """Build the ``text`` of a query that has already been rewritten with the term dictionary."""
    truncated_text = array_join(
        F.slice(tokens(rewritten_q), 1, settings.max_query_words), " "
    )
    return concat(
        truncated_text,
        when(ends_with_alphanumeric(rewritten_q), PREFIX_MARKER).otherwise(""),
    )


def first_word(text: Column | str) -> Column:
    """Return the first word of the text, which alone determines whether a document matches."""
    return substring_index(text, " ", 1)


def strip_prefix_marker(word: Column | str) -> Column:
    """Remove the trailing prefix marker from a query word."""
    return rtrim(word, lit(PREFIX_MARKER))


def explode_words(df: DataFrame) -> DataFrame:
    """Explode ``text`` into one row per ``word``, with its 1-based position in ``token_no``."""
    words = df.where(col("text") != "").select(
        "*", posexplode(split("text", " ")).alias("token_no", "word")
    )
    return words.withColumn("token_no", col("token_no") + 1)


def parse_requests(requests: DataFrame, settings: SearchSettings) -> DataFrame:
    """Derive each request's search key and pagination columns.

    The page spans ``first_rank`` to ``last_rank``. Both are null if the page is out of range.
    """
    requested_size = coalesce("page_size", lit(settings.default_page_size))
    parsed = requests.withColumn("q", rewrite_terms("q", settings.term_rules)).select(
        "request_id",
        search_text(col("q"), settings).alias("text"),
        normalize_filter_key("city").alias("city_key"),
        coalesce("min_salary_annual", lit(float("-inf"))).alias("floor"),
        coalesce("page", lit(1)).alias("page"),
        least(requested_size, lit(settings.max_page_size)).alias("page_size"),
    )
    page_end = when(_is_page_reachable(settings), col("page") * col("page_size")).cast(
        "int"
    )
    return parsed.withColumns(
        {
            "first_rank": (page_end - col("page_size") + 1).cast("int"),
            "last_rank": _clip_upper(page_end, settings.max_total_hits),
        }
    )


def validate_logged_requests(log: DataFrame, settings: SearchSettings) -> DataFrame:
    """Parse the raw parameters of logged requests and add a ``status`` column.

    An unparseable parameter becomes null and marks the row ``invalid``. A page that cannot contain
    hits marks it ``out_of_range``. All other rows are ``ok``.
    """

    def parse_long_or_default(col_name: str, default: int) -> Column:
        return when(empty_to_null(col_name).isNull(), default).otherwise(
            parse_long(col_name)
        )

    parsed = log.withColumns(
        {
            "q": rewrite_terms("q", settings.term_rules),
            "city": empty_to_null("city"),
            "min_salary_annual": parse_double("min_salary"),
            "page": parse_long_or_default("page", 1),
            "page_size": parse_long_or_default("page_size", settings.default_page_size),
        }
    )
    clamped_size = _clip_upper(col("page_size"), settings.max_page_size)
    has_invalid_salary = empty_to_null("min_salary").isNotNull() & isnull(
        "min_salary_annual"
    )
    status = (
        when(has_invalid_salary | isnull("page") | isnull("page_size"), "invalid")
        .when(_is_page_reachable(settings), "ok")
        .otherwise("out_of_range")
    )
    return (
        parsed.withColumn("page_size", clamped_size)
        .withColumn("status", status)
        .drop("min_salary")
    )


def _clip_upper(value: Column, limit: int) -> Column:
    """Cap ``value`` at ``limit``. Unlike ``least``, this preserves nulls."""
    return when(value > limit, limit).otherwise(value)


def _is_page_reachable(settings: SearchSettings) -> Column:
    offset = (col("page").cast("double") - 1) * col("page_size")
    return (least("page", "page_size") >= 1) & (offset < settings.max_total_hits)
