"""Build search documents: one denormalized row per job, with its company name and skills."""

from collections.abc import Sequence
from functools import lru_cache
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    isnull,
    sha2,
    sort_array,
    struct,
    to_json,
    transform,
    unhex,
    unix_millis,
    when,
)

from jobsift.functions.text import normalize_filter_key, null_to_empty, rewrite_terms
from jobsift.operators.integrity import differing_columns
from jobsift.operators.lookups import prune_by_keys
from jobsift.operators.partitioning import (
    skew_join,
    repartition_if_small,
    will_be_broadcast,
)
from jobsift.schemas import ANNUAL_MAX, ANNUAL_MIN, RAW_AMOUNT_COLUMNS
from jobsift.settings import SYMBOL_TERMS, TermRules

# Displayed document fields. The index also stores ``is_synthetic`` and ``city_key`` for filtering.
DOCUMENT_FIELDS = (
    "id",
    "title",
    "skills",
    "company_name",
    "description",
    "city",
    "state",
    "country",
    "work_type",
    "remote_allowed",
    *RAW_AMOUNT_COLUMNS,
    "raw_pay_period",
    ANNUAL_MIN,
    ANNUAL_MAX,
    "has_salary_data",
    "listed_at_timestamp",
    "display_title",
    "display_description",
)
_LONG_FIELDS = ("description", "display_description")


class Corpus(NamedTuple):
    """The three source tables. A store can be passed wherever a corpus is expected."""

    companies: DataFrame
    jobs: DataFrame
    job_skills: DataFrame


def aggregate_job_skills(job_skills: DataFrame) -> DataFrame:
    """Collect a sorted ``skills`` array for each job ``id`` that has at least one skill."""
    skills = sort_array(collect_list("skill_name")).alias("skills")
    return job_skills.groupBy(col("job_id").alias("id")).agg(skills)


def flatten_jobs(corpus: Corpus) -> DataFrame:
    """Join each job with its ``company_name`` and ``skills``, defaulting both to empty.

    Skills are aggregated before the join to avoid duplicating long descriptions per skill.
    When the companies table is too large to broadcast, names are joined to the job ids only, so
    descriptions are shuffled just once.
    """
    company_names = corpus.companies.select("id", "name").toDF(
        "company_id", "company_name"
    )
    company_names = prune_by_keys(company_names, corpus.jobs, ["company_id"])
    if will_be_broadcast(company_names):
        # A shuffle join with the skills table already repartitions the jobs.
        jobs = (
            repartition_if_small(corpus.jobs, "id")
            if will_be_broadcast(corpus.job_skills)
            else corpus.jobs
        )
        jobs_with_company = jobs.join(company_names, "company_id", "left")
    else:
        job_companies = skew_join(
            corpus.jobs.select("id", "company_id"), company_names, ["company_id"], "id"
        )
        jobs_with_company = corpus.jobs.join(
            job_companies.drop("company_id"), "id", "left"
        )
    joined = jobs_with_company.join(
        aggregate_job_skills(corpus.job_skills), "id", "left"
    )
    return joined.withColumns(
        {
            "company_name": null_to_empty("company_name"),
            "skills": coalesce("skills", array()),
        }
    )


def search_documents(corpus: Corpus, rules: TermRules = SYMBOL_TERMS) -> DataFrame:
    """Build one document per job, rewriting title, skills and description but not company name."""
    return flatten_jobs(corpus).select(*_document_columns(rules))


def changed_documents(incoming: DataFrame, indexed: DataFrame) -> DataFrame:
    """Return the ``incoming`` documents that are new or changed relative to ``indexed``."""
    fields = [name for name in incoming.columns if name != "id"]
    indexed_hashes = indexed.select("id", _hash_fields(fields).alias("indexed"))
    is_unchanged = _hash_fields(fields).eqNullSafe(col("indexed"))
    changed = incoming.join(indexed_hashes, "id", "left").where(~is_unchanged)
    return changed.select(incoming.columns)


def document_drift(indexed: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Return ids that differ between an index and a rebuild, with ``status`` and ``changed_fields``.

    The status is ``missing`` (not indexed), ``ghost`` (job deleted) or ``stale`` (fields differ).
    """
    fields = sorted(set(DOCUMENT_FIELDS) - {"id"})
    content = _comparison_struct(fields)
    joined = indexed.select("id", content.alias("indexed")).join(
        rebuilt.select("id", content.alias("rebuilt")), "id", "full"
    )
    status = when(isnull("indexed"), "missing").when(isnull("rebuilt"), "ghost")
    changed_fields = when(
        status.isNull(), differing_columns("indexed", "rebuilt", fields)
    )
    return joined.where(~col("indexed").eqNullSafe(col("rebuilt"))).select(
        "id",
        status.otherwise("stale").alias("status"),
        changed_fields.otherwise(array()).alias("changed_fields"),
    )


@lru_cache(maxsize=8)
def _document_columns(rules: TermRules) -> tuple[Column, ...]:
    """Build the document column expressions, cached to avoid rebuilding them per micro-batch."""
    derived = {
        "title": rewrite_terms("title", rules),
        "skills": transform("skills", lambda skill: rewrite_terms(skill, rules)),
        "description": rewrite_terms("description", rules),
        "listed_at_timestamp": unix_millis("listed_at"),
        "display_title": col("title"),
        "display_description": null_to_empty("description"),
        "city_key": normalize_filter_key("city"),
    }
    for amount_col in (*RAW_AMOUNT_COLUMNS, ANNUAL_MIN, ANNUAL_MAX):
        derived[amount_col] = col(amount_col).cast("double")
    names = (*DOCUMENT_FIELDS, "is_synthetic", "city_key")
    return tuple(
        derived[name].alias(name) if name in derived else col(name) for name in names
    )


def _comparison_struct(fields: Sequence[str]) -> Column:
    """Pack the fields into a struct, hashing long text fields to reduce shuffle size."""
    values = (
        _sha256(name).alias(name) if name in _LONG_FIELDS else name for name in fields
    )
    return struct(*values)


def _hash_fields(fields: Sequence[str]) -> Column:
    """Hash the fields to 32 bytes. JSON delimits the fields and distinguishes null from empty."""
    return _sha256(to_json(_comparison_struct(fields)))


def _sha256(text: Column | str) -> Column:
    return unhex(sha2(text, 256))
