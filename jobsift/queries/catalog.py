"""Registry of built-in queries by name, discovered by ``(spark, data_dir) -> DataFrame`` signature."""

from collections.abc import Callable
from inspect import isfunction, signature

from pyspark.sql import DataFrame, SparkSession

from jobsift.learning import pay, recommending, reranking, synonyms, tagging
from jobsift.queries import (
    audience,
    browsing,
    duplicates,
    end_to_end,
    evaluation,
    indexing,
    loading,
    maintenance,
    market,
    padding,
    searching,
    shown_hits,
    similar_titles,
    skill_network,
    term_reports,
    title_search,
)
from jobsift.streaming import changes, postings, skills, visits

_MODULES = (
    loading,
    maintenance,
    padding,
    indexing,
    term_reports,
    searching,
    title_search,
    evaluation,
    end_to_end,
    browsing,
    audience,
    shown_hits,
    market,
    skill_network,
    duplicates,
    similar_titles,
    postings,
    skills,
    changes,
    visits,
    pay,
    tagging,
    synonyms,
    reranking,
    recommending,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: value
    for module in _MODULES
    for name, value in vars(module).items()
    if isfunction(value)
    and list(signature(value).parameters) == ["spark", "data_dir"]
    and signature(value, eval_str=True).return_annotation is DataFrame
}
