"""Suggest skills for jobs and cluster jobs into categories, based on their text."""

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, ElementwiseProduct, Normalizer
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_union,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    explode,
    greatest,
    isnotnull,
    lit,
    sort_array,
    sqrt,
    struct,
)

from jobsift.functions.salary import with_annual_pay
from jobsift.functions.text import tokenize_for_search
from jobsift.learning.features import (
    count_features,
    split_name,
    extract_token_features,
    with_hashed_features,
)
from jobsift.operators.documents import aggregate_job_skills
from jobsift.operators.ordering import collect_in_rank_order, top_k
from jobsift.operators.partitioning import skew_join, repartition_if_small
from jobsift.schemas import INPUT_JOBS, JOB_SKILLS
from jobsift.sources.scratch import materialize

# Minimum confidence, and minimum lift over the skill's prior, for a feature-to-skill rule.
MIN_CONFIDENCE = 0.05
MIN_LIFT = 1.25

# Document frequency at which a word's weight is halved. Rarer words tend to be names and typos.
RARE_SHARE_THRESHOLD = 0.005
_JOBS_PER_TASK = 500_000


def suggest_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest three skills per job, training on the text of jobs that are already tagged."""
    jobs = with_annual_pay(
        spark.read.schema(INPUT_JOBS).parquet(f"{data_dir}/jobs.parquet")
    )
    job_skills = spark.read.schema(JOB_SKILLS.schema).parquet(
        f"{data_dir}/job_skills.parquet"
    )
    return skill_suggestions(jobs, job_skills)


def cluster_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster jobs by text into twenty categories, each labeled with its most common skills."""
    jobs = with_annual_pay(
        spark.read.schema(INPUT_JOBS).parquet(f"{data_dir}/jobs.parquet")
    )
    job_skills = spark.read.schema(JOB_SKILLS.schema).parquet(
        f"{data_dir}/job_skills.parquet"
    )
    return job_clusters(jobs, job_skills)


def skill_suggestions(jobs: DataFrame, job_skills: DataFrame, k: int = 3) -> DataFrame:
    """Predict the top ``k`` ``suggested_skills`` for each job from its title and description.

    The model is a table of association rules. A rule's confidence is the share of training jobs
    with a feature that also have the skill, discounted for low support. Each skill is scored by its
    best matching rule, and the most common skills are the fallback when the text gives little signal.
    """
    is_tagged = ~col("is_synthetic") & isnotnull("skills")
    jobs = (
        repartition_if_small(jobs, "id")
        .join(aggregate_job_skills(job_skills), "id", "left")
        .select(
            "id",
            split_name(is_tagged).alias("split_name"),
            array_distinct("skills").alias("skills"),
            concat(
                extract_token_features("title"), extract_token_features("description")
            ).alias("cues"),
        )
    )
    jobs = materialize(jobs, "skill-cues")
    train = jobs.where(col("split_name") == "train")
    priors = materialize(_compute_skill_priors(train), "skill-priors")
    rules = materialize(_mine_skill_rules(train, priors, k), "skill-rules")
    top_priors = priors.orderBy(desc("prior"), "skill").take(k)

    def make_candidate(confidence: Column, skill: Column) -> Column:
        return struct((-confidence).alias("doubt"), skill.alias("skill"))

    candidates = (
        skew_join(jobs.select("id", explode("cues").alias("cue")), rules, ["cue"], "id")
        .groupBy("id", "skill")
        .agg(F.max("confidence").alias("confidence"))
        .groupBy("id")
        .agg(
            collect_list(make_candidate(col("confidence"), col("skill"))).alias(
                "options"
            )
        )
    )
    fallback = array(
        *(make_candidate(lit(row.prior), lit(row.skill)) for row in top_priors)
    )
    ranked_skills = sort_array(concat(coalesce("options", array()), fallback))["skill"]
    suggested = F.slice(array_distinct(ranked_skills), 1, k).alias("suggested_skills")
    return jobs.join(candidates, "id", "left").select("id", "split_name", suggested)


def job_clusters(
    jobs: DataFrame,
    job_skills: DataFrame,
    num_clusters: int = 20,
    num_features: int = 2**14,
    seed: int = 42,
) -> DataFrame:
    """Return each non-synthetic job's ``cluster_id``, with the cluster's size and top skills.

    Runs k-means on L2-normalized bag-of-words vectors hashed to ``num_features`` dimensions.
    Boilerplate and very rare words are down-weighted. Skills are only used to label the clusters.
    """
    words = array_union(
        tokenize_for_search("title"), tokenize_for_search("description")
    )
    real_jobs = jobs.where(~col("is_synthetic"))
    texts = materialize(
        repartition_if_small(real_jobs, "id").select("id", words.alias("cues")), "words"
    )
    assignments = _assign_clusters(texts, num_clusters, num_features, seed)
    tagged = assignments.join(job_skills.withColumnRenamed("job_id", "id"), "id")
    skill_counts = tagged.groupBy("cluster_id", "skill_name").count()
    top_skills = top_k(skill_counts, ["cluster_id"], [desc("count"), "skill_name"], 3)
    top_skills = top_skills.groupBy("cluster_id").agg(
        collect_in_rank_order(col("skill_name")).alias("top")
    )
    sizes = assignments.groupBy("cluster_id").agg(F.count("*").alias("cluster_size"))
    # One row per cluster, so it is safe to broadcast.
    summary = sizes.join(top_skills, "cluster_id", "left")
    return assignments.join(broadcast(summary), "cluster_id").select(
        "id",
        "cluster_id",
        "cluster_size",
        coalesce("top", array()).alias("cluster_skills"),
    )


def _compute_skill_priors(train: DataFrame) -> DataFrame:
    """Compute each skill's ``prior``: a lower bound on the share of training jobs that have it."""
    prior = _proportion_lower_bound(F.count("*"), lit(max(train.count(), 1))).alias(
        "prior"
    )
    return train.select(explode("skills").alias("skill")).groupBy("skill").agg(prior)


def _mine_skill_rules(train: DataFrame, priors: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` rules per feature (``cue``). No other rule can affect a job's top ``k``."""
    tagged = train.select("cues", explode("skills").alias("skill"))
    confidence = _proportion_lower_bound(col("both"), col("count"))
    rules = (
        tagged.select("skill", explode("cues").alias("cue"))
        .groupBy("cue", "skill")
        .agg(F.count("*").alias("both"))
        .where(col("both") > 1)
        .join(count_features(train), "cue")
        .join(priors, "skill")
        .where(confidence >= greatest(col("prior") * MIN_LIFT, lit(MIN_CONFIDENCE)))
        .select("cue", "skill", confidence.alias("confidence"))
    )
    return top_k(rules, ["cue"], [desc("confidence"), "skill"], k).drop("rank")


def _proportion_lower_bound(count: Column, total: Column) -> Column:
    """Return a lower bound about two standard errors below the observed proportion."""
    return (sqrt(count) - 1) ** 2 / total


def _assign_clusters(
    texts: DataFrame, num_clusters: int, num_features: int, seed: int
) -> DataFrame:
    num_docs = texts.count()
    if not num_docs:
        return materialize(texts.select("id", lit(0).alias("cluster_id")), "clusters")
    doc_freq = np.array(
        IDF(inputCol="features").fit(with_hashed_features(texts, num_features)).docFreq
    )
    idf = np.log((num_docs + 2) / (doc_freq + 1))
    weights = Vectors.dense(
        idf**2 * doc_freq / (doc_freq + 1 + RARE_SHARE_THRESHOLD * num_docs)
    )
    # Initial centroids are sampled by row position, so make the row order deterministic first.
    texts = texts.repartition(
        8 + num_docs // _JOBS_PER_TASK, "id"
    ).sortWithinPartitions("id")
    scaler = ElementwiseProduct(
        scalingVec=weights, inputCol="features", outputCol="weighted"
    )
    weighted = scaler.transform(with_hashed_features(texts, num_features))
    normalized = Normalizer(inputCol="weighted", outputCol="unit").transform(weighted)
    vectors = normalized.select("id", "unit").persist()
    # The block solver fails when there are fewer distinct texts than clusters.
    k_means = KMeans(k=num_clusters, seed=seed, maxIter=12, solver="row")
    k_means.setParams(featuresCol="unit", predictionCol="cluster_id")
    try:
        return materialize(
            k_means.fit(vectors).transform(vectors).drop("unit"), "clusters"
        )
    finally:
        vectors.unpersist()
