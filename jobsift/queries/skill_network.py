"""Skill co-occurrence analysis: related skills, PageRank centrality and frequent itemsets."""

from dataclasses import dataclass
from fractions import Fraction
from functools import reduce
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    lit,
    lower,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    try_divide,
    xxhash64,
)

from jobsift.operators.ordering import collect_in_rank_order, top_k
from jobsift.operators.partitioning import skew_join, repartition_if_small
from jobsift.schemas import JOB_SKILLS
from jobsift.sources.scratch import materialize

# Longer skill lists are split into slices of this length to spread pair counting across tasks.
SLICE_LENGTH = 128

DAMPING_FACTOR = 0.85
PAGERANK_ITERATIONS = 20
_ITERATIONS_PER_PLAN = 10


def related_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most similar skills for each skill, for related-search suggestions."""
    job_skills = spark.read.schema(JOB_SKILLS.schema).parquet(
        f"{data_dir}/job_skills.parquet"
    )
    return find_top_related_skills(job_skills)


def skill_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each skill's centrality in the co-occurrence graph, for ranking suggestions.

    Returns each skill's ``degree`` and PageRank ``score``, with edges weighted by shared job count.
    """
    job_skills = spark.read.schema(JOB_SKILLS.schema).parquet(
        f"{data_dir}/job_skills.parquet"
    )
    graph = SkillGraph.of(job_skills)
    group_sizes = graph.leaders.select("leader", "twins")
    # Each row represents the edges from a leader's group to one skill, excluding self-loops.
    edges = graph.shared.join(group_sizes, "leader").withColumn(
        "senders", col("twins") - (col("leader") == col("other")).cast("int")
    )
    edges = materialize(edges, "links")
    nodes = edges.groupBy(col("other").alias("leader")).agg(
        F.sum("senders").alias("degree"),
        F.sum(col("senders") * col("shared_jobs")).alias("strength"),
    )
    flow = coalesce(
        try_divide(col("senders") * col("shared_jobs"), "strength"), lit(0.0)
    )
    transitions = edges.join(nodes, "leader").select(
        "leader", "other", flow.alias("flow")
    )
    transitions = materialize(transitions, "flows")
    skills = graph.skills.join(nodes, "leader")
    num_skills, num_isolated = skills.agg(
        count("*"), count_if(col("degree") == 0)
    ).first()

    # Isolated skills only get the base score, so the dangling-node mass needs no aggregation.
    base = 1 / max(num_skills, 1)
    scores = group_sizes.select("leader", lit(base).alias("score"))
    for iteration in range(1, PAGERANK_ITERATIONS + 1):
        base = (1 - DAMPING_FACTOR + DAMPING_FACTOR * num_isolated * base) / max(
            num_skills, 1
        )
        incoming_score = F.sum(col("flow") * col("score"))
        scores = (
            scores.join(transitions, "leader")
            .groupBy(col("other").alias("leader"))
            .agg((base + DAMPING_FACTOR * incoming_score).alias("score"))
        )
        if iteration % _ITERATIONS_PER_PLAN == 0:
            scores = materialize(scores, "scores")
    return skills.join(scores, "leader").select("skill", "degree", "score")


def skill_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sets of two to four skills that frequently occur in the same job."""
    job_skills = spark.read.schema(JOB_SKILLS.schema).parquet(
        f"{data_dir}/job_skills.parquet"
    )
    return find_frequent_itemsets(job_skills)


@dataclass(frozen=True)
class SkillGraph:
    """Skill co-occurrence graph, weighted by the number of jobs each pair of skills shares.

    Skills that occur in exactly the same jobs are equivalent, so they are grouped and only one
    representative, the ``leader``, is counted. A job with a very long list of skills unique to it
    therefore adds one pair instead of a quadratic number.

    ``skills`` holds each ``skill`` with its ``leader``, job count (``jobs``) and group size
    (``twins``). ``shared`` holds the ``shared_jobs`` count for each pair of representatives
    (``leader``, ``other``), in both directions and including self-pairs.
    """

    skills: DataFrame
    shared: DataFrame

    @classmethod
    def of(
        cls, job_skills: DataFrame, slice_length: int = SLICE_LENGTH
    ) -> "SkillGraph":
        """Build the graph from lowercased skill names."""
        normalized = _normalize_job_skills(job_skills)
        # Identical job sets have the same count, minimum job ID and 128-bit hash.
        fingerprint_cols = ["jobs", "first_job", "hash_1", "hash_2"]
        fingerprints = (
            normalized.distinct()
            .groupBy("skill")
            .agg(
                count("*").alias("jobs"),
                F.min("job_id").alias("first_job"),
                *(
                    bit_xor(xxhash64(lit(n), "job_id")).alias(f"hash_{n}")
                    for n in (1, 2)
                ),
            )
        )
        leaders = fingerprints.groupBy(*fingerprint_cols).agg(
            F.min("skill").alias("leader"), count("*").alias("twins")
        )
        skills = skew_join(fingerprints, leaders, fingerprint_cols, "skill")
        skills = materialize(
            skills.select("skill", "leader", "jobs", "twins"), "skills"
        )
        slice_starts = sequence(lit(1), size("basket"), lit(slice_length))
        pair_counts = (
            _build_baskets(normalized, skills.where(col("skill") == col("leader")))
            .withColumn("start", explode(slice_starts))
            .groupBy("basket", "start")
            .count()
            .withColumn("leader", explode(F.slice("basket", "start", slice_length)))
            .withColumn("other", explode("basket"))
            .groupBy("leader", "other")
            .agg(F.sum("count").alias("shared_jobs"))
        )
        return cls(skills, pair_counts)

    @property
    def leaders(self) -> DataFrame:
        """One row per ``leader``, with its job count (``jobs``) and group size (``twins``)."""
        return self.skills.where(col("skill") == col("leader")).drop("skill")


def find_top_related_skills(job_skills: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` related skills for each skill, by Jaccard similarity of job sets."""
    graph = SkillGraph.of(job_skills)
    # Equivalent skills tie, so only the first k by name can rank. Keep one extra because the
    # skill itself is filtered out later.
    candidates = top_k(graph.skills, ["leader"], ["skill"], k + 1).select(
        col("leader").alias("other"),
        col("skill").alias("related_skill"),
        col("jobs").alias("other_jobs"),
    )
    union_size = col("jobs") + col("other_jobs") - col("shared_jobs")
    scored = (
        graph.shared.join(graph.leaders, "leader")
        .join(candidates, "other")
        .withColumn("similarity", col("shared_jobs") / union_size)
    )
    order_by = [desc("similarity"), desc("shared_jobs"), "related_skill"]
    entry = struct("related_skill", "shared_jobs", "similarity")
    top_related = top_k(scored, ["leader"], order_by, k + 1).groupBy("leader")
    top_related = top_related.agg(collect_in_rank_order(entry).alias("shortlist"))
    other_skills = F.filter("shortlist", lambda x: x["related_skill"] != col("skill"))
    return (
        skew_join(graph.skills, top_related, ["leader"], "skill")
        .select(
            "skill", posexplode(F.slice(other_skills, 1, k)).alias("ahead", "entry")
        )
        .select("skill", (col("ahead") + 1).alias("rank"), "entry.*")
    )


def find_frequent_itemsets(
    job_skills: DataFrame,
    max_size: int = 4,
    min_jobs: int = 5,
    min_support: Fraction = Fraction(1, 500),
) -> DataFrame:
    """Return the frequent itemsets of two to ``max_size`` skills, with their ``support``.

    Uses Apriori: itemsets are extended one skill at a time and infrequent ones are pruned (Agrawal
    and Srikant, "Fast Algorithms for Mining Association Rules", 1994). MLlib's FP-growth has no
    itemset size limit, so it is exponential in the length of a skill list that several jobs share.
    """
    normalized = _normalize_job_skills(job_skills)
    total_jobs = normalized.select("job_id").distinct().count()
    is_frequent = col("job_count") >= max(min_jobs, ceil(total_jobs * min_support))
    job_counts = normalized.groupBy("skill").agg(
        count_distinct("job_id").alias("job_count")
    )
    frequent_skills = job_counts.where(is_frequent)
    # Each row holds an itemset, a basket's remaining skills (``later``) and the basket ``count``.
    seed_cols = (
        array().alias("skills"),
        col("basket").alias("later"),
        lit(1).alias("count"),
    )
    candidates = _extend_itemsets(
        _build_baskets(normalized, frequent_skills).select(*seed_cols)
    )
    levels = []
    for _ in range(1, max_size):
        # Aggregating duplicate rows also shuffles the itemsets of a long basket across all tasks.
        prefixes = candidates.where(size("later") > 0).groupBy("skills", "later")
        prefixes = materialize(
            prefixes.agg(F.sum("count").alias("count")), "bundle-starts"
        )
        candidates = _extend_itemsets(repartition_if_small(prefixes, "skills", "later"))
        itemset_counts = candidates.groupBy("skills").agg(
            F.sum("count").alias("job_count")
        )
        levels.append(materialize(itemset_counts.where(is_frequent), "bundles"))
        candidates = candidates.join(levels[-1], "skills", "left_semi")
    frequent_itemsets = reduce(DataFrame.unionByName, levels)
    return frequent_itemsets.withColumn(
        "support", try_divide("job_count", lit(total_jobs))
    )


def _extend_itemsets(itemsets: DataFrame) -> DataFrame:
    """Extend each itemset by one skill, producing one row per skill in ``later``."""
    return itemsets.select("*", posexplode("later")).select(
        concat("skills", array("col")).alias("skills"),
        F.slice("later", col("pos") + 2, size("later")).alias("later"),
        "count",
    )


def _normalize_job_skills(job_skills: DataFrame) -> DataFrame:
    return job_skills.select("job_id", lower("skill_name").alias("skill"))


def _build_baskets(job_skills: DataFrame, skills: DataFrame) -> DataFrame:
    """Collect each job's skills into a sorted ``basket``, keeping only those in ``skills``."""
    filtered = job_skills.join(skills, "skill", "left_semi")
    return filtered.groupBy("job_id").agg(
        sort_array(collect_set("skill")).alias("basket")
    )
