"""Generate synthetic jobs that pad a corpus with new combinations of existing values.

Every random choice is a hash of the seed and the row's own values. The output is therefore
independent of input order and partitioning, and is deterministic across task retries.
"""

import logging
from dataclasses import dataclass
from datetime import datetime
from fractions import Fraction
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    broadcast,
    coalesce,
    col,
    count_if,
    floor,
    inline,
    lit,
    octet_length,
    shiftrightunsigned,
    struct,
    timestamp_micros,
    try_divide,
    unix_micros,
    when,
    xxhash64,
)

from jobsift.functions.salary import with_annual_pay
from jobsift.functions.times import DAY, micros
from jobsift.operators.ordering import OrderedGroups, Running
from jobsift.operators.partitioning import broadcast_if_small
from jobsift.queries import PADDING_RATIO, RUN_TIME
from jobsift.queries.loading import fill_job_defaults
from jobsift.schemas import AMOUNT, COMPANIES, ID, INPUT_JOBS, TEXT
from jobsift.sources.scratch import materialize, new_scratch_path
from jobsift.sources.store import JobStore

log = logging.getLogger(__name__)

DEFAULT_TARGET = 200_000
DEFAULT_SEED = 42

# Maximum number of entries per pool; the work type pool is unlimited.
POOL_LIMITS = {
    "title": 5_000,
    "description": 5_000,
    "place": 500,
    "company": 5_000,
    "salary": 5_000,
}

# Distribution parameters and defaults for synthetic jobs.
UNSALARIED_SHARE = 0.15
REMOTE_SHARE = 0.30
LISTING_DAYS = 60
FALLBACK_WORK_TYPE = "FULL_TIME"

POOL_COLUMNS = {
    "text_value": TEXT,
    "state": TEXT,
    "company_id": ID,
    "raw_salary_min": AMOUNT,
    "raw_salary_max": AMOUNT,
}


@dataclass(frozen=True)
class _PoolSpec:
    """A pool's mapping from job columns to pool columns, and its sampling options."""

    columns: dict[str, str]
    keeps_repeats: bool = False
    required: bool = False


_POOL_SPECS = {
    "title": _PoolSpec({"title": "text_value"}, required=True),
    "description": _PoolSpec({"description": "text_value"}, keeps_repeats=True),
    "place": _PoolSpec({"city": "text_value", "state": "state"}, required=True),
    "company": _PoolSpec({"company_id": "company_id"}),
    "work_type": _PoolSpec({"work_type": "text_value"}),
    "salary": _PoolSpec(
        {
            "raw_pay_period": "text_value",
            "raw_salary_min": "raw_salary_min",
            "raw_salary_max": "raw_salary_max",
        },
        keeps_repeats=True,
    ),
}


def sampling_pools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pools of sampled values used to generate synthetic jobs."""
    companies = spark.read.schema(COMPANIES.schema).parquet(
        f"{data_dir}/companies.parquet"
    )
    jobs = with_annual_pay(
        spark.read.schema(INPUT_JOBS).parquet(f"{data_dir}/jobs.parquet")
    )
    return sample_pools(jobs, companies, DEFAULT_SEED)


def augment_to_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pad the store to 4/3 of its real job count and return the inserted synthetic jobs."""
    companies = spark.read.schema(COMPANIES.schema).parquet(
        f"{data_dir}/companies.parquet"
    )
    jobs = with_annual_pay(
        spark.read.schema(INPUT_JOBS).parquet(f"{data_dir}/jobs.parquet")
    )
    store = JobStore(spark, new_scratch_path(spark, "store"))
    store.copy_in(companies=companies, jobs=jobs)
    target = proportional_target(store, PADDING_RATIO)
    inserted_jobs = pad_to_target(store, RUN_TIME, target)
    return inserted_jobs.drop("raw_currency", "expires_at", "created_at", "updated_at")


def synthetic_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the value distributions of synthetic and real jobs."""
    jobs = with_annual_pay(
        spark.read.schema(INPUT_JOBS).parquet(f"{data_dir}/jobs.parquet")
    )
    drift_fields = [
        "state",
        "work_type",
        "raw_pay_period",
        "remote_allowed",
        "has_salary_data",
    ]
    return distribution_drift(jobs, drift_fields)


def proportional_target(store: JobStore, ratio: Fraction) -> int:
    """Return ``ratio`` times the real job count, rounded up. Padding does not affect the result."""
    return ceil(store.jobs.where(~col("is_synthetic")).count() * ratio)


def pad_to_target(
    store: JobStore,
    run_time: datetime,
    target: int = DEFAULT_TARGET,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Insert synthetic jobs until the store has ``target`` jobs, and return the inserted rows.

    New ids start after the maximum existing id. Synthetic jobs have no skills.
    """
    job_count, max_id = store.jobs.agg(
        F.count("*"), coalesce(F.max("id"), lit(0))
    ).first()
    ids = range(max_id + 1, max_id + 1 + target - job_count)
    log.info("%d jobs are stored; adding %d synthetic ones", job_count, len(ids))
    if not ids:
        return store.jobs.limit(0)
    if ids[-1] >= 2**63:
        raise OverflowError(f"no room for {len(ids)} job ids after {max_id}")
    pools = sample_pools(store.jobs, store.companies, seed)
    return store.insert("jobs", synthetic_jobs(pools, ids, seed, run_time))


def sample_pools(jobs: DataFrame, companies: DataFrame, seed: int) -> DataFrame:
    """Sample each pool uniformly, returning ``pool``, a zero-based ``slot`` and the value columns.

    Each pool keeps the candidates with the lowest sampling keys (``lot``). A first scan estimates
    each pool's cardinality so that the second shuffles only about twice the pool limit, regardless
    of the number of tasks.
    """
    job_pool_names = [name for name in _POOL_SPECS if name != "company"]
    company_ids = companies.select(col("id").alias("company_id"))
    sample_keys, candidates = (
        _pool_candidates(jobs, job_pool_names, seed, with_values).union(
            _pool_candidates(company_ids, ["company"], seed, with_values)
        )
        for with_values in (False, True)
    )
    key_threshold = lit(1.0)
    for name, count in (
        sample_keys.groupBy("pool").agg(approx_count_distinct("lot")).collect()
    ):
        if name in POOL_LIMITS:
            sample_fraction = (2 * POOL_LIMITS[name] + 100) / count
            key_threshold = when(col("pool") == name, sample_fraction).otherwise(
                key_threshold
            )
    sampled = materialize(
        candidates.where(col("lot") < key_threshold).distinct(), "shortlist"
    )
    numbered = OrderedGroups.of(
        sampled, ["pool"], ["lot", "origin", *POOL_COLUMNS]
    ).with_running(position=Running(F.sum, lit(1)))
    limit = coalesce(*(when(col("pool") == name, n) for name, n in POOL_LIMITS.items()))
    return numbered.rows.where(limit.isNull() | (col("position") <= limit)).select(
        "pool", (col("position") - 1).cast("int").alias("slot"), *POOL_COLUMNS
    )


def synthetic_jobs(
    pools: DataFrame, ids: range, seed: int, run_time: datetime
) -> DataFrame:
    """Generate one ``is_synthetic`` job per id, sampling each pool uniformly and independently."""
    pools = materialize(pools, "pools")
    entry_bytes = coalesce(octet_length("text_value"), lit(0)) + 64
    pool_stats = pools.groupBy("pool").agg(F.count("*"), F.sum(entry_bytes)).collect()
    pool_sizes = {
        name: (num_entries, size_bytes) for name, num_entries, size_bytes in pool_stats
    }

    def random_index(salt: str, num_choices: int) -> Column:
        return floor(_uniform_hash(seed, salt, "id") * num_choices)

    jobs = pools.sparkSession.range(len(ids)).select(
        (col("id") + ids.start).alias("id")
    )
    for name, spec in _POOL_SPECS.items():
        num_entries, size_bytes = pool_sizes.get(name, (0, 0))
        if spec.required and not num_entries:
            raise ValueError(f"cannot make synthetic jobs: no stored job has a {name}")
        slot = random_index(name, num_entries)
        if name == "salary":
            # Negative slots never match and, unlike null join keys, do not cause partition skew.
            is_unsalaried = _uniform_hash(seed, "unsalaried", "id") < UNSALARIED_SHARE
            slot = when(is_unsalaried, -1 - slot).otherwise(slot)
        pool_values = pools.where(col("pool") == name).select(
            "slot",
            *(
                col(pool_col).alias(job_col)
                for job_col, pool_col in spec.columns.items()
            ),
        )
        pool_values = broadcast_if_small(pool_values, size_bytes)
        jobs = jobs.join(pool_values, slot == col("slot"), "left").drop("slot")
    age_micros = random_index("listed_at", LISTING_DAYS) * micros(DAY)
    generated_columns = {
        "work_type": coalesce("work_type", lit(FALLBACK_WORK_TYPE)),
        "remote_allowed": _uniform_hash(seed, "remote", "id") < REMOTE_SHARE,
        "listed_at": timestamp_micros(unix_micros(lit(run_time)) - age_micros),
        "is_synthetic": lit(True),
    }
    return fill_job_defaults(jobs.withColumns(generated_columns), run_time)


def distribution_drift(jobs: DataFrame, fields: list[str]) -> DataFrame:
    """Compute the frequency of each ``field`` and ``value`` among real and synthetic jobs."""
    stringified = jobs.select(
        "is_synthetic", *(col(name).cast("string") for name in fields)
    )
    counts = (
        stringified.unpivot("is_synthetic", fields, "field", "value")
        .groupBy("field", "value")
        .agg(
            count_if(~col("is_synthetic")).alias("real_jobs"),
            count_if("is_synthetic").alias("synthetic_jobs"),
        )
    )
    # One row per field, so it is safe to broadcast.
    totals = counts.groupBy("field").agg(
        F.sum("real_jobs").alias("all_real"),
        F.sum("synthetic_jobs").alias("all_synthetic"),
    )
    return counts.join(broadcast(totals), "field").select(
        *counts.columns,
        try_divide("real_jobs", "all_real").alias("real_share"),
        try_divide("synthetic_jobs", "all_synthetic").alias("synthetic_share"),
    )


def _pool_candidates(
    rows: DataFrame, pool_names: list[str], seed: int, with_values: bool
) -> DataFrame:
    """Explode each row into one candidate per applicable pool, with a sampling key (``lot``)."""
    has_value = {
        "description": col("description").isNotNull(),
        "place": col("city").isNotNull(),
        "work_type": col("work_type").isNotNull(),
        "salary": col("has_salary_data"),
    }

    def build_candidate(name: str) -> Column:
        spec = _POOL_SPECS[name]
        key_columns = ["id"] if spec.keeps_repeats else list(spec.columns)
        fields = {
            "pool": lit(name),
            "lot": _uniform_hash(seed, f"{name} pool", *key_columns),
        }
        if with_values:
            fields["origin"] = col("id") if spec.keeps_repeats else lit(0)
            fields |= {
                pool_col: lit(None).cast(dtype)
                for pool_col, dtype in POOL_COLUMNS.items()
            }
            fields |= {
                pool_col: col(job_col) for job_col, pool_col in spec.columns.items()
            }
        candidate = struct(*(value.alias(field) for field, value in fields.items()))
        return when(has_value.get(name, lit(True)), candidate)

    return rows.select(inline(array(*map(build_candidate, pool_names)))).dropna(
        subset="pool"
    )


def _uniform_hash(seed: int, salt: str, *columns: str) -> Column:
    """Hash ``columns`` to a uniform value in [0, 1) that varies with ``seed`` and ``salt``."""
    hash_value = xxhash64(lit(f"{seed} {salt}"), *columns)
    return shiftrightunsigned(hash_value, 11) / float(2**53)
