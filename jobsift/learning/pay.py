"""Impute missing or incorrect pay data in job postings."""

import numpy as np
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    concat,
    exp,
    floor,
    greatest,
    least,
    lit,
    ln,
    log1p,
    transform,
    upper,
    when,
)

from jobsift.functions.salary import PERIODS_PER_YEAR, with_annual_pay
from jobsift.functions.text import normalize_filter_key
from jobsift.learning.features import (
    split_name,
    extract_token_features,
    with_hashed_features,
)
from jobsift.operators.documents import Corpus, flatten_jobs
from jobsift.schemas import (
    ANNUAL_MAX,
    COMPANIES,
    INPUT_JOBS,
    JOB_SKILLS,
    RAW_AMOUNT_COLUMNS,
)
from jobsift.sources.scratch import materialize

PAY_FEATURE_COLUMNS = ("city", "state", "work_type", "remote_allowed", "company_name")

# Log pay is quantized to this step so results do not depend on summation order across tasks.
_LOG_PAY_STEP = 2.0**-8
_MAX_ITERATIONS = 25

# Amounts are binned on a log scale in steps of about 10%; the amount type allows at most 415 bins.
_BINS_PER_LOG_UNIT = 10


def estimate_missing_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate annual pay for every non-synthetic job, training on the jobs with salary data."""
    companies = spark.read.schema(COMPANIES.schema).parquet(
        f"{data_dir}/companies.parquet"
    )
    jobs = with_annual_pay(
        spark.read.schema(INPUT_JOBS).parquet(f"{data_dir}/jobs.parquet")
    )
    job_skills = spark.read.schema(JOB_SKILLS.schema).parquet(
        f"{data_dir}/job_skills.parquet"
    )

    return estimate_pay(Corpus(companies, jobs, job_skills))


def infer_pay_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the most likely pay period for each amount, regardless of the stated period."""
    jobs = with_annual_pay(
        spark.read.schema(INPUT_JOBS).parquet(f"{data_dir}/jobs.parquet")
    )
    return infer_pay_periods(jobs)


def estimate_pay(
    corpus: Corpus, num_features: int = 2**16, ridge_alpha: float = 1.0
) -> DataFrame:
    """Return the actual and estimated ``annual_max`` of each non-synthetic job.

    Fits a ridge regression of log pay on title, skill, location and employer features, hashed to
    ``num_features`` dimensions, so each feature has a multiplicative effect on pay. Regularization
    shrinks each multiplier towards 1, like ``ridge_alpha`` pseudo-observations of average pay. A
    job's own amounts are never used as features.
    """
    categorical_features = [
        concat(lit(f"{name}:"), normalize_filter_key(col(name).cast("string")))
        for name in PAY_FEATURE_COLUMNS
    ]
    skill_features = transform("skills", lambda skill: concat(lit("skill:"), skill))
    jobs = (
        flatten_jobs(corpus)
        .where(~col("is_synthetic"))
        .select(
            "id",
            split_name(col("has_salary_data")).alias("split_name"),
            col(ANNUAL_MAX).alias("annual_max"),
            F.round(ln(ANNUAL_MAX) / _LOG_PAY_STEP).alias("label"),
            concat(
                extract_token_features("title"),
                skill_features,
                array(*categorical_features),
            ).alias("cues"),
        )
    )
    jobs = materialize(jobs, "pay-cues")
    train_df = jobs.where(col("split_name") == "train")
    moments = F.count("*"), avg("label"), avg(col("label") ** 2)
    count, mean, mean_square = train_df.agg(*moments).first()
    estimate = lit(None).cast("double")
    if mean is not None:
        # Clip to three standard deviations: pay off by orders of magnitude is a data entry error.
        stddev = max(mean_square - mean**2, 0) ** 0.5
        low = lit(round(mean - 3 * stddev))
        high = lit(round(mean + 3 * stddev))
        jobs = with_hashed_features(jobs, num_features)
        jobs = jobs.withColumn("label", least(greatest("label", low), high))
        reg_param = ridge_alpha * stddev / count
        regression = LinearRegression(
            solver="l-bfgs",
            regParam=reg_param,
            standardization=False,
            maxIter=_MAX_ITERATIONS,
        )
        jobs = regression.fit(jobs.where(col("split_name") == "train")).transform(jobs)
        clipped_prediction = least(greatest(F.round("prediction"), low), high)
        estimate = F.round(exp(clipped_prediction * _LOG_PAY_STEP), 2)
    return jobs.select(
        "id", "split_name", "annual_max", estimate.alias("estimated_annual_max")
    )


def infer_pay_periods(jobs: DataFrame) -> DataFrame:
    """Infer the pay period of each non-synthetic job with an amount, based on its magnitude.

    ``stated_period`` is only set, and used as a label, where it yields plausible annual pay.
    """
    max_amount = greatest(*(F.abs(name) for name in RAW_AMOUNT_COLUMNS))
    jobs = (
        jobs.where(~col("is_synthetic"))
        .where(max_amount.isNotNull())
        .select(
            "id",
            split_name(col("has_salary_data")).alias("split_name"),
            when(col("has_salary_data"), upper("raw_pay_period")).alias(
                "stated_period"
            ),
            floor(log1p(max_amount) * _BINS_PER_LOG_UNIT).alias("bin"),
        )
    )
    train_df = jobs.where(col("split_name") == "train")
    histogram = train_df.groupBy("bin", "stated_period").count().collect()
    inferred_period = lit(None).cast("string")
    for first_bin, period in _compute_period_boundaries(histogram):
        inferred_period = when(col("bin") >= first_bin, period).otherwise(
            inferred_period
        )
    return jobs.withColumn("inferred_period", inferred_period).drop("bin")


def _compute_period_boundaries(
    histogram: list[tuple[int, str, int]],
) -> list[tuple[int, str]]:
    """Return ``(first_bin, period)`` wherever the most likely period changes, in ascending order.

    Uses distance-weighted voting: each training job contributes to every bin with a rapidly
    decaying weight, so a bin with no training data takes its period from its neighbours.
    """
    if not histogram:
        return []
    periods = list(PERIODS_PER_YEAR)
    bins = np.arange(max(bin_idx for bin_idx, _, _ in histogram) + 1)
    votes = np.zeros((len(periods), len(bins)))
    for bin_idx, period, count in sorted(histogram):
        votes[periods.index(period)] += count / (1 + np.abs(bins - bin_idx)) ** 4
    best_periods = votes.argmax(axis=0)
    return [
        (int(idx), periods[best_periods[idx]])
        for idx in np.flatnonzero(np.diff(best_periods, prepend=-1))
    ]
