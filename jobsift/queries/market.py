"""Job market analytics: data coverage, salaries, employers and skill demand."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    floor,
    lit,
    lower,
    min_by,
    percentile_approx,
    stack,
    struct,
    try_divide,
    unix_date,
    upper,
    when,
)

from jobsift.functions.salary import classify_salary, with_annual_pay
from jobsift.functions.text import (
    normalize_filter_key,
    empty_to_null,
    null_to_empty,
    rewrite_terms,
)
from jobsift.functions.times import utc_week_start
from jobsift.operators.documents import Corpus, search_documents
from jobsift.operators.filters import city_keys
from jobsift.operators.integrity import drop_orphans
from jobsift.operators.ordering import Frame, OrderedGroups, Running
from jobsift.schemas import ANNUAL_MAX, COMPANIES, INPUT_JOBS, JOB_SKILLS

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
SPREAD_PERCENTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}

# The relative rank error of an approximate percentile is at most 1 / accuracy.
APPROX_PERCENTILE_ACCURACY = 1_000


def corpus_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute corpus size and coverage metrics, including the number of search documents."""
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
    jobs_per_company = drop_orphans(
        jobs.groupBy("company_id").count(), "company_id", companies
    )
    jobs_with_skills = drop_orphans(
        job_skills.select("job_id").distinct(), "job_id", jobs
    )
    metrics = jobs.agg(
        count("*").alias("job_count"),
        count_if("is_synthetic").alias("synthetic_jobs"),
        count_if("has_salary_data").alias("with_salary"),
        F.max("id").alias("max_id"),
        F.min("listed_at").alias("first_listed_at"),
        F.max("listed_at").alias("last_listed_at"),
    )
    for metric in (
        documents.agg(count("*").alias("indexed_jobs")),
        jobs_per_company.agg(coalesce(F.sum("count"), lit(0)).alias("with_company")),
        jobs_with_skills.agg(count("*").alias("with_skills")),
    ):
        metrics = metrics.unionByName(metric, allowMissingColumns=True)
    count_columns = [
        "job_count",
        "synthetic_jobs",
        "indexed_jobs",
        "with_salary",
        "with_company",
    ]
    columns = [
        *count_columns,
        "with_skills",
        "max_id",
        "first_listed_at",
        "last_listed_at",
    ]
    return metrics.agg(*(F.max(name).alias(name) for name in columns))


def salary_rejection_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count jobs by pay period and annualization outcome, including each rejection reason."""
    jobs = with_annual_pay(
        spark.read.schema(INPUT_JOBS).parquet(f"{data_dir}/jobs.parquet")
    )
    period = null_to_empty(upper("raw_pay_period")).alias("pay_period")
    outcomes = (
        jobs.where(~col("is_synthetic"))
        .groupBy(period, classify_salary().alias("outcome"))
        .agg(count("*").alias("job_count"), F.min("id").alias("first_id"))
    )
    period_total = F.sum("job_count").over(Window.partitionBy("pay_period"))
    return outcomes.withColumn("share", col("job_count") / period_total)


def salary_benchmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact quartiles of annual pay overall, by state, by skill and by both."""
    jobs = with_annual_pay(
        spark.read.schema(INPUT_JOBS).parquet(f"{data_dir}/jobs.parquet")
    )
    job_skills = spark.read.schema(JOB_SKILLS.schema).parquet(
        f"{data_dir}/job_skills.parquet"
    )
    job_pay = _jobs_with_salary(jobs).select(
        "id", normalize_filter_key("state").alias("state"), "pay"
    )

    def expand_levels(
        rows: DataFrame, overall_level: str, state_level: str
    ) -> DataFrame:
        levels = stack(lit(2), lit(overall_level), lit(None), lit(state_level), "state")
        return rows.select("*", levels.alias("level", "state_key"))

    skill_pay = job_pay.join(job_skills.withColumnRenamed("job_id", "id"), "id")
    by_skill = expand_levels(skill_pay, "skill", "skill_state")
    pay = expand_levels(job_pay, "all", "state").unionByName(
        by_skill, allowMissingColumns=True
    )
    quartiles = exact_percentiles(
        pay, ["level", "skill_name", "state_key"], "pay", QUARTILES
    )
    return quartiles.withColumnRenamed("size", "job_count")


def approx_salary_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of annual pay per city and overall."""
    jobs = with_annual_pay(
        spark.read.schema(INPUT_JOBS).parquet(f"{data_dir}/jobs.parquet")
    )
    estimates = percentile_approx(
        "pay", list(SPREAD_PERCENTILES.values()), APPROX_PERCENTILE_ACCURACY
    )
    return (
        _jobs_with_salary(jobs)
        .select(explode(city_keys()).alias("city_key"), "pay")
        .groupBy("city_key")
        .agg(
            count("*").alias("job_count"),
            *(
                estimates[index].alias(name)
                for index, name in enumerate(SPREAD_PERCENTILES)
            ),
        )
    )


def company_hiring_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each company's job counts, city count, mean pay and most requested skill."""
    companies = spark.read.schema(COMPANIES.schema).parquet(
        f"{data_dir}/companies.parquet"
    )
    jobs = with_annual_pay(
        spark.read.schema(INPUT_JOBS).parquet(f"{data_dir}/jobs.parquet")
    )
    job_skills = spark.read.schema(JOB_SKILLS.schema).parquet(
        f"{data_dir}/job_skills.parquet"
    )

    jobs = jobs.where(~col("is_synthetic")).where(col("company_id").isNotNull())
    count_exprs = {
        "job_count": count("*"),
        "remote_jobs": count_if("remote_allowed"),
        "salaried_jobs": count(ANNUAL_MAX),
        "city_count": count_distinct(empty_to_null(lower("city"))),
    }
    # Divide as doubles, since averaging decimals would round to six decimal places.
    mean_pay = try_divide(F.sum(ANNUAL_MAX).cast("double"), count(ANNUAL_MAX))
    company_metrics = jobs.groupBy("company_id").agg(
        *(expr.alias(name) for name, expr in count_exprs.items()),
        mean_pay.alias("mean_annual_max"),
        F.max("listed_at").alias("last_listed_at"),
    )
    top_skills = (
        jobs.join(job_skills.withColumnRenamed("job_id", "id"), "id")
        .groupBy("company_id", "skill_name")
        .count()
        .groupBy("company_id")
        .agg(
            min_by("skill_name", struct(-col("count"), "skill_name")).alias("top_skill")
        )
    )
    return (
        companies.select("id", "name")
        .toDF("company_id", "company_name")
        .join(company_metrics, "company_id", "left")
        .join(top_skills, "company_id", "left")
        .fillna(0, list(count_exprs))
    )


def weekly_skill_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the jobs that require each skill, per week."""
    jobs = spark.read.schema(INPUT_JOBS).parquet(f"{data_dir}/jobs.parquet")
    job_skills = spark.read.schema(JOB_SKILLS.schema).parquet(
        f"{data_dir}/job_skills.parquet"
    )
    real_jobs = jobs.where(~col("is_synthetic"))
    job_weeks = real_jobs.select("id", utc_week_start("listed_at").alias("week_start"))
    demand = (
        job_weeks.join(job_skills.withColumnRenamed("job_id", "id"), "id")
        .select("id", "week_start", lower(rewrite_terms("skill_name")).alias("skill"))
        .distinct()
        .groupBy("skill", "week_start")
        .agg(count("*").alias("job_count"))
    )
    week_totals = job_weeks.groupBy("week_start").agg(count("*").alias("week_jobs"))
    # Window partitions stay small: each skill has at most one row per week, regardless of demand.
    skill_window = Window.partitionBy("skill").orderBy(unix_date("week_start"))
    previous_count = F.sum("job_count").over(skill_window.rangeBetween(-7, -7))
    return demand.join(week_totals, "week_start").select(
        "skill",
        "week_start",
        "job_count",
        (col("job_count") / col("week_jobs")).alias("share"),
        coalesce(previous_count, lit(0)).alias("previous_count"),
        F.sum("job_count")
        .over(skill_window.rangeBetween(-21, 0))
        .alias("four_week_count"),
    )


def exact_percentiles(
    rows: DataFrame, keys: Sequence[str], value: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute each group's ``size`` and linearly interpolated percentiles of ``value``.

    Spark's ``percentile`` holds an entire group in one task's memory. This instead counts each
    distinct value, computes cumulative counts across tasks and selects the values at the target
    ranks.
    """
    value_counts = rows.groupBy(*keys, value).agg(count("*").alias("copies"))
    cumulative = OrderedGroups.of(value_counts, keys, [value]).with_running(
        through=Running(F.sum, col("copies")),
        onward=Running(F.sum, col("copies"), Frame.ONWARD),
    )
    start_rank = col("through") - col("copies")

    def get_value_at(rank: Column) -> Column:
        return F.max(when((start_rank <= rank) & (rank < col("through")), col(value)))

    def interpolate(quantile: float) -> Column:
        rank = (col("size") - 1) * quantile
        low = get_value_at(floor(rank))
        high = get_value_at(ceil(rank))
        return low + (rank - floor(rank)) * (high - low)

    groups = cumulative.rows.withColumn("size", start_rank + col("onward")).groupBy(
        *keys, "size"
    )
    return groups.agg(
        *(interpolate(quantile).alias(name) for name, quantile in quantiles.items())
    )


def _jobs_with_salary(jobs: DataFrame) -> DataFrame:
    salaried_jobs = jobs.where(~col("is_synthetic")).where(col("has_salary_data"))
    return salaried_jobs.withColumn("pay", col(ANNUAL_MAX).cast("double"))
