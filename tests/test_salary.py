"""Tests for salary annualization, status classification and label formatting."""

from jobsift.functions.labels import format_salary_label
from jobsift.functions.salary import classify_salary
from jobsift.schemas import ANNUAL_MAX, ANNUAL_MIN
from tests.builders import job, pay, table

UNLISTED_SALARY = (None, None, "Salary not listed")

CASES = [
    (pay(35, 35, None, "HOURLY"), "ok", (72_800, 72_800, "$35/hr (≈ $72,800/yr)")),
    (
        pay(17.5, 20, None, "hourly"),
        "ok",
        (36_400, 41_600, "$17.5 – $20/hr (≈ $36,400 – $41,600/yr)"),
    ),
    (
        pay(None, None, 1000, "WEEKLY"),
        "ok",
        (52_000, 52_000, "$1,000/wk (≈ $52,000/yr)"),
    ),
    (
        pay(None, None, 5000, "MONTHLY"),
        "ok",
        (60_000, 60_000, "$5,000/mo (≈ $60,000/yr)"),
    ),
    (pay(None, 90_000, 80_000), "ok", (80_000, 90_000, "$80,000 – $90,000/yr")),
    (pay(0, 1000, 500), "ok", (0, 1000, "$0 – $1,000/yr")),
    (pay(-5, 999.995), "ok", (-5, 1000, "$-5 – $999.995/yr")),
    (
        pay(2_000_000, 9_000_000),
        "ok",
        (2_000_000, 9_000_000, "$2,000,000 – $9,000,000/yr"),
    ),
    (pay(1024.995, 1024.995), "ok", (1025, 1025, "$1,024.995/yr")),
    (pay(2000.0005, 2000.0025), "ok", (2000, 2000, "$2,000.001 – $2,000.003/yr")),
    (pay(90_000, 50_000), "inverted", (90_000, 50_000, "$90,000 – $50,000/yr")),
    (pay(), "no_amount", UNLISTED_SALARY),
    (pay(50_000), "missing_bound", UNLISTED_SALARY),
    (pay(500, 999.99), "too_low", UNLISTED_SALARY),
    (pay(9_000_000, 9_000_000, None, "HOURLY"), "too_high", UNLISTED_SALARY),
    (pay(5000, 5000, None, "ONCE"), "unknown_period", UNLISTED_SALARY),
    (pay(5000, 5000, None, "YEARLY "), "unknown_period", UNLISTED_SALARY),
    (pay(5000, 5000, None, None), "unknown_period", UNLISTED_SALARY),
]


def test_salary_is_annualized_classified_and_formatted(spark):
    jobs_df = table(
        spark,
        "jobs",
        [job(job_id, **raw_pay) for job_id, (raw_pay, _, _) in enumerate(CASES)],
    )
    columns = (
        "has_salary_data",
        classify_salary(),
        ANNUAL_MIN,
        ANNUAL_MAX,
        format_salary_label(),
    )
    actual = [tuple(row) for row in jobs_df.orderBy("id").select(*columns).collect()]
    assert actual == [
        (expected != UNLISTED_SALARY, status, *expected)
        for _, status, expected in CASES
    ]
