"""Edge-case rows for every input table: boundary values, ties, nulls, bad data and unusual characters.

All rows, including the deliberately malformed ones, are synthetic test data.
"""

from datetime import datetime, timezone
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from jobsift.schemas import INPUT_TABLES
from tests.builders import (
    time_at,
    deletion_row,
    job,
    search_log_row,
    pay,
    posting_row,
    request_row,
    view_hit_row,
    skill_row,
    job_skill_rows,
    update,
    view,
)

LONG_WORD = "pneumonoultramicroscopicsilicovolcanoconiosis"
BEFORE_EPOCH = datetime(1969, 12, 31, 23, 59, 59, 999_500, tzinfo=timezone.utc)

COMPANIES = [
    {"id": -1, "name": "C# Shop", "city": "Tinytown"},
    {"id": 1, "name": "Northwind Traders", "city": "Tinytown"},
    {"id": 2, "name": "northwind  traders, Inc.", "city": "TINYTOWN"},
    {"id": 3, "name": "Northwnid Traders LLC", "city": "Tinytown"},
    {"id": 4, "name": "Northwnid Trader", "city": "Tinytown"},
    {"id": 5, "name": "Northwind Traders", "city": ""},
    {"id": 6, "name": "Northwind Traders", "city": None},
    {"id": 7, "name": "Inc", "city": "Tinytown"},
    {"id": 8, "name": "Nörthwind Traders Co Co", "city": "Tinytown"},
]

JOBS = [
    job(-5, "", listed_at=BEFORE_EPOCH, company_id=-1, city="", state=""),
    job(0, "?!", description=" \t", company_id=999, city=" ", work_type=" "),
    job(
        1,
        "C#/.NET  Dev\u00a0c++",
        description="(c#) C#.NET c# c#\ufeffF#\n",
        **pay(35, 35, None, "hourly"),
    ),
    job(
        2,
        "ÉCOLE Straße 𝒜lpha 🙂",
        description="cafe\u0301 ø " + LONG_WORD,
        **pay(0, 1000, 500),
    ),
    job(
        3, "Dev Dev Dev", description="dev x " * 300 + "ops", **pay(1024.995, 1024.995)
    ),
    job(4, "100% on_call \\ nurse", city="Tinytown", **pay(-1234.5678, 999.995)),
    job(
        5,
        "Nurse",
        city="TINYTOWN",
        company_id=1,
        **pay(2_000_000, 10**17, None, "YEARLY"),
    ),
    job(
        6,
        "NURSE",
        city="tinytown",
        company_id=1,
        listed_at=time_at(days=30),
        **pay(90_000, 50_000),
    ),
    job(
        7,
        "nurse",
        city="Tinytown",
        company_id=1,
        listed_at=time_at(days=60, microseconds=1),
    ),
    job(
        8,
        "nurse",
        city="Tinytown",
        company_id=1,
        listed_at=time_at(days=60, microseconds=1),
    ),
    job(
        9,
        'Say "hi"\r\nnow',
        company_id=3,
        is_synthetic=True,
        **pay(None, 7, 6.0005, "HOURLY"),
    ),
]

JOB_SKILLS = [
    *job_skill_rows(1, "C#", "c#", "C/C++", "", "++", "Tier 2"),
    *job_skill_rows(2, *(f"only here {number}" for number in range(15))),
    *job_skill_rows(3, "loner"),
    *job_skill_rows(404, "C#", "no such job"),
]

COMPANY_FEED = [
    {"row_no": -3, "company_id": " 1.1e1 ", "name": None},
    {"row_no": -2, "company_id": "11", "name": "Second"},
    {"row_no": -1, "company_id": "9223372036854775808", "name": ""},
]

POSTING_FEED = [
    posting_row(
        -9,
        "20",
        company_id="11.0",
        location="\u00a0A\t, B ,C",
        min_salary=".5",
        listed_time="-1.9",
    ),
    posting_row(
        -8,
        "2e1",
        title="Repeat",
        received_at=time_at(days=2),
        listed_time="253402300800000",
    ),
    posting_row(
        -7, "+21.", location="", med_salary="1e18", listed_time="-62135596800000"
    ),
    posting_row(
        -6, "-0", title="?!", description=" \t", location=" ", formatted_work_type=" "
    ),
    posting_row(-5, "22.000000000000000000000000000000000000000001"),
    posting_row(
        -4,
        "23",
        company_id="404",
        location=",",
        max_salary="0.0000005",
        listed_time="253402300799999",
    ),
    posting_row(
        -3,
        "24",
        title="night NURSE",
        med_salary="40",
        pay_period="Hourly",
        remote_allowed="true",
    ),
    posting_row(-2, "\u00a025"),
]

SKILL_FEED = [
    skill_row(-9, "20", "at the bound", time_at(days=-1)),
    skill_row(-8, "20", "just outside", time_at(days=-1, microseconds=-1)),
    skill_row(-7, "20.0", "between both", time_at(days=1)),
    skill_row(-6, "20", "near the second", time_at(days=3)),
    skill_row(-5, "1", "C#"),
    skill_row(-4, "1", " "),
    skill_row(-3, "junk", ""),
    skill_row(-2, "404", "C#"),
]

CSV_FILES = [
    {
        "file_id": -2,
        "feed": "postings",
        "content": '\r\n"title",job_id\r\n"a\r\n\r\n""b""\\",31\n""\n,32,x\n',
    },
    {"file_id": -1, "feed": "postings", "content": "job_id,title\n31,later\n33"},
    {"file_id": -3, "feed": "postings", "content": ""},
    {"file_id": -4, "feed": "skills", "content": "skill_abr,job_id\n"},
    {"file_id": -5, "feed": "../other", "content": "job_id\n34\n"},
]

JOB_CHANGES = [
    update(-9, 1, 5, city="Late", raw_pay_period=None),
    update(-8, 1, 5, city=None, raw_salary_max=Decimal(40)),
    update(-8, 1, 5, city=None, raw_salary_max=Decimal(40)),
    update(-7, 1, 1, title="Early", raw_pay_period="WEEKLY"),
    update(-6, 1, 9, title=None, city="Refused", raw_salary_min=Decimal(1)),
    {**update(-5, 2, 1, city="Stray"), "set_columns": None},
    {
        **update(-4, 3, 1, title="", description=None),
        "set_columns": ["title", None, "description"],
    },
    {**update(-3, 4, 1, city="Shouting"), "op": "UPDATE"},
    deletion_row(-2, 5, 1),
    update(-1, 5, 2, city="Afterlife"),
    deletion_row(-10, 404, 1),
    update(-11, 6, 1, title="NURSE"),
    update(-12, 20, 1, title="Edited after its load"),
]

SEARCH_REQUESTS = [
    request_row(-1, "dev dev dev ops"),
    request_row(-2, "ecole strasse 𝒜lpah"),
    request_row(-3, LONG_WORD.replace("pn", "np").replace("sis", "sos") + " "),
    request_row(-4, "a b c d e f g h i j k"),
    request_row(-5, "nurse", "tinyTOWN", float("nan")),
    request_row(-6, None, "tinytown", float("inf")),
    request_row(-7, "", " ", float("-inf"), 2**31 - 1, 2**31 - 1),
    request_row(-8, "\\", None, -1.0, -(2**31), -(2**31)),
    request_row(-9, "🙂"),
    request_row(-10, "dev* '"),
    request_row(-11, "tier 2 cpp", None, 72_800.0),
]

SEARCH_LOG = [
    search_log_row(-1, 1, 119, "nu"),
    search_log_row(
        -2, 1, 122, "NURSE", opened_job_id=5, city="Tinytown", min_salary="1e400"
    ),
    search_log_row(
        -2, 1, 122, "NURSE", opened_job_id=5, city="Tinytown", min_salary="1e400"
    ),
    search_log_row(
        -3, 1, 125.000001, "nurses", page="9223372036854775807", page_size="9e18"
    ),
    search_log_row(
        -4, 1, 1925.000001, "", page="2.0", page_size="-9223372036854775808"
    ),
    search_log_row(-5, 1, 3725.000002, None, min_salary=" -0 ", city="nowhere"),
    search_log_row(-6, None, 1, "ci/cd, CI/CD r&d)."),
    search_log_row(-7, None, 2, "ci/cd, ci/cd r&d). more", page="500", page_size="20"),
    search_log_row(-8, 2, 0, LONG_WORD[:-2] + "xx ecoel", min_salary="6e4", page="501"),
]

EXTRA_TERMS = [
    {"term": "", "token": "ignored"},
    {"term": "on_call \\", "token": "$1 \\ standby"},
]

RESULT_VIEWS = [view(-1, None, 0), view(-1, None, 0), view(-2, 1, 0, "")]

VIEW_HITS = [
    view_hit_row(-1, -1, 999, 1),
    view_hit_row(-1, -1, 999, 1),
    view_hit_row(-2, -404, 1, 2, opened=True),
]

EDGE_CASE_ROWS = {
    "companies": COMPANIES,
    "jobs": JOBS,
    "job_skills": JOB_SKILLS,
    "company_feed": COMPANY_FEED,
    "posting_feed": POSTING_FEED,
    "skill_feed": SKILL_FEED,
    "csv_files": CSV_FILES,
    "job_changes": JOB_CHANGES,
    "search_requests": SEARCH_REQUESTS,
    "search_log": SEARCH_LOG,
    "extra_terms": EXTRA_TERMS,
    "result_views": RESULT_VIEWS,
    "view_hits": VIEW_HITS,
}


def write_edge_case_dataset(source: Path, target: Path) -> None:
    """Copy the input tables from ``source`` to ``target``, appending the edge-case rows."""
    for name in INPUT_TABLES:
        source_table = pq.read_table(source / f"{name}.parquet")
        edge_cases = pa.Table.from_pylist(EDGE_CASE_ROWS[name], source_table.schema)
        pq.write_table(
            pa.concat_tables([source_table, edge_cases]), target / f"{name}.parquet"
        )


def write_empty_dataset(source: Path, target: Path, keep: tuple[str, ...]) -> None:
    """Copy the input tables from ``source`` to ``target``, emptying those not in ``keep``."""
    for name in INPUT_TABLES:
        source_table = pq.read_table(source / f"{name}.parquet")
        pq.write_table(
            source_table if name in keep else source_table.slice(0, 0),
            target / f"{name}.parquet",
        )
