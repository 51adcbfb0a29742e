"""Schemas for the stored tables, raw feeds, change records and search data."""

from dataclasses import dataclass

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

ID = LongType()
INT = IntegerType()
TEXT = StringType()
FLAG = BooleanType()
REAL = DoubleType()
TIME = TimestampType()
AMOUNT = DecimalType(24, 6)
ANNUAL_AMOUNT = DecimalType(32, 2)


def build_schema(required: tuple[str, ...] = (), /, **columns: DataType) -> StructType:
    """Build a schema from ``columns`` in order, marking those in ``required`` as non-nullable."""
    return StructType(
        [
            StructField(name, dtype, name not in required)
            for name, dtype in columns.items()
        ]
    )


@dataclass(frozen=True)
class ForeignKey:
    """A column whose non-null values must reference IDs in the ``parent`` table."""

    column: str
    parent: str


@dataclass(frozen=True)
class StoredTable:
    """A table in the system of record, with its schema and key constraints."""

    name: str
    schema: StructType
    key: tuple[str, ...]
    foreign_key: ForeignKey | None = None

    @property
    def required(self) -> list[str]:
        """The names of the non-nullable columns."""
        return [field.name for field in self.schema if not field.nullable]


COMPANIES = StoredTable(
    "companies",
    build_schema(
        ("id", "name"),
        id=ID,
        name=TEXT,
        city=TEXT,
        state=TEXT,
        country=TEXT,
        employee_count=INT,
    ),
    key=("id",),
)

JOBS = StoredTable(
    "jobs",
    build_schema(
        (
            "id",
            "title",
            "has_salary_data",
            "listed_at",
            "is_synthetic",
            "created_at",
            "updated_at",
        ),
        id=ID,
        company_id=ID,
        title=TEXT,
        description=TEXT,
        city=TEXT,
        state=TEXT,
        country=TEXT,
        work_type=TEXT,
        remote_allowed=FLAG,
        raw_salary_min=AMOUNT,
        raw_salary_max=AMOUNT,
        raw_salary_median=AMOUNT,
        raw_pay_period=TEXT,
        raw_currency=TEXT,
        normalized_salary_min_annual=ANNUAL_AMOUNT,
        normalized_salary_max_annual=ANNUAL_AMOUNT,
        has_salary_data=FLAG,
        listed_at=TIME,
        expires_at=TIME,
        is_synthetic=FLAG,
        created_at=TIME,
        updated_at=TIME,
    ),
    key=("id",),
    foreign_key=ForeignKey("company_id", "companies"),
)

JOB_SKILLS = StoredTable(
    "job_skills",
    build_schema(("job_id", "skill_name"), job_id=ID, skill_name=TEXT),
    key=("job_id", "skill_name"),
    foreign_key=ForeignKey("job_id", "jobs"),
)

# In foreign key dependency order: parent tables first.
STORED_TABLES = {table.name: table for table in (COMPANIES, JOBS, JOB_SKILLS)}

RAW_AMOUNT_COLUMNS = ("raw_salary_min", "raw_salary_max", "raw_salary_median")
RAW_PAY_COLUMNS = (*RAW_AMOUNT_COLUMNS, "raw_pay_period")
ANNUAL_MIN = "normalized_salary_min_annual"
ANNUAL_MAX = "normalized_salary_max_annual"
ANNUAL_PAY_COLUMNS = (ANNUAL_MIN, ANNUAL_MAX, "has_salary_data")

# The CSV columns read from each feed, by header name. The first is the feed's key.
FEED_COLUMNS = {
    "companies": ("company_id", "name", "city", "state", "country"),
    "postings": (
        "job_id",
        "company_id",
        "title",
        "description",
        "location",
        "formatted_work_type",
        "remote_allowed",
        "min_salary",
        "max_salary",
        "med_salary",
        "pay_period",
        "listed_time",
    ),
    "skills": ("job_id", "skill_abr"),
}

QUARANTINE = build_schema(
    feed=TEXT, source_file=TEXT, row_no=ID, raw_key=TEXT, reason=TEXT, record=TEXT
)

# The ``id`` of each company or job modified in a store ``version``, per table.
CHANGE_LOG = build_schema(version=ID, table_name=TEXT, id=ID)

SEARCH_REQUESTS = build_schema(
    ("request_id",),
    request_id=ID,
    q=TEXT,
    city=TEXT,
    min_salary_annual=REAL,
    page=INT,
    page_size=INT,
)


def _build_feed_schema(name: str, **meta_cols: DataType) -> StructType:
    return build_schema(
        tuple(meta_cols), **meta_cols, **dict.fromkeys(FEED_COLUMNS[name], TEXT)
    )


# Input jobs have no annual pay columns; queries derive them when needed.
INPUT_JOBS = StructType(
    [field for field in JOBS.schema if field.name not in ANNUAL_PAY_COLUMNS]
)

COMPANY_FEED = _build_feed_schema("companies", row_no=ID)
POSTING_FEED = _build_feed_schema("postings", row_no=ID, received_at=TIME)
SKILL_FEED = _build_feed_schema("skills", row_no=ID, received_at=TIME)

CSV_FILES = build_schema(
    ("file_id", "feed", "content"), file_id=ID, feed=TEXT, content=TEXT
)

JOB_CHANGES = build_schema(
    ("change_id", "job_id", "op", "changed_at"),
    change_id=ID,
    job_id=ID,
    op=TEXT,
    changed_at=TIME,
    set_columns=ArrayType(TEXT),
    title=TEXT,
    description=TEXT,
    city=TEXT,
    raw_salary_min=AMOUNT,
    raw_salary_max=AMOUNT,
    raw_salary_median=AMOUNT,
    raw_pay_period=TEXT,
)

SEARCH_LOG = build_schema(
    ("log_id", "requested_at"),
    log_id=ID,
    visitor_id=ID,
    requested_at=TIME,
    q=TEXT,
    city=TEXT,
    min_salary=TEXT,
    page=TEXT,
    page_size=TEXT,
    opened_job_id=ID,
)

EXTRA_TERMS = build_schema(("term", "token"), term=TEXT, token=TEXT)

RESULT_VIEWS = build_schema(
    ("view_id", "viewed_at"),
    view_id=ID,
    visitor_id=ID,
    viewed_at=TIME,
    q=TEXT,
    city=TEXT,
    min_salary_annual=REAL,
)

VIEW_HITS = build_schema(
    ("hit_id", "view_id", "position", "job_id", "opened"),
    hit_id=ID,
    view_id=ID,
    position=INT,
    job_id=ID,
    opened=FLAG,
)

# The tables in an input directory, each a Parquet file or directory named <table>.parquet.
INPUT_TABLES = {
    "companies": COMPANIES.schema,
    "jobs": INPUT_JOBS,
    "job_skills": JOB_SKILLS.schema,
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
