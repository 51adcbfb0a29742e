"""Build a search index and keep it in sync with a job store.

An index is a directory containing the settings, documents, postings, bitmaps, vocabulary and typo
keys. They are all updated in one transaction, so a search never sees orphaned postings, and an
interrupted Spark job leaves the last committed index intact.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, lit, size

from jobsift.functions.salary import with_annual_pay
from jobsift.functions.text import rewrite_terms
from jobsift.operators.bitmaps import assign_bit_positions, clear_stale_bits
from jobsift.operators.documents import (
    DOCUMENT_FIELDS,
    Corpus,
    changed_documents,
    document_drift,
    search_documents,
)
from jobsift.operators.fuzzy import typo_keys
from jobsift.operators.integrity import anti_join, semi_join
from jobsift.operators.inversion import term_lists, term_postings, explode_term_lists
from jobsift.operators.lookups import Keys, lookup_write_options
from jobsift.operators.matching import SearchIndex
from jobsift.operators.partitioning import (
    estimated_bytes,
    split_scan,
    repartition_if_small,
    task_count,
)
from jobsift.operators.term_ranges import (
    BITMAPS_LAYOUT,
    POSTINGS_LAYOUT,
    band_count,
    band_letters,
    term_band,
)
from jobsift.queries import RUN_TIME
from jobsift.queries.loading import load_feeds
from jobsift.queries.maintenance import apply_updates, delete_jobs
from jobsift.schemas import (
    ANNUAL_MAX,
    COMPANIES,
    COMPANY_FEED,
    EXTRA_TERMS,
    INPUT_JOBS,
    JOB_CHANGES,
    JOB_SKILLS,
    POSTING_FEED,
    SKILL_FEED,
)
from jobsift.session import run_concurrently
from jobsift.settings import DEFAULT_SETTINGS, TEXT_FIELDS, SearchSettings
from jobsift.sources.files import Location
from jobsift.sources.scratch import materialize, new_scratch_path
from jobsift.sources.store import JobStore
from jobsift.sources.table_folder import TableFolder, sorted_layout

log = logging.getLogger(__name__)

_MAIN_FIELDS = (
    "id",
    *TEXT_FIELDS,
    "city",
    ANNUAL_MAX,
    "has_salary_data",
    "listed_at_timestamp",
    "display_title",
)

VOCABULARY_COUNTS = ("doc_freq", "title_doc_freq", "occurrences")
INDEX_TABLES = ("documents", "postings", "vocabulary", "bitmaps", "typo_keys")

# Target size of the stored documents per task. Each task sorts their postings in memory.
TASK_BYTES = 8 * 1024 * 1024

# Rebalance postings by band only when a task has fewer document bytes per band than this.
BAND_FILE_BYTES = 128 * 1024

# Ids are sorted within each term, so use delta encoding. Dictionary encoding would repeat nearly
# all of a task's ids in every row group. The encoded data gains too little from a slower codec.
_POSTINGS_ENCODING = {
    "parquet.writer.version": "v2",
    "parquet.enable.dictionary#id": False,
    "compression": "snappy",
}

_TERM_TABLES = {
    "postings": (
        POSTINGS_LAYOUT,
        ("term", "id", "attr", "positions", "is_first", "band"),
    ),
    "bitmaps": (BITMAPS_LAYOUT, ("term", "segment", "bitmaps", "band")),
}


class IndexFolder(TableFolder):
    """A search index persisted as a directory of tables."""

    @property
    def settings(self) -> SearchSettings:
        """The settings used to build the documents."""
        if "settings" not in self.properties:
            raise FileNotFoundError(f"{self.path} holds no index")
        return SearchSettings.from_json(self.properties["settings"])

    @property
    def mark(self) -> int | None:
        """The high-water mark: the largest job id covered by a build or refresh, or ``None``."""
        return self.properties.get("mark")

    @property
    def documents(self) -> DataFrame:
        """The documents table, with one row per indexed job."""
        return self.read("documents")

    def open(self) -> SearchIndex:
        """Open the index for querying."""
        settings = self.settings
        tables = list(map(self.read, INDEX_TABLES))
        sizes = self.properties["band_letters"], self.properties["places_used"]
        return SearchIndex(settings, *tables, *sizes)

    def add_terms(self, documents: DataFrame, replace: bool = False) -> DataFrame:
        """Write postings and bitmaps for newly written ``documents`` and return the postings.

        Both tables are written in a single pass without caching. Each task sorts a bounded input
        split and writes its own files, so a large index needs no shuffle. The data is rebalanced
        only when those files would be too small.
        """
        prefix_length = self.properties["band_letters"]
        size_bytes = estimated_bytes(documents)
        term_lists_df = term_lists(split_scan(documents, TASK_BYTES), self.settings)
        term_lists_df = term_lists_df.withColumn("band", term_band(prefix_length))
        if (
            size_bytes
            < task_count(documents, TASK_BYTES)
            * band_count(prefix_length)
            * BAND_FILE_BYTES
        ):
            term_lists_df = term_lists_df.hint("rebalance", "band")
        rows = explode_term_lists(term_lists_df).sortWithinPartitions(
            "table", "band", "term", "segment", "id"
        )
        options = (
            lookup_write_options(min(size_bytes, 8 * TASK_BYTES), None)
            | _POSTINGS_ENCODING
        )
        staging_dir = self._write("terms", rows, "table", "band", **options)
        table_dirs = {
            table: staging_dir.replace("terms", table, 1) for table in _TERM_TABLES
        }
        with self.transaction():
            for table, (layout, columns) in _TERM_TABLES.items():
                if replace:
                    self._create(table, rows.select(*columns).schema, layout)
                partition_dir = Location(
                    self.spark, f"{self.path}/{staging_dir}/table={table}"
                )
                partition_dir.make_folder()
                Location(self.spark, f"{self.path}/{table}").make_folder()
                partition_dir.move_to(
                    Location(self.spark, f"{self.path}/{table_dirs[table]}")
                )
                self._add_layer(table, {"rows": [table_dirs[table]]})
        return self._scan("postings", [table_dirs["postings"]])


@dataclass(frozen=True)
class IndexReport:
    """Row counts from an index build. They match if no job was dropped or duplicated."""

    documents_written: int
    jobs_stored: int


@dataclass(frozen=True)
class RepairReport:
    """Counts of the documents added, replaced and removed by a repair."""

    documents_added: int
    documents_replaced: int
    documents_removed: int


def normalize_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite terms such as C# and C++ as plain tokens in every title and description."""
    jobs = spark.read.schema(INPUT_JOBS).parquet(f"{data_dir}/jobs.parquet")
    texts = repartition_if_small(jobs.select("id", "title", "description"), "id")
    return texts.withColumns(
        {name: rewrite_terms(name) for name in ("title", "description")}
    )


def build_search_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one search document per job to an index and return the documents."""
    companies = spark.read.schema(COMPANIES.schema).parquet(
        f"{data_dir}/companies.parquet"
    )
    jobs = with_annual_pay(
        spark.read.schema(INPUT_JOBS).parquet(f"{data_dir}/jobs.parquet")
    )
    job_skills = spark.read.schema(JOB_SKILLS.schema).parquet(
        f"{data_dir}/job_skills.parquet"
    )

    index = IndexFolder(spark, new_scratch_path(spark, "index"))
    build_index(index, Corpus(companies, jobs, job_skills), with_terms=False)
    return index.documents.select(*DOCUMENT_FIELDS)


def build_term_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a full index and return its postings: the positions of each term in each document."""
    companies = spark.read.schema(COMPANIES.schema).parquet(
        f"{data_dir}/companies.parquet"
    )
    jobs = with_annual_pay(
        spark.read.schema(INPUT_JOBS).parquet(f"{data_dir}/jobs.parquet")
    )
    job_skills = spark.read.schema(JOB_SKILLS.schema).parquet(
        f"{data_dir}/job_skills.parquet"
    )

    index = IndexFolder(spark, new_scratch_path(spark, "index"))
    build_index(index, Corpus(companies, jobs, job_skills))
    postings = index.read("postings")
    return postings.select("term", "id", "attr", "positions")


def term_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every indexed term with its document, title and occurrence counts."""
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
    postings = term_postings(documents, DEFAULT_SETTINGS)
    return materialize(count_terms(postings, DEFAULT_SETTINGS), "vocabulary")


def refresh_index_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feeds, index only the jobs above the high-water mark, and return their documents."""
    companies = spark.read.schema(COMPANIES.schema).parquet(
        f"{data_dir}/companies.parquet"
    )
    jobs = with_annual_pay(
        spark.read.schema(INPUT_JOBS).parquet(f"{data_dir}/jobs.parquet")
    )
    job_skills = spark.read.schema(JOB_SKILLS.schema).parquet(
        f"{data_dir}/job_skills.parquet"
    )
    company_feed = spark.read.schema(COMPANY_FEED).parquet(
        f"{data_dir}/company_feed.parquet"
    )
    posting_feed = spark.read.schema(POSTING_FEED).parquet(
        f"{data_dir}/posting_feed.parquet"
    )
    skill_feed = spark.read.schema(SKILL_FEED).parquet(f"{data_dir}/skill_feed.parquet")

    raw_feeds = {
        "companies": company_feed,
        "postings": posting_feed,
        "skills": skill_feed,
    }
    index = IndexFolder(spark, new_scratch_path(spark, "index"))
    store = JobStore(spark, new_scratch_path(spark, "store"))
    run_concurrently(
        spark,
        lambda: build_index(index, Corpus(companies, jobs, job_skills)),
        lambda: store.copy_in(companies=companies, jobs=jobs, job_skills=job_skills),
    )
    load_feeds(store, raw_feeds, RUN_TIME)
    new_docs = refresh_index(index, store)
    return new_docs.select(
        *_MAIN_FIELDS, lit(index.mark).cast("long").alias("new_mark")
    )


def upsert_search_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the job changes, reindex, and return all documents, including those of deleted jobs."""
    companies = spark.read.schema(COMPANIES.schema).parquet(
        f"{data_dir}/companies.parquet"
    )
    jobs = with_annual_pay(
        spark.read.schema(INPUT_JOBS).parquet(f"{data_dir}/jobs.parquet")
    )
    job_skills = spark.read.schema(JOB_SKILLS.schema).parquet(
        f"{data_dir}/job_skills.parquet"
    )
    job_changes = spark.read.schema(JOB_CHANGES).parquet(
        f"{data_dir}/job_changes.parquet"
    )

    index = IndexFolder(spark, new_scratch_path(spark, "index"))
    store = JobStore(spark, new_scratch_path(spark, "store"))
    store.copy_in(companies=companies, jobs=jobs, job_skills=job_skills)
    build_index(index, store)
    apply_updates(store, job_changes)
    delete_jobs(store, job_changes)
    upsert_index(index, store)
    return index.documents.select(*_MAIN_FIELDS)


def index_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents that would be missing, stale or orphaned after the feeds and changes."""
    companies = spark.read.schema(COMPANIES.schema).parquet(
        f"{data_dir}/companies.parquet"
    )
    jobs = with_annual_pay(
        spark.read.schema(INPUT_JOBS).parquet(f"{data_dir}/jobs.parquet")
    )
    job_skills = spark.read.schema(JOB_SKILLS.schema).parquet(
        f"{data_dir}/job_skills.parquet"
    )
    company_feed = spark.read.schema(COMPANY_FEED).parquet(
        f"{data_dir}/company_feed.parquet"
    )
    posting_feed = spark.read.schema(POSTING_FEED).parquet(
        f"{data_dir}/posting_feed.parquet"
    )
    skill_feed = spark.read.schema(SKILL_FEED).parquet(f"{data_dir}/skill_feed.parquet")
    job_changes = spark.read.schema(JOB_CHANGES).parquet(
        f"{data_dir}/job_changes.parquet"
    )

    raw_feeds = {
        "companies": company_feed,
        "postings": posting_feed,
        "skills": skill_feed,
    }
    store = JobStore(spark, new_scratch_path(spark, "store"))
    store.copy_in(companies=companies, jobs=jobs, job_skills=job_skills)
    load_feeds(store, raw_feeds, RUN_TIME)
    apply_updates(store, job_changes)
    delete_jobs(store, job_changes)
    indexed_docs = search_documents(Corpus(companies, jobs, job_skills))
    return document_drift(indexed_docs, search_documents(store))


def reindex_with_extra_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the extra terms to the index's dictionary and return the changed documents."""
    companies = spark.read.schema(COMPANIES.schema).parquet(
        f"{data_dir}/companies.parquet"
    )
    jobs = with_annual_pay(
        spark.read.schema(INPUT_JOBS).parquet(f"{data_dir}/jobs.parquet")
    )
    job_skills = spark.read.schema(JOB_SKILLS.schema).parquet(
        f"{data_dir}/job_skills.parquet"
    )
    extra_terms = spark.read.schema(EXTRA_TERMS).parquet(
        f"{data_dir}/extra_terms.parquet"
    )

    corpus = Corpus(companies, jobs, job_skills)
    index = IndexFolder(spark, new_scratch_path(spark, "index"))
    build_index(index, corpus)
    changed_docs = extend_dictionary(index, corpus, extra_terms)
    return changed_docs.select("id", "title", "skills", "description")


def build_index(
    index: IndexFolder,
    store: Corpus,
    settings: SearchSettings = DEFAULT_SETTINGS,
    with_terms: bool = True,
) -> IndexReport:
    """Index all jobs in ``store``, overwriting the existing index contents.

    If ``with_terms`` is false, a new index gets only the documents table, which is enough for
    filtering, counting and listing.
    """
    if not index.has("documents"):
        with index.transaction():
            index.properties["settings"] = settings.to_json()

    def write_terms_if_needed() -> None:
        if with_terms or index.has("postings"):
            _write_terms(index)

    with index.transaction():
        index.properties.update(
            settings=settings.to_json(), source=_store_position(store)
        )
        documents = assign_bit_positions(
            search_documents(store, settings.term_rules), first_block=0
        )
        documents = index.replace("documents", documents, sorted_layout("id"))
        index.properties["band_letters"] = band_letters(estimated_bytes(documents))
        stats = documents.agg(count("*"), F.max("id"), F.max("block") + 1)
        (doc_count, max_id, next_block), job_count, _ = run_concurrently(
            index.spark, stats.first, store.jobs.count, write_terms_if_needed
        )
        index.properties.update(
            mark=max_id,
            next_block=next_block or 0,
            places_used=doc_count,
            places_vacated=0,
        )
    report = IndexReport(doc_count, job_count)
    log.info("%s", report)
    return report


def refresh_index(index: IndexFolder, store: Corpus) -> DataFrame:
    """Index the jobs above the high-water mark, advance it, and return the new documents.

    The id filter is pushed down to the job and skill scans, so the cost scales with the size of
    the last load. Use ``upsert_index`` for updates and for late-arriving jobs with a lower id.
    """
    jobs, job_skills = store.jobs, store.job_skills
    if index.mark is not None:
        jobs = jobs.where(col("id") > index.mark)
        job_skills = job_skills.where(col("job_id") > index.mark)
    max_id = jobs.agg(F.max("id")).first()[0]
    if max_id is None:
        return index.documents.limit(0)
    incremental_corpus = Corpus(store.companies, jobs, job_skills)
    documents = search_documents(incremental_corpus, index.settings.term_rules)
    with index.transaction():
        written_docs = write_documents(index, documents)
        index.properties["mark"] = max_id
    return written_docs


def upsert_index(index: IndexFolder, store: Corpus) -> DataFrame:
    """Upsert the documents of new and changed jobs and return the documents written.

    The index checkpoints its position in a ``JobStore``'s change log. Only jobs changed since that
    checkpoint are looked up, rebuilt and compared. Any other source requires a full comparison.

    Nothing is deleted: the document of a deleted job remains until ``repair_index`` runs.
    """
    corpus = store
    indexed_docs = index.documents
    checkpoint = index.properties.get("source")
    if (
        isinstance(store, JobStore)
        and (changed_jobs := store.jobs_changed_since(checkpoint)) is not None
    ):
        changed_ids = Keys.of(materialize(changed_jobs, "changed-jobs"), "id")
        jobs = materialize(store.jobs_with(changed_ids), "jobs")
        corpus = Corpus(
            store.companies, jobs, changed_ids.find(store.job_skills, "job_id")
        )
        indexed_docs = changed_ids.fetch(index.located("documents"), "id")
    rebuilt_docs = search_documents(corpus, index.settings.term_rules)
    with index.transaction():
        index.properties["source"] = _store_position(store)
        return write_documents(index, changed_documents(rebuilt_docs, indexed_docs))


def repair_index(index: IndexFolder, store: Corpus) -> RepairReport:
    """Reconcile the index with a full rebuild, modifying only the documents that differ.

    Compares every document without relying on the change log, so it also fixes unlogged drift.
    """
    indexed_docs = index.documents
    rebuilt_docs = search_documents(store, index.settings.term_rules)
    orphan_ids = materialize(
        anti_join(indexed_docs.select("id"), store.jobs, ["id"]), "ghosts"
    )
    with index.transaction():
        written_docs = write_documents(
            index, changed_documents(rebuilt_docs, indexed_docs), orphan_ids
        )
        written_count, added_count, removed_count, [max_id] = run_concurrently(
            index.spark,
            written_docs.count,
            anti_join(written_docs, indexed_docs, ["id"]).count,
            orphan_ids.count,
            store.jobs.agg(F.max("id")).first,
        )
        index.properties.update(mark=max_id, source=_store_position(store))
    report = RepairReport(added_count, written_count - added_count, removed_count)
    log.info("%s", report)
    return report


def extend_dictionary(
    index: IndexFolder, store: Corpus, extra_terms: DataFrame
) -> DataFrame:
    """Add each ``term`` and ``token`` pair to the dictionary and return the changed documents.

    Empty and duplicate terms are ignored. Fails if the dictionary would exceed the configured
    ``max_dictionary_terms``.
    """
    candidate_terms = (
        extra_terms.where(col("term") != "").select("term", "token").distinct()
    )
    rules = candidate_terms.take(index.settings.max_dictionary_terms + 1)
    with index.transaction():
        # Reset the checkpoint: a new term can affect any document, even if its job is unchanged.
        index.properties.update(
            settings=index.settings.with_terms(rules).to_json(), source=None
        )
        return upsert_index(index, store)


def write_documents(
    index: IndexFolder, documents: DataFrame, removed_ids: DataFrame | None = None
) -> DataFrame:
    """Upsert ``documents`` by id, delete ``removed_ids``, and return the documents written.

    Also updates the postings, the bitmaps and the vocabulary rows whose counts change. The counts
    to subtract come from the replaced and deleted documents, so no other documents are read.
    """
    snapshot = index.located("documents")
    properties = index.properties
    with index.transaction():
        written_docs = index.upsert(
            "documents",
            assign_bit_positions(documents, properties["next_block"]),
            ["id"],
        )
        affected_ids = written_docs.select("id")
        if removed_ids is not None:
            index.delete("documents", removed_ids)
            affected_ids = affected_ids.union(removed_ids)
        old_docs = Keys.of(affected_ids, "id").fetch(snapshot, "id")
        (written_count, next_block), stale_count, _ = run_concurrently(
            index.spark,
            written_docs.agg(count("*"), F.max("block") + 1).first,
            old_docs.count,
            lambda: _update_term_tables(index, written_docs, old_docs, affected_ids),
        )
        properties["next_block"] = next_block or properties["next_block"]
        properties["places_used"] += written_count
        properties["places_vacated"] += stale_count
        if (
            index.has("bitmaps")
            and 2 * properties["places_vacated"] > properties["places_used"]
        ):
            _compact_bitmaps(index)
    return written_docs


def count_terms(postings: DataFrame, settings: SearchSettings) -> DataFrame:
    """Aggregate postings into document, title and occurrence counts per ``term``."""
    title_attrs = [
        attr for attr, name in enumerate(settings.searchable_fields) if name == "title"
    ]
    return postings.groupBy("term").agg(
        count_if("is_first").alias("doc_freq"),
        count_if(col("attr").isin(title_attrs)).alias("title_doc_freq"),
        F.sum(size("positions")).alias("occurrences"),
    )


def vocabulary_changes(added: DataFrame, removed: DataFrame) -> DataFrame:
    """Return per-term count deltas from the vocabularies of the added and removed documents."""
    negated = removed.withColumns({name: -col(name) for name in VOCABULARY_COUNTS})
    has_changed = greatest(*map(F.abs, VOCABULARY_COUNTS)) > 0
    return _sum_term_counts(added.unionByName(negated)).where(has_changed)


def adjust_vocabulary(vocabulary: DataFrame, changes: DataFrame) -> DataFrame:
    """Return updated counts for the terms in ``changes`` that still occur in some document."""
    affected_terms = semi_join(vocabulary, changes, ["term"])
    return _sum_term_counts(affected_terms.unionByName(changes)).where(
        col("doc_freq") > 0
    )


def _write_terms(index: IndexFolder) -> None:
    """Write the postings, bitmaps, vocabulary and typo keys from one pass over the documents."""
    settings = index.settings
    postings = index.add_terms(index.documents, replace=True)
    vocabulary = index.replace(
        "vocabulary", count_terms(postings, settings), sorted_layout("term")
    )
    index.replace("typo_keys", typo_keys(vocabulary, settings), sorted_layout("key"))


def _update_term_tables(
    index: IndexFolder,
    new_docs: DataFrame,
    old_docs: DataFrame,
    affected_ids: DataFrame,
) -> None:
    if not index.has("postings"):
        return
    index.delete("postings", affected_ids)
    new_postings = index.add_terms(new_docs)
    old_postings = term_postings(old_docs, index.settings)
    counts = [
        count_terms(postings, index.settings)
        for postings in (new_postings, old_postings)
    ]
    changes = materialize(vocabulary_changes(*counts), "vocabulary-changes")
    updated_counts = adjust_vocabulary(index.read("vocabulary"), changes)
    upserted_terms = index.upsert("vocabulary", updated_counts, ["term"], changes)
    new_terms = upserted_terms.join(changes, ["term", "doc_freq"], "left_semi")
    deleted_terms = changes.join(upserted_terms, "term", "left_anti")
    index.upsert(
        "typo_keys", typo_keys(new_terms, index.settings), ["term"], deleted_terms
    )


def _compact_bitmaps(index: IndexFolder) -> None:
    """Clear the bits of stale documents. Search results are unchanged, but less data is read."""
    compacted = clear_stale_bits(index.read("bitmaps"), index.documents)
    index.replace("bitmaps", compacted, BITMAPS_LAYOUT)
    index.properties["places_used"] -= index.properties["places_vacated"]
    index.properties["places_vacated"] = 0


def _store_position(store: Corpus) -> dict | None:
    return store.position if isinstance(store, JobStore) else None


def _sum_term_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("term").agg(
        *(F.sum(name).alias(name) for name in VOCABULARY_COUNTS)
    )
