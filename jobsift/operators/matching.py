"""Match a table of search requests against the index and compute ranking features for the hits.

Words and requests are deduplicated, so each is evaluated once. Matching, filtering and counting run
on ``bitmaps``, where one row covers thousands of documents. Bitmaps are partitioned by search and
segment, so common words do not cause skew. This stage computes every feature except proximity.

Bitmaps are expanded into hits only for the tiers a caller requests. The postings are scanned once
for the positions of expanded hits that match multiple words, and skipped if there are none. That
scan is filtered to the terms their tiers can contain, and to their ids if there are few. If there
are too many hits to broadcast, their documents are re-tokenized, which shuffles far less data.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    broadcast,
    call_function,
    col,
    concat,
    count,
    explode,
    isnotnull,
    left,
    length,
    lit,
    nullif,
    posexplode,
    split,
    when,
    xxhash64,
)

from jobsift.functions.spelling import max_allowed_typos
from jobsift.operators import partitioning
from jobsift.operators.bitmaps import (
    explode_blocks,
    build_filter_bitmaps,
    explode_members,
    segment_of,
)
from jobsift.operators.features import (
    BLOCK_SIZE,
    FEATURES,
    FILTER_TOKEN_NO,
    TIER_FEATURES,
    compute_hit_features,
    compute_segment_tiers,
)
from jobsift.operators.filters import city_keys, passes_salary_floor
from jobsift.operators.fuzzy import (
    find_fuzzy_matches,
    find_typo_candidates,
    filter_by_edit_distance,
)
from jobsift.operators.inversion import term_occurrences
from jobsift.operators.lookups import Keys
from jobsift.operators.members import TopKSpec, join_member_documents
from jobsift.operators.ordering import first_per_key
from jobsift.operators.partitioning import (
    broadcast_if_small,
    repartition_by_keys,
    gathered,
    skew_join,
    will_be_broadcast,
)
from jobsift.operators.requests import (
    PREFIX_MARKER,
    PREFIX_LETTERS,
    SEARCH_KEY,
    strip_prefix_marker,
    first_word,
    parse_requests,
    explode_words,
)
from jobsift.operators.term_ranges import TermFilter, build_term_filter
from jobsift.session import run_concurrently
from jobsift.settings import SearchSettings
from jobsift.sources.scratch import materialize

# An extra pruning pass pays off if the candidates fall in at most this fraction of the blocks.
SELECTIVE_SHARE = 0.25

# Searches that paginate up to this depth are ranked separately from the rare deeper ones.
SHALLOW_DEPTH = 1_000

# Approximate in-memory row sizes for one word of a hit and for one term.
_BYTES_PER_WORD, _BYTES_PER_TERM = 200, 48


@dataclass(frozen=True)
class SearchIndex:
    """The tables and settings a search reads. Filtering ``documents`` also filters the hits."""

    settings: SearchSettings
    documents: DataFrame
    postings: DataFrame
    vocabulary: DataFrame
    bitmaps: DataFrame
    typo_keys: DataFrame
    band_letters: int
    places_used: int

    def where(self, predicate: Column | str) -> "SearchIndex":
        """Return a copy of the index with its documents filtered by ``predicate``."""
        return replace(self, documents=self.documents.where(predicate))

    def are_few(self, num_documents: int) -> bool:
        """Return whether this many documents allow skipping most blocks, in any distribution."""
        return num_documents <= SELECTIVE_SHARE * self.places_used / BLOCK_SIZE

    def postings_of(self, terms: DataFrame) -> DataFrame:
        """Return the postings with a scan filter on the ``term`` values in ``terms``."""
        return build_term_filter(terms, self.band_letters).postings(self.postings)

    def holders_of(self, terms: DataFrame, *fields: Column | str) -> DataFrame:
        """Join ``terms``, unique by ``term``, to the ``fields`` of each document containing it.

        The empty term matches every document. A short prefix matches documents that contain a term
        starting with it.
        """
        bitmaps = (
            build_term_filter(terms, self.band_letters)
            .bitmaps(self.bitmaps)
            .drop("band")
        )
        documents = self.documents.select("block", "bit", *fields)
        terms = broadcast_if_small(terms, terms.count() * _BYTES_PER_TERM)
        return join_member_documents(bitmaps.join(terms, "term"), documents)

    def lists_of(self, words: DataFrame) -> DataFrame:
        """Map each ``word`` to every ``term`` whose bitmaps it reads, with the edit ``distance``.

        A short prefix word reads the single posting list for that prefix, plus its token's list to
        identify exact matches. The empty word reads the list of all documents.
        """
        distinct_words = gathered(words).select("word").distinct()
        lookups = _with_lookup_columns(distinct_words, self.settings)
        is_direct = _has_dedicated_bitmaps()
        direct = lookups.where(is_direct).withColumn(
            "term", explode(array("word", "token"))
        )
        fuzzy = find_typo_candidates(
            lookups.where(~is_direct), self.typo_keys, self.settings
        )
        return filter_by_edit_distance(fuzzy.unionByName(direct)).select(
            "word", "token", "term", "distance"
        )


def expand_words(
    words: DataFrame, vocabulary: DataFrame, settings: SearchSettings
) -> DataFrame:
    """Expand each distinct ``word`` to every matching ``term``, with the edit ``distance``."""
    matches = find_fuzzy_matches(
        _with_lookup_columns(words.select("word"), settings), vocabulary.select("term")
    )
    return matches.select("word", "token", "term", "distance")


class Extent(NamedTuple):
    """Summary statistics for a batch of searches. They remain valid bounds for any subset."""

    has_phrases: bool | None
    opens_broadly: bool | None
    first_city: str | None
    last_city: str | None
    floor: float | None
    shallow_depth: int | None
    full_depth: int | None

    @classmethod
    def of(cls, searches: DataFrame) -> "Extent":
        """Compute the statistics for ``searches``.

        ``opens_broadly`` is true if any search is empty or starts with a short prefix.
        """
        broad_pattern = rf"^([^ ]{{1,{PREFIX_LETTERS}}}[{PREFIX_MARKER}])?\z"
        summary = gathered(searches).agg(
            bool_or(col("text").contains(" ")),
            bool_or(col("text").rlike(broad_pattern)),
            F.min("city_key"),
            F.max("city_key"),
            nullif(F.min("floor"), lit(float("-inf"))),
            F.max(when(col("depth") <= SHALLOW_DEPTH, col("depth"))),
            F.max("depth"),
        )
        return cls(*summary.first())


@dataclass(frozen=True)
class SearchBatch:
    """A batch of search requests prepared against an index.

    ``searches`` has one row per distinct search key, with a ``search_id``, the minimum offset
    (``skipped``) and the maximum rank (``depth``) across its requests.
    ``lists`` is the result of ``SearchIndex.lists_of`` for their words.
    """

    index: SearchIndex
    requests: DataFrame
    searches: DataFrame
    lists: DataFrame
    extent: Extent

    @classmethod
    def prepare(cls, index: SearchIndex, requests: DataFrame) -> "SearchBatch":
        """Parse and deduplicate ``schemas.SEARCH_REQUESTS`` rows using the index's settings."""
        parsed = parse_requests(gathered(requests), index.settings)
        searches = parsed.groupBy(*SEARCH_KEY).agg(
            F.min("request_id").alias("search_id"),
            (F.min("first_rank") - 1).alias("skipped"),
            F.max("last_rank").alias("depth"),
        )
        searches = materialize(searches, "searches")
        word_terms, extent = run_concurrently(
            requests.sparkSession,
            lambda: materialize(
                index.lists_of(_explode_words_keep_empty(searches)), "lists"
            ),
            lambda: Extent.of(searches),
        )
        return cls(
            index, parsed.join(searches, SEARCH_KEY), searches, word_terms, extent
        )

    def where(self, predicate: Column) -> "SearchBatch":
        """Return a copy of the batch with its searches filtered by ``predicate``."""
        return self.limited_to(self.searches.where(predicate))

    def limited_to(self, searches: DataFrame) -> "SearchBatch":
        """Return a copy of the batch restricted to the given subset of its searches."""
        word_terms = self.lists.join(
            _explode_words_keep_empty(searches).select("word"), "word", "left_semi"
        )
        return replace(self, searches=searches, lists=word_terms)

    @cached_property
    def expansions(self) -> DataFrame:
        """The ``lists``, with each prefix entry expanded to all terms that start with it."""
        lengths = range(1, PREFIX_LETTERS + 1)
        prefixes = (concat(left("term", lit(n)), lit(PREFIX_MARKER)) for n in lengths)
        completions = self.index.vocabulary.select(
            "term", explode(array(*prefixes)).alias("word")
        )
        completions = completions.where(length("term") >= length("word"))
        is_prefix = col("term").endswith(PREFIX_MARKER)
        expanded = completions.join(self.lists.where(is_prefix).drop("term"), "word")
        return self.lists.where(~is_prefix).unionByName(expanded)

    @cached_property
    def postings(self) -> DataFrame:
        """The postings, pruned to the terms that the batch's words can match."""
        return self._terms.postings(self.index.postings)

    @cached_property
    def bitmaps(self) -> DataFrame:
        """The bitmaps, pruned to the terms and segments that the batch needs."""
        bitmaps = self._terms.bitmaps(self.index.bitmaps)
        blocks = self.candidate_blocks
        if blocks is None:
            return bitmaps
        return Keys.of(blocks.rows.select(segment_of("block")), "segment").find(
            bitmaps, "segment"
        )

    @cached_property
    def candidate_blocks(self) -> Keys | None:
        """The blocks containing any search's first word, or ``None`` if most blocks may match.

        They are computed only if those words have a low document frequency. Scans of the documents
        and of the remaining words' bitmaps then skip all other blocks.
        """
        if self.extent.opens_broadly:
            return None
        first_words = self.searches.select(first_word("text").alias("word"))
        terms = self.lists.join(first_words, "word", "left_semi").select("term")
        term_stats = self.index.vocabulary.where(self._terms.lists).join(
            terms, "term", "left_semi"
        )
        [total_doc_freq] = gathered(term_stats).agg(F.sum("doc_freq")).first()
        if not self.index.are_few(total_doc_freq or 0):
            return None
        term_bitmaps = self._terms.bitmaps(self.index.bitmaps).join(
            terms, "term", "left_semi"
        )
        return Keys.of(
            materialize(explode_blocks(term_bitmaps).select("block"), "candidates"),
            "block",
        )

    def per_request(
        self,
        results: DataFrame,
        how: str = "inner",
        request_columns: Sequence[str] = (),
    ) -> DataFrame:
        """Fan out ``results`` keyed by ``search_id`` to every ``request_id`` for that search."""
        requests = self.requests.select("request_id", "search_id", *request_columns)
        return skew_join(requests, results, ["search_id"], "request_id", how).drop(
            "search_id"
        )

    def hits(self, fields: Sequence[str] = ()) -> DataFrame:
        """Return one row per hit, with ``search_id`` and the document's ``id`` and ``fields``."""
        searches = self.searches.withColumn("text", first_word("text"))
        return self.listed(
            self._tiers(searches).select("search_id", "segment", "bitmaps"), fields
        )

    def hit_counts(self, tiers: DataFrame | None = None) -> DataFrame:
        """Count the exact ``hits`` for each ``search_id`` that has any, without expanding bitmaps.

        Only the first word determines whether a document matches, so searches are deduplicated on
        it and their filters. Pass the batch's precomputed ``tiers`` to skip the bitmap scan.
        """
        if tiers is not None:
            return tiers.groupBy("search_id").agg(F.sum("hits").alias("hits"))
        searches = self.searches.withColumn("text", first_word("text"))
        distinct_searches = first_per_key(gathered(searches), SEARCH_KEY, ["search_id"])
        counts = (
            self._tiers(distinct_searches)
            .groupBy("search_id")
            .agg(F.sum("hits").alias("hits"))
        )
        counts = distinct_searches.join(counts, "search_id").drop("search_id")
        return searches.join(counts, SEARCH_KEY).select("search_id", "hits")

    def tiers(self) -> DataFrame:
        """Materialize all hits as ``bitmaps`` per search, segment and ``TIER_FEATURES``."""
        return materialize(self._tiers(self.searches), "tiers")

    def listed(
        self,
        doc_sets: DataFrame,
        fields: Sequence[str] = (),
        best: TopKSpec | None = None,
    ) -> DataFrame:
        """Expand ``bitmaps`` into one row per document, with its ``id`` and ``fields``.

        If ``best`` is given, documents outside the top k of their input row may be omitted.
        """
        documents = self._documents.select("block", "bit", "id", *fields)
        if not will_be_broadcast(documents):
            return join_member_documents(doc_sets.drop("hits"), documents, best)
        # Without the hint, the planner would underestimate the exploded side and broadcast it.
        hits = explode_members(doc_sets).join(
            documents.hint("broadcast"), ["block", "bit"]
        )
        return hits.drop("block", "bit", "hits")

    def scored(
        self,
        tiers: DataFrame,
        fields: Sequence[str] = (),
        prefilter: Callable[[DataFrame], DataFrame] = lambda hits: hits,
        best: TopKSpec | None = None,
    ) -> DataFrame:
        """Expand the given ``tiers`` into hits and compute all their ``FEATURES``.

        ``prefilter`` can drop hits based on their fields before any positions are read.
        Hits matching at most one word tie within a tier, so only the top k (``best``) are needed.
        """
        is_phrase = col("words") > 1
        non_phrase_hits = prefilter(self.listed(tiers.where(~is_phrase), fields, best))
        non_phrase_hits = non_phrase_hits.withColumn("proximity", lit(0))
        if not self.extent.has_phrases:
            return non_phrase_hits
        phrase_hits, postings = run_concurrently(
            tiers.sparkSession,
            lambda: materialize(
                prefilter(self.listed(tiers.where(is_phrase), fields)), "phrases"
            ),
            lambda: self.postings_for(tiers.where(is_phrase)),
        )
        hit_count, word_count = (
            gathered(phrase_hits).agg(count("*"), F.sum("words")).first()
        )
        if not hit_count:
            return non_phrase_hits
        if self.index.are_few(hit_count):
            postings = Keys.of(phrase_hits, "id").find(postings, "id")
        words = _explode_words_keep_empty(self.searches.select("search_id", "text"))
        hit_words = skew_join(phrase_hits, words, ["search_id"], "id").where(
            _is_matched_word()
        )
        matches = self._matches(hit_words, word_count, postings)
        passthrough_columns = [
            name for name in phrase_hits.columns if name not in TIER_FEATURES
        ]
        return non_phrase_hits.unionByName(
            compute_hit_features(matches, ["id", "search_id"], passthrough_columns)
        )

    def postings_for(self, tiers: DataFrame) -> DataFrame:
        """Return the postings needed to read the positions of the hits in ``tiers``.

        A tier records how many of a search's words matched, and its total typo count is an upper
        bound on the edit distance of any matched term.
        """
        max_aggs = F.max("words").alias("words"), F.max("typos").alias("typos")
        searches = (
            gathered(tiers)
            .groupBy("search_id")
            .agg(*max_aggs)
            .join(self.searches, "search_id")
        )
        words = _explode_words_keep_empty(searches).where(_is_matched_word())
        max_typos = gathered(words).groupBy("word").agg(F.max("typos").alias("typos"))
        eligible_terms = self.lists.join(max_typos, "word").where(
            col("distance") <= col("typos")
        )
        return self.index.postings_of(eligible_terms)

    def scored_hits(self, fields: Sequence[str] = ()) -> DataFrame:
        """Return every hit with its ``FEATURES``."""
        return self.scored(self.tiers(), fields).select(
            "search_id", "id", *FEATURES, *fields
        )

    def score_pairs(self, pairs: DataFrame) -> DataFrame:
        """Compute ``FEATURES`` for the distinct (search ``text``, ``id``) pairs that match.

        This starts from each document's own postings, so the cost scales with the number of pairs
        rather than the number of hits.
        """
        empty_text_pairs = pairs.where(col("text") == "").withColumns(
            dict.fromkeys(FEATURES, lit(0))
        )
        words = explode_words(pairs)
        matches = self._matches(words, words.count(), self.postings)
        return compute_hit_features(matches, ["id", "text"], pairs.columns).union(
            empty_text_pairs
        )

    @cached_property
    def _terms(self) -> TermFilter:
        return build_term_filter(self.lists, self.index.band_letters)

    @cached_property
    def _documents(self) -> DataFrame:
        """The documents, with the filters common to all searches pushed down to the scan."""
        extent = self.extent
        documents = self.index.documents.where(passes_salary_floor(lit(extent.floor)))
        if extent.first_city:
            in_range = col("city_key").between(extent.first_city, extent.last_city)
            documents = documents.where(in_range)
        blocks = self.candidate_blocks
        return documents if blocks is None else blocks.find(documents, "block")

    @cached_property
    def _filters(self) -> DataFrame:
        filters = gathered(self.searches).select("city_key", "floor").distinct()
        city_documents = self._documents.withColumn(
            "city_key", explode(city_keys("city_key"))
        )
        if will_be_broadcast(filters):
            city_documents = city_documents.join(filters, "city_key", "left_semi")
        return build_filter_bitmaps(city_documents, filters)

    def _tiers(self, searches: DataFrame) -> DataFrame:
        key = ["search_id", "segment"]
        has_words = col("has_words")
        searches = searches.withColumn("has_words", col("text") != "")
        word_terms = self.lists.withColumn("is_exact", col("term") == col("token"))
        word_bitmaps = skew_join(self.bitmaps, word_terms, ["term"], "segment")
        matches = skew_join(
            word_bitmaps, _explode_words_keep_empty(searches), ["word"], "segment"
        )
        filter_bitmaps = skew_join(
            self._filters, searches, ["city_key", "floor"], "segment"
        )
        filter_columns = {
            "token_no": lit(FILTER_TOKEN_NO),
            "distance": lit(0),
            "is_exact": lit(False),
        }
        rows = repartition_by_keys(
            matches.unionByName(filter_bitmaps.withColumns(filter_columns), True), *key
        )
        tiers = compute_segment_tiers(
            rows, key, [*key, "skipped", "depth", "has_words"]
        )
        # The empty word is only a placeholder, so zero out the features of searches without text.
        masked_features = {
            name: col(name) * has_words.cast("int") for name in ("words", "exactness")
        }
        return tiers.withColumns(masked_features).drop("has_words")

    def _matches(
        self, doc_words: DataFrame, row_count: int, postings: DataFrame
    ) -> DataFrame:
        """Join each (document ``id``, ``word``) row to the ``postings`` that match it.

        Every posting of a document is compared with all its words, so the join key is one hash.
        """
        settings = self.index.settings
        term = col("term")
        token = col("token")
        word_hash = xxhash64(lit(0), "word")
        doc_words = _with_lookup_columns(doc_words, settings).select(
            *doc_words.columns,
            "token",
            "budget",
            word_hash.alias("word_hash"),
            when(_has_dedicated_bitmaps() & col("half_typed"), xxhash64("word")).alias(
                "prefix_hash"
            ),
        )
        word_terms = self.lists.select(
            xxhash64(term).bitwiseXOR(word_hash).alias("pair"), "distance"
        )
        if row_count * _BYTES_PER_WORD <= partitioning.BROADCAST_BYTES:
            hashed_postings = postings.withColumn("term_hash", xxhash64(term))
            candidates = hashed_postings.join(broadcast(doc_words), "id")
        else:
            candidates = self._occurrences(doc_words)
            if will_be_broadcast(word_terms):
                # Broadcast so tokens are matched in the task that produces them, without a shuffle.
                word_terms = word_terms.hint("broadcast")
            else:
                candidates = materialize(candidates.where(_may_match()), "near-terms")
            candidates = candidates.withColumn("term_hash", xxhash64(term))
        # A prefix has a single posting list that covers every term starting with it.
        matches_prefix = isnotnull("prefix_hash") & term.startswith(token)
        list_hash = when(matches_prefix, col("prefix_hash")).otherwise(col("term_hash"))
        keyed_candidates = candidates.withColumn(
            "pair", list_hash.bitwiseXOR(col("word_hash"))
        )
        matches = skew_join(keyed_candidates, word_terms, ["pair"], "id").withColumn(
            "is_exact", term == token
        )
        return repartition_by_keys(matches, "id")

    def _occurrences(self, doc_words: DataFrame) -> DataFrame:
        """Join each row of ``doc_words`` to every term in its document, partitioned by ``id``."""
        doc_words = repartition_by_keys(doc_words, "id")
        # A semi join would be pushed into each layer of an updated index and shuffle its tokens.
        ids = doc_words.select("id").distinct()
        documents = repartition_by_keys(self.index.documents, "id").join(
            ids.hint("shuffle_hash"), "id"
        )
        occurrences = term_occurrences(documents, self.index.settings)
        return occurrences.join(doc_words.hint("shuffle_hash"), "id")


def _may_match() -> Column:
    """Check whether ``term`` can match ``token``, to drop most candidates before the shuffle.

    Each character of the token that is missing from the term costs at least one edit.
    """
    term = col("term")
    token = col("token")
    max_typos = col("budget")
    missing_chars = length(call_function("translate", token, term, lit("")))
    return (
        when(max_typos == 0, term.startswith(token))
        .when(length(term) >= length(token) - max_typos, missing_chars <= max_typos)
        .otherwise(False)
    )


def _is_matched_word() -> Column:
    """Check whether a word is among the leading ``words`` that a hit or tier matches."""
    return col("token_no") <= col("words")


def _has_dedicated_bitmaps() -> Column:
    """Check whether a word from ``_with_lookup_columns`` directly keys all bitmaps it matches."""
    return (col("budget") == 0) & (
        (length("token") <= PREFIX_LETTERS) | ~col("half_typed")
    )


def _with_lookup_columns(words: DataFrame, settings: SearchSettings) -> DataFrame:
    token = strip_prefix_marker("word")
    return words.select(
        "*",
        token.alias("token"),
        max_allowed_typos(token, settings).alias("budget"),
        col("word").endswith(PREFIX_MARKER).alias("half_typed"),
    )


def _explode_words_keep_empty(searches: DataFrame) -> DataFrame:
    """Like ``explode_words``, but empty text yields one row with an empty word."""
    words = searches.select(
        "*", posexplode(split("text", " ")).alias("token_no", "word")
    )
    return words.withColumn("token_no", col("token_no") + 1)
