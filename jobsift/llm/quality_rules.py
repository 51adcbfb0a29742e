"""Quality rules with cutoffs calibrated to bound the false rejection rate.

Two fixed base rules apply first. The rest are calibrated with "Learn then Test" (Angelopoulos et
al., 2021). One third of the labelled documents is used to build a sequence of increasingly strict
candidate cutoffs per stratum, indexed by ``rung``. The remainder is the holdout set, used to compute
an exact binomial upper bound on each candidate's false rejection rate. The strictest candidate whose
bound is within the limit is selected.

Candidates are nested, so fixed-sequence testing needs no multiple-testing correction within a
stratum; a Bonferroni correction is applied across strata. All labelled rows are used, and all
aggregation runs in Spark.
"""

import math
from argparse import ArgumentParser
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    isnotnull,
    lead,
    lit,
    map_filter,
    map_from_arrays,
    map_from_entries,
    map_keys,
    map_values,
    max_by,
    pmod,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from jobsift.llm.batches import (
    Texts,
    build_byte_mask,
    range_coverage_mask,
    limit_arrow_batches,
    map_texts,
    factorize,
    factorize_pairs,
    bounds_to_list_indices,
    duplicate_mask,
    repartition_if_few_files,
    make_struct_array,
    sum_per_list,
)
from jobsift.operators.partitioning import skew_join
from jobsift.sources.scratch import materialize

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string"

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_EXTRA_COUNT_COLUMNS = ("n_lines", "n_capitals", "n_digits")

# Signals are rounded up to multiples of 1 / _NUM_CUTOFF_STEPS.
_NUM_CUTOFF_STEPS = 500
# Bad documents a cutoff must reject per falsely rejected good one, from loosest to strictest.
_FALSE_REJECTION_COSTS = (1e9, 100.0, 20.0, 4.0)

_SYMBOL_MASK = build_byte_mask(b"#*$%&|<>")
_LINE_FEED_MASK = build_byte_mask(b"\n")


@dataclass(frozen=True)
class RiskLimit:
    """Maximum ``false_rejection`` rate, guaranteed for all strata at the given ``confidence``.

    Applies to documents that pass the base rules and follow the distribution of the labelled data.
    """

    false_rejection: float = 0.05
    confidence: float = 0.95


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's rule counts and verdict, using cutoffs calibrated per language."""
    limit_arrow_batches(spark)
    docs = spark.read.schema(DOCUMENTS_SCHEMA).parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    signals_df = compute_quality_signals(
        repartition_if_few_files(docs), stratum=col("lang")
    )
    cutoffs_df = calibrate_cutoffs(
        signals_df, labels.select("doc_id", col("quality").alias("label"))
    )
    return apply_cutoffs(signals_df, cutoffs_df)


def compute_quality_signals(docs: DataFrame, stratum: Column) -> DataFrame:
    """Materialize ``COUNT_COLUMNS``, ``base_failed``, ``stratum`` and ``signals`` in one pass.

    Words are split on ASCII whitespace. ``word_chars`` counts their code points, ``n_symbols``
    the characters ``#*$%&|<>``, ``n_dup_lines`` the non-blank lines that duplicate an earlier line,
    and ``n_repeat_words`` the words covered by any trigram that occurs more than once in the text.

    Null and empty texts have zero counts and fail the base rules; long texts are not truncated. A
    null stratum is treated like any other value. All rows are preserved, regardless of ID.
    """
    fields = ", ".join(
        f"{name}: long" for name in (*COUNT_COLUMNS, *_EXTRA_COUNT_COLUMNS)
    )
    counts_df = docs.select(
        "doc_id",
        struct(stratum.alias("value")).alias("stratum"),
        xxhash64("text").alias("text_hash"),
        map_texts(_compute_text_counts, f"struct<{fields}>", col("text")).alias(
            "counts"
        ),
    ).select("doc_id", "stratum", "text_hash", "counts.*")
    too_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    base_failed = (col("n_words") < MIN_WORDS) | too_repetitive
    # Signals for the calibrated rules. Each is between 0 and 1; values above the cutoff fail.
    ratios = {
        "symbols": col("n_symbols") / col("word_chars"),
        "capitals": col("n_capitals") / col("word_chars"),
        "digits": col("n_digits") / col("word_chars"),
        "duplicate_lines": col("n_dup_lines") / col("n_lines"),
        "repeated_words": col("n_repeat_words") / col("n_words"),
        "short_words": col("n_words") / col("word_chars"),
        "long_words": 1 - col("n_words") / col("word_chars"),
    }
    signals = map_from_arrays(
        lit(list(ratios)),
        array(
            *(
                ceil(ratio * _NUM_CUTOFF_STEPS) / _NUM_CUTOFF_STEPS
                for ratio in ratios.values()
            )
        ),
    )
    is_eligible = ~base_failed & (col("word_chars") > 0)
    signals_df = counts_df.withColumns(
        {"base_failed": base_failed, "signals": when(is_eligible, signals)}
    )
    return materialize(signals_df.drop(*_EXTRA_COUNT_COLUMNS), "quality-signals")


def calibrate_cutoffs(
    signals_df: DataFrame, labels: DataFrame, limit: RiskLimit = RiskLimit()
) -> DataFrame:
    """Return the ``cutoffs`` by signal for each ``stratum``, along with their holdout metrics.

    ``labels`` has ``doc_id`` and ``label`` (1 for good, 0 for bad); other values are ignored.
    Duplicate texts are counted once. Strata with too few good documents to validate any candidate
    are omitted.
    """
    label = col("label")
    held_out = pmod("text_hash", lit(3)) > 0
    valid_labels = labels.where(label.isin(0, 1)).select(
        "doc_id", (label == 1).alias("good")
    )
    labelled_df = materialize(
        signals_df.where(col("signals").isNotNull())
        .join(valid_labels, "doc_id")
        .dropDuplicates(["stratum", "text_hash", "good"])
        .select("stratum", "good", "signals", held_out.alias("held_out")),
        "labelled-signals",
    )
    candidates_df = materialize(
        _build_candidate_cutoffs(labelled_df.where(~col("held_out"))), "cutoff-ladders"
    )
    alpha = (1 - limit.confidence) / max(
        candidates_df.where(col("rung") == 0).count(), 1
    )

    @arrow_udf("double")
    def risk_bound(rejected: pa.Array, total: pa.Array) -> pa.Array:
        trials = zip(rejected.to_pylist(), total.to_pylist())
        return pa.array(
            [binomial_upper_bound(k, n, alpha) for k, n in trials], pa.float64()
        )

    holdout_df = labelled_df.where(col("held_out") & col("good"))
    holdout_df = holdout_df.withColumn("lot", map_values("signals"))
    output_columns = ("cutoffs", "holdout_good", "falsely_rejected", "risk_bound")
    return (
        skew_join(holdout_df, candidates_df, ["stratum"], "lot")
        .groupBy("stratum", "rung")
        .agg(
            count("*").alias("holdout_good"),
            count_if(size(_failed_rules()) > 0).alias("falsely_rejected"),
        )
        .withColumn("risk_bound", risk_bound("falsely_rejected", "holdout_good"))
        .where(col("risk_bound") <= limit.false_rejection)
        .join(candidates_df, ["stratum", "rung"])
        .groupBy("stratum")
        .agg(max_by(struct(*output_columns), "rung").alias("strictest"))
        .select("stratum", "strictest.*")
    )


def apply_cutoffs(signals_df: DataFrame, cutoffs_df: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``COUNT_COLUMNS``, ``base_failed``, ``kept`` and ``failed_rules`` per row.

    A signal equal to its cutoff passes. In a stratum without cutoffs, only the base rules apply
    and ``calibrated`` is false. Empty input returns no rows.
    """
    cutoffs_df = materialize(cutoffs_df.select("stratum", "cutoffs"), "cutoffs")
    joined_df = skew_join(signals_df, cutoffs_df, ["stratum"], "doc_id", "left")
    joined_df = joined_df.withColumn("failed_rules", coalesce(_failed_rules(), array()))
    passes_rules = ~col("base_failed") & (size("failed_rules") == 0)
    verdict_columns = (
        passes_rules.alias("kept"),
        "failed_rules",
        isnotnull("cutoffs").alias("calibrated"),
    )
    return joined_df.select("doc_id", *COUNT_COLUMNS, "base_failed", *verdict_columns)


def binomial_upper_bound(failures: int, trials: int, alpha: float) -> float:
    """Return the Clopper-Pearson upper bound: the rate at which P(X <= failures) is ``alpha``."""
    if failures >= trials:
        return 1.0
    # Truncate the sum: at rates above the observed one, lower terms vanish in double precision.
    counts = np.arange(max(0, failures - 10 * math.isqrt(failures) - 50), failures + 1)
    log_factorial = np.vectorize(lambda n: math.lgamma(n + 1))
    log_binom = (
        log_factorial(trials) - log_factorial(counts) - log_factorial(trials - counts)
    )
    low, high = failures / trials, 1.0
    while high - low > 1e-12:
        rate = (low + high) / 2
        log_pmf = (
            log_binom + counts * math.log(rate) + (trials - counts) * math.log1p(-rate)
        )
        low, high = (rate, high) if np.exp(log_pmf).sum() > alpha else (low, rate)
    return high


def _build_candidate_cutoffs(labelled_df: DataFrame) -> DataFrame:
    """Build candidate ``cutoffs`` per ``stratum`` and ``rung``; each adds or tightens one cutoff.

    For each false rejection cost and rule, select the highest-gain cutoff among the midpoints of
    adjacent observed values. Cutoffs with positive gain are added in descending order of cost,
    then gain.
    """
    histogram_df = (
        labelled_df.select("stratum", "good", explode("signals").alias("rule", "value"))
        .groupBy("stratum", "rule", "value")
        .agg(count_if("good").alias("good"), count_if(~col("good")).alias("bad"))
    )
    value_desc_window = Window.partitionBy("stratum", "rule").orderBy(desc("value"))
    midpoints_df = histogram_df.select(
        "stratum",
        "rule",
        ((col("value") + lead("value").over(value_desc_window)) / 2).alias("cutoff"),
        F.sum("good").over(value_desc_window).alias("lost"),
        F.sum("bad").over(value_desc_window).alias("caught"),
    )
    costs_df = midpoints_df.dropna().withColumn(
        "price", explode(lit(list(_FALSE_REJECTION_COSTS)))
    )
    gain = (col("caught") - col("price") * col("lost")).alias("gain")
    best_cutoffs_df = (
        costs_df.groupBy("stratum", "rule", "price")
        .agg(F.max(struct(gain, "cutoff")).alias("best"))
        .where(col("best.gain") > 0)
        .groupBy("stratum", "rule", "best.cutoff")
        .agg(F.max(struct("price", "best.gain")).alias("merit"))
    )
    stratum_window = Window.partitionBy("stratum")
    ranked_df = best_cutoffs_df.select(
        "*",
        (row_number().over(stratum_window.orderBy(desc("merit"), "rule")) - 1).alias(
            "first_rung"
        ),
        (count("*").over(stratum_window) - 1).alias("last_rung"),
    )
    cutoffs = map_from_entries(sort_array(collect_list(struct("rule", "cutoff"))))
    return (
        ranked_df.withColumn("rung", explode(sequence("first_rung", "last_rung")))
        .groupBy("stratum", "rung", "rule")
        .agg(F.min("cutoff").alias("cutoff"))
        .groupBy("stratum", "rung")
        .agg(cutoffs.alias("cutoffs"))
    )


def _failed_rules() -> Column:
    exceeded = map_filter("cutoffs", lambda rule, cutoff: col("signals")[rule] > cutoff)
    return map_keys(exceeded)


def _compute_text_counts(texts: Texts) -> pa.Array:
    words = texts.split()
    lines = texts.split(_LINE_FEED_MASK)
    word_bytes = words.values.data
    byte_bounds = words.values.bounds[words.bounds]

    has_word = words.starts.searchsorted(lines.ends) > words.starts.searchsorted(
        lines.starts
    )
    text_line_ids = factorize_pairs(
        bounds_to_list_indices(lines.bounds), factorize(lines.values.to_arrow())
    )

    text_idx = bounds_to_list_indices(words.bounds)
    text_word_ids = factorize_pairs(text_idx, factorize(words.values.to_arrow()))
    starts = np.flatnonzero(text_idx[:-2] == text_idx[2:])
    ngram_ids = text_word_ids[starts]
    for offset in (1, 2):
        # An n-gram can only repeat if its prefix does.
        ngram_ids = factorize_pairs(ngram_ids, text_word_ids[starts + offset])
        is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
        starts = starts[is_repeated]
        ngram_ids = ngram_ids[is_repeated]

    return make_struct_array(
        n_words=np.diff(words.bounds),
        word_chars=sum_per_list(word_bytes & 0xC0 != 0x80, byte_bounds),
        n_symbols=sum_per_list(_SYMBOL_MASK[word_bytes], byte_bounds),
        n_dup_lines=sum_per_list(
            duplicate_mask(text_line_ids) & has_word, lines.bounds
        ),
        n_repeat_words=sum_per_list(
            range_coverage_mask(starts, starts + 3, len(words)), words.bounds
        ),
        n_lines=sum_per_list(has_word, lines.bounds),
        n_capitals=sum_per_list(
            (word_bytes >= ord("A")) & (word_bytes <= ord("Z")), byte_bounds
        ),
        n_digits=sum_per_list(
            (word_bytes >= ord("0")) & (word_bytes <= ord("9")), byte_bounds
        ),
    )


def main() -> None:
    """Write every document's rule counts and verdict to a new folder."""
    parser = ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="the folder to write")
    args = parser.parse_args()
    builder = SparkSession.builder.appName("quality-rules").config(
        "spark.ui.enabled", "false"
    )
    spark = builder.getOrCreate()
    rule_verdicts(spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
