"""From raw documents to token ids: filter by quality, dedup twice, decontaminate and encode.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains ``labels.parquet`` and
``benchmark.parquet``. All stages but the last return the retained rows with the input schema.
See each operator's docstring for how it handles nulls, empty texts and duplicate rows.
For empty input, every stage and the full pipeline return an empty DataFrame with the usual schema.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length

from jobsift.llm.batches import limit_arrow_batches, repartition_if_few_files
from jobsift.llm.bpe import encode_with_digests
from jobsift.llm.decontamination import drop_contaminated
from jobsift.llm.line_dedup import remove_duplicate_spans
from jobsift.llm.quality_classifier import (
    MIN_SCORE,
    drop_low_quality,
    fit_quality_model,
    is_held_out,
)
from jobsift.llm.simhash import (
    MAX_HAMMING_DISTANCE,
    SHINGLE_WORDS,
    drop_near_duplicates,
)
from jobsift.session import build_session
from jobsift.sources.scratch import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the quality classifier on the labelled documents and drop low-scoring documents."""
    limit_arrow_batches(spark)
    labels = (
        spark.read.parquet(f"{sf_dir}/labels.parquet")
        .where(~is_held_out(col("doc_id")))
        .select("doc_id", col("quality").alias("label"))
    )
    return drop_low_quality(docs, fit_quality_model(docs, labels), MIN_SCORE)


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id per cluster."""
    limit_arrow_batches(spark)
    return drop_near_duplicates(docs, SHINGLE_WORDS, MAX_HAMMING_DISTANCE)


def dedup_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate lines and passages, drop emptied documents and update any ``n_chars``."""
    limit_arrow_batches(spark)
    deduped_docs = remove_duplicate_spans(docs)
    if "n_chars" not in docs.columns:
        return deduped_docs
    return deduped_docs.withColumn("n_chars", coalesce(length("text"), "n_chars"))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the content overlaps with the benchmark."""
    limit_arrow_batches(spark)
    return drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's BPE token ids, with digests of the ids and of the decoded text."""
    limit_arrow_batches(spark)
    return encode_with_digests(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("simhash_near_dedup", dedup_documents),
    ("substring_dedup", dedup_passages),
    ("benchmark_decontamination", decontaminate),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus, materializing each stage's output as Parquet for the next."""
    docs = repartition_if_few_files(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "corpus", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument(
        "output", help="a new folder for the encoded documents, as Parquet"
    )
    arguments = parser.parse_args()
    run(build_session(), arguments.corpus).write.parquet(arguments.output)
