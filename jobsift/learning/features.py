"""Shared model utilities: the train/test split and bag-of-features encoding of jobs."""

from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat,
    explode,
    lit,
    transform,
    when,
)

from jobsift.functions.text import tokenize_for_search

# Hold out one in every N labelled jobs, so that models can be evaluated on unseen data.
HOLDOUT_MODULUS = 5


def split_name(is_labelled: Column) -> Column:
    """Assign each job to ``train``, ``test`` or ``unlabeled``. All three splits get predictions."""
    return (
        when(~is_labelled, "unlabeled")
        .when(col("id") % HOLDOUT_MODULUS == 0, "test")
        .otherwise("train")
    )


def extract_token_features(field: str) -> Column:
    """Return a text column's distinct tokens, prefixed with its name, as in ``title:nurse``."""
    distinct_tokens = array_distinct(tokenize_for_search(field))
    return transform(distinct_tokens, lambda token: concat(lit(f"{field}:"), token))


def count_features(df: DataFrame) -> DataFrame:
    """Count the rows that contain each feature in ``cues``, returning ``cue`` and ``count``."""
    return df.select(explode("cues").alias("cue")).groupBy("cue").count()


def with_hashed_features(df: DataFrame, num_features: int) -> DataFrame:
    """Add ``features``, a sparse binary vector built by hashing each row's ``cues``.

    Feature hashing keeps every feature, regardless of vocabulary size, at a fixed model size.
    """
    hashing_tf = HashingTF(
        numFeatures=num_features, binary=True, inputCol="cues", outputCol="features"
    )
    return hashing_tf.transform(df)
