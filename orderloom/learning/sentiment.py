"""Sentiment classification of customer comments, trained on labelled orders."""

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    get,
    lit,
    lower,
    regexp_replace,
)

from orderloom.functions.forms import DATE
from orderloom.learning.comments import has_text, words
from orderloom.operators.grouping import aggregate_by_key
from orderloom.operators.rows import agg_exprs, union_all
from orderloom.runtime.scratch import materialize

SENTIMENTS = ("negative", "neutral", "positive")

# Negation words, and filler words that may appear between a negation and the word it negates.
NEGATIONS = ("not", "never", "no", "hardly")
FILLERS = (
    "a",
    "an",
    "the",
    "at",
    "all",
    "so",
    "very",
    "really",
    "rather",
    "quite",
    "that",
    "too",
)

_NEGATION_PATTERN = (
    rf"\b(?:{'|'.join(NEGATIONS)})\s+(?:(?:{'|'.join(FILLERS)})\s+){{0,3}}"
)
_TERM_HASH_BUCKETS = 1 << 15


def build_labelled_comments(
    orders: DataFrame, labels: DataFrame, holdout_start: dt.date
) -> DataFrame:
    """Return distinct order and comment pairs with their `label`, if any, and a `held_out` flag.

    An order is held out if any of its rows is dated `holdout_start` or later.
    """
    comments = orders.filter(has_text()).select("orderkey", "comment").distinct()
    holdout_df = orders.filter(DATE.read("orderdate") >= holdout_start).select(
        "orderkey", "orderdate"
    )
    aggs = agg_exprs(label="min(sentiment)", held_out="count(orderdate) > 0")
    order_labels = aggregate_by_key(union_all([labels, holdout_df]), "orderkey", *aggs)
    return comments.join(order_labels, "orderkey", "left").fillna({"held_out": False})


def train_sentiment(df: DataFrame, location: str) -> None:
    """Train a classifier on the `comment` and `label` columns and save it to a new location."""
    class_index = array_position(lit(list(SENTIMENTS)), col("label")) - 1
    labelled_df = df.filter(col("label").isin(*SENTIMENTS)).withColumn(
        "class", class_index
    )
    # Add one empty example per class so training succeeds even on an empty or single-class dataset.
    synthetic_df = df.sparkSession.range(0, len(SENTIMENTS), 1, 1).select(array(), "id")
    train_df = materialize(
        _with_terms(labelled_df).select("terms", "class").union(synthetic_df),
        "examples",
    )
    stages = [
        HashingTF(
            inputCol="terms",
            outputCol="features",
            numFeatures=_TERM_HASH_BUCKETS,
            binary=True,
        ),
        LogisticRegression(
            labelCol="class",
            family="multinomial",
            regParam=1e-3,
            standardization=False,
            maxIter=30,
        ),
    ]
    Pipeline(stages=stages).fit(train_df).save(location)


def predict_sentiment(df: DataFrame, location: str) -> DataFrame:
    """Add the `predicted` sentiment of each row's `comment` using a saved model."""
    scored_df = PipelineModel.load(location).transform(_with_terms(df))
    predicted = get(lit(list(SENTIMENTS)), col("prediction").cast("int"))
    return scored_df.select(*df.columns, predicted.alias("predicted"))


def _with_terms(df: DataFrame) -> DataFrame:
    """Tokenize into `terms`, prefixing negated words to distinguish "not a mess" from "mess"."""
    return df.withColumn(
        "terms", words(regexp_replace(lower("comment"), _NEGATION_PATTERN, "not'"))
    )
