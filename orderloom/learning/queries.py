"""End-to-end queries that train and apply the models on a data directory.

Queries that take a `location` save their model there (a scratch directory by default) and reload
it for scoring.
"""

import datetime as dt
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from orderloom.learning import delay_versions, delays, jobs, segments, sentiment, topics
from orderloom.runtime.concurrency import run_concurrently
from orderloom.runtime.scratch import create_scratch_folder
from orderloom.schemas.source import ORDER
from orderloom.sources.parquet import read_table

# Models are trained on data before this date and evaluated on the rest.
TRAINING_END = dt.date(2024, 7, 1)
MODEL_DAYS = (dt.date(2024, 1, 1), TRAINING_END)


def _resolve_model_location(spark: SparkSession, location: str | None) -> str:
    return location or f"{create_scratch_folder(spark, 'model')}/model"


def predict_late_delivery(
    spark: SparkSession,
    data_dir: str,
    training_end: dt.date = TRAINING_END,
    location: str | None = None,
) -> DataFrame:
    """Predict the probability of late delivery for each item due after the training period."""
    train_df, test_df = delays.split_train_test(
        jobs.item_facts(spark, data_dir), training_end
    )
    location = _resolve_model_location(spark, location)
    delays.train_lateness(train_df, location)
    return delays.predict_lateness(test_df, location)


def predict_delay_days(
    spark: SparkSession,
    data_dir: str,
    training_end: dt.date = TRAINING_END,
    location: str | None = None,
) -> DataFrame:
    """Predict the number of days early or late for each item due after the training period."""
    train_df, test_df = delays.split_train_test(
        jobs.item_facts(spark, data_dir), training_end
    )
    location = _resolve_model_location(spark, location)
    delays.train_delay(train_df, location)
    return delays.predict_delay(test_df, location)


def delay_model_lifecycle(
    spark: SparkSession,
    data_dir: str,
    model_days: Sequence[dt.date] = MODEL_DAYS,
    location: str | None = None,
) -> DataFrame:
    """Train a lateness model per date and score items with the version effective at order time."""
    location = _resolve_model_location(spark, location)
    add_version = partial(
        delay_versions.add_version, jobs.item_facts(spark, data_dir), location
    )
    run_concurrently(spark, [partial(add_version, day) for day in set(model_days)])
    return jobs.score(
        spark, "lateness", data_dir, location, create_scratch_folder(spark, "scores")
    ).read()


def comment_sentiment(
    spark: SparkSession,
    data_dir: str,
    training_end: dt.date = TRAINING_END,
    location: str | None = None,
) -> DataFrame:
    """Train on the training period's labelled orders and predict each order comment's sentiment."""
    location = _resolve_model_location(spark, location)
    jobs.train(spark, "sentiment", data_dir, location, training_end)
    return sentiment.predict_sentiment(
        jobs.read_labelled_comments(spark, data_dir, training_end), location
    )


def comment_topics(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Train a topic model and tag each order and item comment with its nearest topic."""
    comments = jobs.comments(spark, data_dir)
    location = _resolve_model_location(spark, location)
    topics.train_topics(comments, location)
    return topics.tag_topics(comments, location)


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and monetary value (RFM)."""
    return segments.segment_customers(
        segments.compute_rfm_features(read_table(spark, data_dir, ORDER))
    )
