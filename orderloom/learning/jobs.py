"""Separate jobs for training on a data directory and for scoring one with a saved model."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from orderloom.learning import delay_versions, delays, sentiment, topics
from orderloom.learning.comments import all_comments
from orderloom.schemas.source import ITEM, ORDER
from orderloom.sinks.table import Table
from orderloom.sources.parquet import read_table

MODELS = ("lateness", "delay", "sentiment", "topics")


def train(
    spark: SparkSession, model: str, data_dir: str, location: str, cutoff: dt.date
) -> None:
    """Train one of the `MODELS` on data from before `cutoff` and save it.

    `lateness` adds a version to the registry at `location`. The others need a new location.
    `topics` is unsupervised and trains on all comments.
    """
    if model == "lateness":
        delay_versions.add_version(item_facts(spark, data_dir), location, cutoff)
    elif model == "delay":
        train_df, _ = delays.split_train_test(item_facts(spark, data_dir), cutoff)
        delays.train_delay(train_df, location)
    elif model == "sentiment":
        sentiment.train_sentiment(
            read_labelled_comments(spark, data_dir, cutoff).filter("NOT held_out"),
            location,
        )
    else:
        topics.train_topics(comments(spark, data_dir), location)


def score(
    spark: SparkSession, model: str, data_dir: str, location: str, output: str
) -> Table:
    """Create or replace a table of scored items or comments, without retraining the model."""
    if model == "lateness":
        return delay_versions.publish_scores(
            item_facts(spark, data_dir), location, output
        )
    if model == "delay":
        scored_df = delays.predict_delay(item_facts(spark, data_dir), location)
    elif model == "sentiment":
        scored_df = sentiment.predict_sentiment(comments(spark, data_dir), location)
    else:
        scored_df = topics.tag_topics(comments(spark, data_dir), location)
    table = Table(spark, output)
    table.replace(scored_df)
    return table


def item_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    items = read_table(spark, data_dir, ITEM)
    orders = read_table(spark, data_dir, ORDER)
    return delays.build_order_time_features(items, orders)


def read_labelled_comments(
    spark: SparkSession, data_dir: str, holdout_start: dt.date
) -> DataFrame:
    labels = read_table(spark, data_dir, "comment_labels")
    return sentiment.build_labelled_comments(
        read_table(spark, data_dir, ORDER), labels, holdout_start
    )


def comments(spark: SparkSession, data_dir: str) -> DataFrame:
    return all_comments(
        read_table(spark, data_dir, ORDER), read_table(spark, data_dir, ITEM)
    )
