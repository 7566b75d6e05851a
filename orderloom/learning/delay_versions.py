"""A persistent registry of late-delivery models, each effective from its date until the next one's.

<location>/models/<day>-<id>/    model artifacts
<location>/versions/<day>.json   written last: references the model and commits the version
"""

import datetime as dt
import json
import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, date_sub, lit, when

from orderloom.functions.dates import date_literal
from orderloom.learning.delays import (
    ITEM_KEY_COLUMNS,
    MAX_DELAY_DAYS,
    predict_lateness,
    train_lateness,
)
from orderloom.operators.rows import union_all
from orderloom.runtime import files
from orderloom.runtime.scratch import materialize
from orderloom.sinks.table import Table


class ModelVersion(NamedTuple):
    day: dt.date
    training_rows: int
    folder: str


def list_model_versions(spark: SparkSession, location: str) -> list[ModelVersion]:
    """List the versions in a registry, oldest first."""
    versions_dir = f"{location}/versions"
    return [
        ModelVersion(
            dt.date.fromisoformat(name.removesuffix(".json")),
            **json.loads(files.read_text(spark, f"{versions_dir}/{name}")),
        )
        for name in files.list_names(spark, versions_dir)
        if name.endswith(".json")
    ]


def add_version(
    facts: DataFrame, location: str, day: dt.date, max_delay: int = MAX_DELAY_DAYS
) -> ModelVersion:
    """Train and register a model on items from `build_order_time_features` received before `day`.

    Versions are immutable: if one already exists for `day`, it is returned unchanged.
    """
    spark = facts.sparkSession
    for version in list_model_versions(spark, location):
        if version.day == day:
            return version
    receipt_date = date_sub("commitdate", col("delay").cast("int"))
    train_df = materialize(facts.filter(receipt_date < date_literal(day)), "history")
    metadata = {
        "training_rows": train_df.count(),
        "folder": f"models/{day}-{uuid.uuid4().hex}",
    }
    train_lateness(train_df, f"{location}/{metadata['folder']}", max_delay)
    files.create_text_file_atomically(
        spark, f"{location}/versions/{day}.json", json.dumps(metadata)
    )
    return ModelVersion(day, **metadata)


def publish_scores(facts: DataFrame, location: str, output: str) -> Table:
    """Create or replace a table of items scored by the version effective on their order date.

    Items ordered before the first version are excluded. Raises if the registry has no versions.
    """
    versions = list_model_versions(facts.sparkSession, location)
    if not versions:
        raise FileNotFoundError(f"No model has been trained into {location}")
    order_date = col("orderdate")
    model_days = [
        when(order_date >= date_literal(v.day), date_literal(v.day)) for v in versions
    ]
    versioned_df = facts.withColumn("model_day", coalesce(*reversed(model_days)))
    eligible_df = materialize(
        versioned_df.filter("model_day IS NOT NULL"), "items-to-score", "model_day"
    )

    def score_with_version(version: ModelVersion) -> DataFrame:
        items = eligible_df.filter(col("model_day") == date_literal(version.day))
        return predict_lateness(items, f"{location}/{version.folder}").select(
            *ITEM_KEY_COLUMNS,
            date_literal(version.day).alias("model_day"),
            lit(version.training_rows).cast("long").alias("training_rows"),
            "late",
            "late_probability",
        )

    table = Table(facts.sparkSession, output)
    table.replace(union_all(map(score_with_version, versions)))
    return table
