"""Streaming daily counts of received and late items."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from orderloom.functions.dates import raw_item_delay
from orderloom.functions.forms import DATE
from orderloom.operators.rows import agg_exprs
from orderloom.schemas.source import ITEM
from orderloom.sinks.keyed_table import KeyedTable
from orderloom.streaming.redelivery import deduplicate_stream
from orderloom.streaming.running import (
    StreamConfig,
    read_landing_stream,
    start_merge_stream,
)

_DAILY_COUNTS_SCHEMA = """
    receiptdate date, shipmode string, item_rows long, late_items long, worst_delay long
"""


def count_late_deliveries(
    spark: SparkSession,
    landing_dir: str,
    location: str,
    config: StreamConfig = StreamConfig(),
) -> StreamingQuery:
    """Start a stream that counts incoming items by receipt date and shipping mode.

    Redelivered items are deduplicated, and items with a null delay are excluded.
    """
    items_df = deduplicate_stream(
        read_landing_stream(spark, landing_dir, ITEM.schema, config),
        DATE.read("l_receiptdate").alias("receiptdate"),
        col("l_shipmode").alias("shipmode"),
        raw_item_delay().alias("delay"),
    )
    table = _daily_counts_table(spark, location)

    def merge_batch(batch_df: DataFrame, commit_metadata: Mapping[str, int]) -> None:
        counts = batch_df.filter("delay IS NOT NULL").selectExpr(
            "receiptdate",
            "shipmode",
            "1L AS item_rows",
            "IF(delay < 0, 1L, 0L) AS late_items",
            "delay AS worst_delay",
        )
        table.merge(counts, commit_metadata)

    return start_merge_stream(items_df, table, merge_batch, config)


def current_delivery_counts(spark: SparkSession, location: str) -> DataFrame:
    """Return the item count, late item count and worst delay per receipt date and shipping mode."""
    return _daily_counts_table(spark, location).current()


def _daily_counts_table(spark: SparkSession, location: str) -> KeyedTable:
    return KeyedTable(
        spark, location, StructType.fromDDL(_DAILY_COUNTS_SCHEMA), _merge_counts
    )


def _merge_counts(counts: DataFrame) -> DataFrame:
    grouped = counts.groupBy("receiptdate", "shipmode")
    return grouped.agg(
        *agg_exprs(
            item_rows="sum(item_rows)",
            late_items="sum(late_items)",
            worst_delay="min(worst_delay)",
        )
    )
