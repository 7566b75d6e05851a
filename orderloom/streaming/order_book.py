"""Incrementally maintain each customer's open order totals from a stream of order versions.

    <location>        the latest version of each order, and the stream's checkpoint
    <location>/book   the latest entry for each customer

A new version can close an order or reassign it to another customer, and a minimum due date can't be
retracted from an aggregate. Each batch therefore recomputes and appends the entries of only the
affected customers. That step is idempotent, and the batch's versions are committed after it.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from orderloom.operators.grouping import last_per_key
from orderloom.operators.rows import agg_exprs, union_all
from orderloom.plans.order_changes import VERSION_ORDER, latest_versions, merge_versions
from orderloom.schemas.source import ORDER_VERSION
from orderloom.sinks.keyed_table import KeyedTable
from orderloom.streaming.running import (
    LAST_BATCH,
    StreamConfig,
    read_landing_stream,
    start_merge_stream,
)

OPEN_STATUSES = ("draft", "confirmed", "shipped")

_BOOK_ENTRY_SCHEMA = """
    customer_id long, open_orders long, open_total decimal(24,2), next_due timestamp_ntz, batch long
"""


def maintain_order_book(
    spark: SparkSession,
    landing_dir: str,
    location: str,
    config: StreamConfig = StreamConfig(),
) -> StreamingQuery:
    """Update the order book at `location` with each micro-batch of incoming order versions."""
    versions_table = latest_versions(spark, location)
    book_table = _order_book_table(spark, location)

    def merge_batch(batch_df: DataFrame, commit_metadata: Mapping[str, int]) -> None:
        entries_df = _recompute_affected_entries(versions_table.changes(), batch_df)
        book_table.merge(
            entries_df.withColumn("batch", lit(commit_metadata[LAST_BATCH]))
        )
        merge_versions(versions_table, batch_df, commit_metadata)

    stream_df = read_landing_stream(spark, landing_dir, ORDER_VERSION, config)
    return start_merge_stream(stream_df, versions_table, merge_batch, config)


def current_order_book(spark: SparkSession, location: str) -> DataFrame:
    """Return the open order count, total and next due date for each customer with open orders."""
    return (
        _order_book_table(spark, location)
        .current()
        .filter("open_orders > 0")
        .drop("batch")
    )


def _order_book_table(spark: SparkSession, location: str) -> KeyedTable:
    get_latest_entries = partial(last_per_key, key="customer_id", order_by=["batch"])
    return KeyedTable(
        spark,
        f"{location}/book",
        StructType.fromDDL(_BOOK_ENTRY_SCHEMA),
        get_latest_entries,
    )


def _recompute_affected_entries(stored_df: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Recompute the entry of each customer for whom an order in the batch is or was open."""
    columns = ("po", *VERSION_ORDER, "customer_id", "status", "total", "due_date")
    versions_df = stored_df.select(*columns).union(batch_df.select(*columns))
    is_open = col("status").isin(*OPEN_STATUSES)
    # Wrap the customer ID in a struct to make the join key null-safe.
    ever_open_df = versions_df.filter(is_open).select(
        "po", struct("customer_id").alias("customer")
    )
    affected_customers_df = (
        ever_open_df.join(batch_df.select("po"), "po", "left_semi")
        .select("customer")
        .distinct()
    )
    candidate_orders_df = ever_open_df.join(
        affected_customers_df, "customer", "left_semi"
    ).select("po")

    latest_df = last_per_key(
        versions_df.join(candidate_orders_df, "po", "left_semi"), "po", VERSION_ORDER
    )
    affected_flags_df = affected_customers_df.selectExpr(
        "customer.customer_id", "true AS touched"
    )
    aggregations = agg_exprs(
        open_orders="count(po)",
        open_total="sum(total)",
        next_due="min(due_date)",
        touched="bool_or(touched)",
    )
    entries_df = (
        union_all([latest_df.filter(is_open), affected_flags_df])
        .groupBy("customer_id")
        .agg(*aggregations)
    )
    return entries_df.filter("touched").drop("touched")
