"""Incrementally maintain nested orders from separate order and item streams.

The table has a row for every order key seen on either stream. Items that arrive before their order
are buffered in a row with `has_order` set to false, so they are committed with the rest of the
batch and need no join state. They are hidden from readers until the order arrives. Each batch
writes only partial rows with its new data, and the table merges them by order key.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from orderloom.functions.dates import raw_item_delay
from orderloom.functions.forms import DATE, INT, NUMBER
from orderloom.operators.grouping import other_columns
from orderloom.operators.rows import agg_exprs, struct_of, union_all
from orderloom.schemas.source import ITEM, ORDER
from orderloom.sinks.keyed_table import KeyedTable
from orderloom.streaming.redelivery import deduplicate_stream
from orderloom.streaming.running import (
    StreamConfig,
    read_landing_stream,
    start_merge_stream,
)

_STORED_ORDER_SCHEMA = """
    orderkey long, has_order boolean, orderdate date,
    items array<struct<
        linenumber long, partkey long, suppkey long, quantity double, extendedprice double,
        delay long>>
"""


def nest_arriving_orders(
    spark: SparkSession,
    order_landing_dir: str,
    item_landing_dir: str,
    location: str,
    config: StreamConfig = StreamConfig(),
) -> StreamingQuery:
    """Upsert the orders changed by each micro-batch, deduplicating redelivered items."""
    orders_df = read_landing_stream(
        spark, order_landing_dir, ORDER.schema, config
    ).select(
        "orderkey",
        lit(True).alias("has_order"),
        DATE.read("orderdate").alias("orderdate"),
    )
    items_df = deduplicate_stream(
        read_landing_stream(spark, item_landing_dir, ITEM.schema, config),
        "orderkey",
        INT.read("l_linenumber").alias("linenumber"),
        "partkey",
        "suppkey",
        NUMBER.read("l_quantity").alias("quantity"),
        NUMBER.read("l_extendedprice").alias("extendedprice"),
        raw_item_delay().alias("delay"),
    )
    nested_items_df = items_df.select(
        "orderkey",
        lit(False).alias("has_order"),
        array(struct_of(other_columns(items_df, "orderkey"))).alias("items"),
    )
    table = _stored_orders_table(spark, location)
    return start_merge_stream(
        union_all([orders_df, nested_items_df]), table, table.merge, config
    )


def current_nested_orders(spark: SparkSession, location: str) -> DataFrame:
    """Return the orders received so far, each with its earliest order date and its items."""
    return (
        _stored_orders_table(spark, location)
        .current()
        .filter("has_order")
        .drop("has_order")
    )


def _stored_orders_table(spark: SparkSession, location: str) -> KeyedTable:
    return KeyedTable(
        spark, location, StructType.fromDDL(_STORED_ORDER_SCHEMA), _merge_partial_orders
    )


def _merge_partial_orders(pieces: DataFrame) -> DataFrame:
    return pieces.groupBy("orderkey").agg(
        *agg_exprs(
            has_order="bool_or(has_order)",
            orderdate="min(orderdate)",
            items="sort_array(flatten(collect_list(items)))",
        )
    )
