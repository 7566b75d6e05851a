"""Queries that apply the column expressions to the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from orderloom.functions import dates, keys
from orderloom.functions.forms import DATE
from orderloom.schemas.source import ITEM, OFFER, ORDER
from orderloom.sources.parquet import read_table


def parse_quoted_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's raw date string and its parsed date, which is null if invalid."""
    orders = read_table(spark, data_dir, ORDER)
    return orders.select(
        "orderkey", "orderdate", DATE.read("orderdate").alias("order_day")
    )


def delivery_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's days from receipt to commit date: negative if late, null if unknown."""
    delay = dates.raw_item_delay().alias("delay")
    return read_table(spark, data_dir, ITEM).select(*ITEM.key, delay)


def composite_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's composite offer key, built from its product and supplier keys."""
    offer_key = keys.combined_key(*OFFER.key).alias("ckey")
    return read_table(spark, data_dir, ITEM).select(*ITEM.key, offer_key)
