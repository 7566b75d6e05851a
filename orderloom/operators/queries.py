"""Queries that apply the operators to the tables in a data directory."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from orderloom.operators import conform, grouping, joins, nesting
from orderloom.schemas.source import (
    CUSTOMER,
    ITEM,
    OFFER,
    ORDER,
    ORDER_VERSION,
    PRODUCT,
    SUPPLIER,
)
from orderloom.schemas.warehouse import NESTED_ORDER
from orderloom.sources.parquet import read_table

SECOND_HALF_OF_2024 = dt.date(2024, 7, 1)
_ITEM_KEY_COLUMNS = ("orderkey", "partkey", "suppkey", "l_linenumber")


def lookup_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each item's supplier name and flag whether the supplier was found."""
    items = read_table(spark, data_dir, ITEM).select(*_ITEM_KEY_COLUMNS)
    supplier_names = read_table(spark, data_dir, SUPPLIER).select(
        "suppkey", "supplier_name"
    )
    return joins.lookup(
        items, supplier_names, "suppkey", "supplier_name", "null", found_as="found"
    )


def left_join_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each order to one matching customer row, whose comment overwrites the order's."""
    orders = read_table(spark, data_dir, ORDER)
    customers = read_table(spark, data_dir, CUSTOMER)
    return joins.enrich(orders, customers, CUSTOMER.key)


def composite_key_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each item to one offer on the composite (product, supplier) key."""
    items = read_table(spark, data_dir, ITEM).select(*_ITEM_KEY_COLUMNS)
    return joins.enrich(
        items, read_table(spark, data_dir, OFFER), OFFER.key, keep_key=True
    )


def first_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate items to one full row per order and line number, with the source row count."""
    items = read_table(spark, data_dir, ITEM)
    return grouping.first_per_key(items, ITEM.key, count_as="source_rows")


def collect_children(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect the offers for each product key into an array."""
    return nesting.collect_children(
        read_table(spark, data_dir, OFFER), PRODUCT.key, "offers"
    )


def nest_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product catalogue: each product row with an array of its offers."""
    products = read_table(spark, data_dir, PRODUCT)
    offers = read_table(spark, data_dir, OFFER)
    return nesting.nest(products, offers, PRODUCT.key, "offers")


def cogroup_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cogroup orders and items by order key."""
    orders = read_table(spark, data_dir, ORDER).select(
        "orderkey", "custkey", "orderstatus", "totalprice", "orderdate"
    )
    items = read_table(spark, data_dir, ITEM).select(
        *_ITEM_KEY_COLUMNS, "l_quantity", "l_extendedprice"
    )
    return nesting.cogroup({"orders": orders, "items": items}, ORDER.key)


def format_datetime_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the datetime fields of the order versions as strings with microsecond precision."""
    versions = read_table(spark, data_dir, "purchase_orders")
    return conform.format_datetime_fields(versions, ORDER_VERSION)


def cast_float_fields(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Cast the order fields that the warehouse schema declares as floating point."""
    return conform.cast_float_fields(
        read_table(spark, data_dir, ORDER), NESTED_ORDER, strict
    )
