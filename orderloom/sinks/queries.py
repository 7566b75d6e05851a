"""Queries that republish a data directory's warehouse table in other formats and layouts.

Each query writes to a scratch folder or the catalog, then reads the result back and returns it.
"""

from pyspark.sql import DataFrame, SparkSession

from orderloom.plans.nested_load import flatten_orders, with_item_counts
from orderloom.runtime import files
from orderloom.runtime.scratch import create_scratch_folder
from orderloom.schemas.source import ORDER_VERSION
from orderloom.schemas.warehouse import NESTED_ORDER
from orderloom.sinks import views
from orderloom.sinks.table import Table
from orderloom.sinks.text import export_json_lines, read_json_lines
from orderloom.sources.parquet import read_table


def reporting_view(
    spark: SparkSession, data_dir: str, view_name: str = "order_items"
) -> DataFrame:
    """Publish the dashboard view: one row per item, kept in sync with the warehouse table."""
    location = f"{data_dir}/warehouse_orders"
    if files.exists(spark, f"{location}.parquet"):
        source_relation = views.files_as_relation(spark, f"{location}.parquet")
    else:
        source_relation = Table(spark, location).register(f"{view_name}_source")
    return views.publish_reporting_view(spark, view_name, source_relation)


def export_orders_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the warehouse table as one JSON line per order and return the flattened items."""
    folder = create_scratch_folder(spark, "order-export")
    export_json_lines(
        read_table(spark, data_dir, "warehouse_orders"), folder, NESTED_ORDER
    )
    return flatten_orders(read_json_lines(spark, folder, NESTED_ORDER))


def write_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the order versions as JSON Lines, preserving decimal and microsecond precision."""
    folder = create_scratch_folder(spark, "version-export")
    export_json_lines(
        read_table(spark, data_dir, "purchase_orders"), folder, ORDER_VERSION
    )
    return read_json_lines(spark, folder, ORDER_VERSION)


def write_table_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the warehouse table with its declared schema and return orders with item counts."""
    table = Table(spark, create_scratch_folder(spark, "orders"), NESTED_ORDER)
    table.replace(read_table(spark, data_dir, "warehouse_orders"))
    return with_item_counts(table.read())


def write_day_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the warehouse table partitioned by order date and return orders with item counts."""
    table = Table(
        spark, create_scratch_folder(spark, "daily-orders"), NESTED_ORDER, "orderdate"
    )
    table.replace(read_table(spark, data_dir, "warehouse_orders"))
    return with_item_counts(table.read())
