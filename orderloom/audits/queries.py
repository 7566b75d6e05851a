"""Built-in audit queries that run against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from orderloom.audits import (
    estimates,
    export_faults,
    keys,
    profiling,
    reconciliation,
    sign_off,
)
from orderloom.functions.dates import raw_item_delay
from orderloom.functions.forms import NUMBER
from orderloom.operators.rows import union_all
from orderloom.plans.nested_load import load_nested_orders
from orderloom.plans.screening import Screening
from orderloom.runtime.scratch import create_scratch_folder
from orderloom.schemas.source import CUSTOMER, ITEM, OFFER, ORDER, PRODUCT, SUPPLIER
from orderloom.sources.parquet import read_sources, read_table

JOIN_KEYS = {ITEM: ("orderkey", "partkey", "suppkey"), ORDER: ("custkey",)}


def profile_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column of the eight source tables: row, null and distinct counts, and range."""
    return profiling.profile_columns(read_sources(spark, data_dir))


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of every column in the order and item tables."""
    return estimates.estimate_distinct(read_sources(spark, data_dir, [ORDER, ITEM]))


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of item price and delivery delay for each shipping mode."""
    items = read_table(spark, data_dir, ITEM).withColumnRenamed(
        "l_shipmode", "shipmode"
    )
    measures = {
        "extendedprice": NUMBER.read("l_extendedprice"),
        "delay": raw_item_delay(),
    }
    return estimates.estimate_percentiles(items, "shipmode", measures)


def approx_hot_join_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order, product, supplier and customer keys that make up 1% or more of a fact table."""
    return union_all(
        estimates.find_hot_keys(read_table(spark, data_dir, table), columns).selectExpr(
            f"'{table.name}' AS table_name", "*"
        )
        for table, columns in JOIN_KEYS.items()
    )


def orphan_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that the load would drop or leave unenriched, for each foreign key."""
    return keys.count_orphans(read_sources(spark, data_dir))


def duplicate_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unique key violations, distinguishing exact duplicates from conflicting rows."""
    tables = [CUSTOMER, SUPPLIER, PRODUCT, OFFER, ORDER]
    return keys.find_duplicate_keys(read_sources(spark, data_dir, tables))


def order_total_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose stated total does not match the sum of their items."""
    orders = read_table(spark, data_dir, ORDER)
    items = read_table(spark, data_dir, ITEM)
    return reconciliation.find_mismatched_totals(orders, items)


def warehouse_load_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which orders a new load would insert, delete or update in the warehouse table."""
    warehouse = read_table(spark, data_dir, "warehouse_orders")
    return reconciliation.compare_with_warehouse(
        warehouse, read_table(spark, data_dir, ORDER)
    )


def rejected_source_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source rows that a load would quarantine, without running the load."""
    return Screening(read_sources(spark, data_dir)).rejects()


def load_reconciliation(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Run the nested load and reconcile its row counts and totals against the sources."""
    sources = Screening(read_sources(spark, data_dir))
    table = load_nested_orders(
        sources, location or create_scratch_folder(spark, "orders")
    )
    return sign_off.reconcile_load(sources, table)


def export_line_faults(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Quarantine the export lines that would fail a strict load, and list them with the reason."""
    lines = read_table(spark, data_dir, "export_lines")
    quarantine_path = f"{location or create_scratch_folder(spark, 'faults')}/quarantine"
    return (
        export_faults.quarantine_faulty_lines(lines, quarantine_path)
        .read()
        .drop("line")
    )
