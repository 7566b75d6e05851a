"""Entry points for running the load pipelines and their steps on a data directory.

Queries that publish a table return data read back from it. The table path is `output` if the table
is the result itself, or `location` if the result is derived from it; by default a scratch folder.
"""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.keys import combined_key
from orderloom.operators.conform import convert_fields, invalid_field_names
from orderloom.operators.grouping import first_per_key
from orderloom.operators.joins import enrich, lookup
from orderloom.operators.rows import select_columns
from orderloom.plans import (
    backfill,
    dimensions,
    enrichment,
    projections,
    replay,
    sampling,
    typed_load,
    upsert,
)
from orderloom.plans.nested_load import (
    flatten_orders,
    load_nested_orders,
    monthly_orders,
    order_and_item_count_exprs,
    with_item_counts,
    with_month,
)
from orderloom.plans.screening import Screening
from orderloom.runtime.scratch import create_scratch_folder
from orderloom.schemas.source import (
    CUSTOMER,
    ITEM,
    NATION,
    OFFER,
    ORDER,
    PRODUCT,
    REGION,
    SOURCE_TABLES,
    SUPPLIER,
    SourceTable,
)
from orderloom.schemas.warehouse import ITEM_FIELDS
from orderloom.sources.delimited import split_export_lines
from orderloom.sources.parquet import read_sources, read_table


def _validate_sources(
    spark: SparkSession, data_dir: str, *tables: SourceTable
) -> Screening:
    return Screening(read_sources(spark, data_dir, tables or SOURCE_TABLES))


def _with_offer_key(df: DataFrame) -> DataFrame:
    return df.select(combined_key(*OFFER.key).alias("ckey"), "*")


def nested_orders(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Publish the nested order table from the eight source tables, and return it flattened."""
    location = location or create_scratch_folder(spark, "orders")
    return flatten_orders(
        load_nested_orders(_validate_sources(spark, data_dir), location).read()
    )


def load_orders_respecting_quotes(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Publish the nested table from export lines with quote-aware parsing, and return it flattened.

    This keeps customers and suppliers that a naive split would lose to a semicolon in an address.
    """
    export = split_export_lines(
        read_table(spark, data_dir, "export_lines"), respect_quotes=True
    )
    location = location or create_scratch_folder(spark, "orders")
    return flatten_orders(
        load_nested_orders(Screening(export, parse_once=True), location).read()
    )


def load_orders_day_partitioned(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Publish the nested table partitioned by order date, and return totals per partition."""
    location = location or create_scratch_folder(spark, "daily-orders")
    table = load_nested_orders(
        _validate_sources(spark, data_dir), location, by_day=True
    )
    orders_by_date = with_item_counts(table.read()).groupBy("orderdate")
    return orders_by_date.agg(
        *order_and_item_count_exprs(), F.sum("totalprice").alias("totalprice")
    )


def backfill_orders_resumable(
    spark: SparkSession, data_dir: str, pause_at: dt.date = dt.date(2024, 1, 1)
) -> DataFrame:
    """Backfill the nested table in two runs split at `pause_at`, and report progress by month."""
    sources = _validate_sources(spark, data_dir)
    location = create_scratch_folder(spark, "monthly-orders")
    for run_id, stop_before in ((1, pause_at), (2, None)):
        table = monthly_orders(spark, location)
        backfill.backfill_orders(sources, table, run_id, stop_before)
    return backfill.backfill_progress(monthly_orders(spark, location))


def upsert_nested_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the sources into a copy of the warehouse table, and report each row's merge action."""
    target = monthly_orders(spark, create_scratch_folder(spark, "merged-orders"))
    target.replace(with_month(read_table(spark, data_dir, "warehouse_orders")))
    merged = upsert.upsert_orders(_validate_sources(spark, data_dir), target.location)
    return merged.select(
        "orderkey", "action", "orderstatus", "totalprice", "orderdate", "item_count"
    )


def replay_quarantine(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Load, replay rows rejected for unquoted dates or decimal commas; report changes per order."""
    sources = _validate_sources(spark, data_dir)
    location = location or create_scratch_folder(spark, "orders")
    load_nested_orders(sources, location)
    replay.replay_quarantine(sources, location)
    return replay.replay_report(sources, location)


def nested_orders_from_typed_tables(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Publish the nested order table from typed source tables, and return it flattened."""
    tables = {
        name: read_table(spark, data_dir, name) for name in typed_load.TYPED_TABLES
    }
    table = typed_load.load_typed_orders(
        tables, location or create_scratch_folder(spark, "typed-orders")
    )
    return flatten_orders(table.read())


def sample_for_development(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export a 10% sample of orders with all rows they depend on, and return row counts per key."""
    sample = sampling.export_sample(
        read_sources(spark, data_dir), create_scratch_folder(spark, "sample")
    )
    return sampling.count_rows_per_key(sample)


def customer_dimension(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the customer dimension with nation and region names."""
    sources = _validate_sources(spark, data_dir, REGION, NATION, CUSTOMER)
    output = output or create_scratch_folder(spark, "customers")
    return dimensions.publish_customers(sources, output).read()


def supplier_dimension(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the supplier dimension with nation and region names."""
    sources = _validate_sources(spark, data_dir, REGION, NATION, SUPPLIER)
    output = output or create_scratch_folder(spark, "suppliers")
    return dimensions.publish_suppliers(sources, output).read()


def items_with_availability(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the item fact table with product, supplier and offer (stock and cost) fields."""
    sources = _validate_sources(
        spark, data_dir, REGION, NATION, SUPPLIER, PRODUCT, OFFER, ITEM
    )
    output = output or create_scratch_folder(spark, "item-facts")
    return dimensions.publish_item_facts(sources, output).read()


def conform_to_schema(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Cast all item rows to the schema, adding the delay, composite key and invalid field names."""
    raw_items = projections.select_raw_item_fields(read_table(spark, data_dir, ITEM))
    checked = raw_items.withColumn(
        "faults", invalid_field_names(raw_items, ITEM_FIELDS)
    )
    typed = _with_offer_key(
        projections.with_delay(convert_fields(checked, ITEM_FIELDS, strict))
    )
    return select_columns(typed, [*projections.ITEM_KEYS, *typed.columns])


def project_nation_region(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Build a lookup table of nation and region names for nations with a matching region."""
    nations = read_table(spark, data_dir, NATION)
    regions = read_table(spark, data_dir, REGION)
    return dimensions.nation_regions(nations, regions, strict)


def project_region_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each customer row's region through its nation; unmatched rows get null."""
    customers = read_table(spark, data_dir, CUSTOMER).select("custkey", "nationkey")
    nations = read_table(spark, data_dir, NATION).select("nationkey", "regionkey")
    region_names = projections.select_region_names(read_table(spark, data_dir, REGION))
    return lookup(
        enrich(customers, nations, NATION.key),
        region_names,
        "regionkey",
        "region",
        "null",
    )


def project_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer fields used to enrich orders, deduplicated by customer key."""
    customers = _validate_sources(spark, data_dir, REGION, NATION, CUSTOMER).accepted(
        CUSTOMER
    )
    return first_per_key(projections.select_customer_fields(customers), CUSTOMER.key)


def project_supplier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the supplier fields used to enrich items, deduplicated by supplier key."""
    suppliers = _validate_sources(spark, data_dir, REGION, NATION, SUPPLIER).accepted(
        SUPPLIER
    )
    return first_per_key(projections.select_supplier_fields(suppliers), SUPPLIER.key)


def project_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid, typed orders without the clerk and comment columns."""
    return projections.select_order_fields(
        _validate_sources(spark, data_dir, ORDER).accepted(ORDER)
    )


def project_part(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid products without the comment column."""
    return projections.select_product_fields(
        _validate_sources(spark, data_dir, PRODUCT).accepted(PRODUCT)
    )


def project_partsupp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the composite key, stock and cost of each valid offer."""
    offers = projections.select_offer_fields(
        _validate_sources(spark, data_dir, OFFER).accepted(OFFER)
    )
    return _with_offer_key(offers).drop(*OFFER.key)


def project_lineitem(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid, typed items with their delay and composite offer key."""
    return _with_offer_key(
        projections.select_item_fields(
            _validate_sources(spark, data_dir, ITEM).accepted(ITEM)
        )
    )


def orders_with_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich valid orders with the customer's name, address, segment, nation and region."""
    return enrichment.enriched_orders(
        _validate_sources(spark, data_dir, REGION, NATION, CUSTOMER, ORDER)
    )


def items_with_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich valid items with product fields and drop the join key."""
    items = project_lineitem(spark, data_dir)
    enriched = enrichment.with_product(
        items, _validate_sources(spark, data_dir, PRODUCT)
    )
    return convert_fields(enriched.drop(*PRODUCT.key), ITEM_FIELDS, screened=True)


def items_with_supplier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich valid items with product and supplier fields and drop the join keys."""
    sources = _validate_sources(spark, data_dir, REGION, NATION, SUPPLIER)
    enriched = enrichment.with_supplier(items_with_product(spark, data_dir), sources)
    return enriched.drop(*SUPPLIER.key)
