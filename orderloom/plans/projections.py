"""Projections of each source table for the nested table. Inputs must be validated rows.

Numeric product and offer fields remain strings here, because deduplication picks a row for each
key by string comparison.
"""

from pyspark.sql import DataFrame

from orderloom.functions.dates import delivery_delay
from orderloom.operators.conform import convert_fields
from orderloom.operators.rows import select_columns
from orderloom.schemas.source import ITEM, OFFER, ORDER, PRODUCT
from orderloom.schemas.warehouse import ITEM_FIELDS, ORDER_FIELDS, subset_schema

ITEM_KEYS = ("orderkey", "partkey", "suppkey")


def select_region_names(regions: DataFrame) -> DataFrame:
    return regions.select("r_regionkey", "r_name")


def select_customer_fields(customers: DataFrame) -> DataFrame:
    return customers.selectExpr(
        "custkey",
        "customer_name",
        "customer_addres",
        "mktsegment",
        "nation_name AS customer_nation",
        "region_name AS customer_region",
    )


def select_supplier_fields(suppliers: DataFrame) -> DataFrame:
    return suppliers.selectExpr(
        "suppkey",
        "supplier_name",
        "supplier_address",
        "nation_name AS supplier_nation",
        "region_name AS supplier_region",
    )


def select_product_fields(products: DataFrame) -> DataFrame:
    return select_columns(
        products, [*PRODUCT.key, *subset_schema(ITEM_FIELDS, PRODUCT.columns).names]
    )


def select_offer_fields(offers: DataFrame) -> DataFrame:
    return select_columns(
        offers, [*OFFER.key, *subset_schema(ITEM_FIELDS, OFFER.columns).names]
    )


def select_order_fields(orders: DataFrame) -> DataFrame:
    """Select and cast the order fields. Keys keep their source types until all joins are done."""
    schema = subset_schema(ORDER_FIELDS, set(ORDER.columns) - set(ORDER.key))
    return convert_fields(
        orders.select("orderkey", "custkey", *schema.names), schema, screened=True
    )


def select_raw_item_fields(items: DataFrame) -> DataFrame:
    """Select the item keys and raw string fields, renamed to their output names."""
    source_names = {name.removeprefix("l_"): name for name in ITEM.columns}
    output_names = subset_schema(ITEM_FIELDS, source_names).names
    return items.selectExpr(
        *ITEM_KEYS, *[f"{source_names[name]} AS {name}" for name in output_names]
    )


def with_delay(items: DataFrame) -> DataFrame:
    """Add `delay` to typed items, placing it after the date columns to match the schema."""
    delay = delivery_delay("commitdate", "receiptdate")
    delay_with_metadata = delay.alias("delay", metadata=ITEM_FIELDS["delay"].metadata)
    leading_cols = items.columns[: items.columns.index("receiptdate") + 1]
    return select_columns(
        items.withColumn("delay", delay_with_metadata),
        [*leading_cols, "delay", *items.columns],
    )


def select_item_fields(items: DataFrame) -> DataFrame:
    """Select the item keys and fields, casting the fields early to reduce shuffle size."""
    return with_delay(
        convert_fields(select_raw_item_fields(items), ITEM_FIELDS, screened=True)
    )
