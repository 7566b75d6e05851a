"""Enrich orders and items with dimension attributes. No step adds or removes rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from orderloom.operators.conform import convert_fields
from orderloom.operators.grouping import other_columns
from orderloom.operators.joins import enrich
from orderloom.operators.rows import select_columns
from orderloom.plans import projections
from orderloom.plans.screening import Screening
from orderloom.schemas.source import CUSTOMER, ITEM, OFFER, ORDER, PRODUCT, SUPPLIER
from orderloom.schemas.warehouse import ITEM_FIELDS


def with_product(items: DataFrame, sources: Screening) -> DataFrame:
    products = projections.select_product_fields(sources.accepted(PRODUCT))
    return enrich(items, products, PRODUCT.key, keep_key=True)


def with_supplier(items: DataFrame, sources: Screening) -> DataFrame:
    suppliers = projections.select_supplier_fields(sources.accepted(SUPPLIER))
    return enrich(items, suppliers, SUPPLIER.key, keep_key=True)


def with_offer(items: DataFrame, sources: Screening) -> DataFrame:
    offers = projections.select_offer_fields(sources.accepted(OFFER))
    return enrich(items, offers, OFFER.key, keep_key=True)


def enriched_orders(sources: Screening) -> DataFrame:
    """Return valid, typed orders with their customer fields. The order key is not cast."""
    customers = projections.select_customer_fields(sources.accepted(CUSTOMER))
    return enrich(
        projections.select_order_fields(sources.accepted(ORDER)),
        customers,
        CUSTOMER.key,
    )


def enriched_items(sources: Screening, items: DataFrame | None = None) -> DataFrame:
    """Return valid items with `orderkey` and the item fields of the warehouse schema.

    The product-supplier pair determines the product, supplier and offer, and there are far fewer
    pairs than items. The three lookups therefore run on the distinct pairs, so items are shuffled
    for one join instead of three. Pass `items` to use a filtered or extended item projection.
    """
    if items is None:
        items = projections.select_item_fields(sources.accepted(ITEM))
    pairs = sources.keys(ITEM, *OFFER.key).distinct()
    enriched_pairs = with_product(
        with_supplier(with_offer(pairs, sources), sources), sources
    )
    typed = convert_fields(enriched_pairs, ITEM_FIELDS, screened=True)

    # Use a null-safe join: if one key is null, the other still has to be looked up.
    join_condition = expr("partkey <=> _partkey AND suppkey <=> _suppkey")
    renamed = typed.withColumnsRenamed({"partkey": "_partkey", "suppkey": "_suppkey"})
    passthrough_cols = other_columns(items, [*OFFER.key, *ITEM_FIELDS.names])
    return select_columns(
        items.join(renamed, join_condition, "left"),
        [*passthrough_cols, *ITEM_FIELDS.names],
    )
