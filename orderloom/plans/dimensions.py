"""Flat dimension and fact tables published from intermediate steps of the nested load."""

from pyspark.sql import DataFrame

from orderloom.operators.joins import lookup
from orderloom.plans import projections
from orderloom.plans.enrichment import enriched_items
from orderloom.plans.screening import Screening
from orderloom.schemas.source import (
    CUSTOMER,
    ITEM,
    OFFER,
    PRODUCT,
    SUPPLIER,
    SourceTable,
)
from orderloom.sinks.quarantine import replace_with_quarantine
from orderloom.sinks.table import Table


def nation_regions(
    nations: DataFrame, regions: DataFrame, strict: bool = False
) -> DataFrame:
    """Add region names to nations. Unmatched nations are dropped, or fail the job if `strict`."""
    region_names = projections.select_region_names(regions)
    joined = lookup(
        nations,
        region_names,
        "regionkey",
        "region",
        "fail" if strict else "null",
        "found",
    )
    matched = joined if strict else joined.filter("found")
    return matched.selectExpr("nationkey", "nation_name AS nation", "region")


def publish_customers(sources: Screening, location: str, strict: bool = False) -> Table:
    """Create or replace the customer dimension table, including nation and region."""
    customers = projections.select_customer_fields(sources.accepted(CUSTOMER))
    return _publish(customers, sources, [CUSTOMER], location, strict)


def publish_suppliers(sources: Screening, location: str, strict: bool = False) -> Table:
    """Create or replace the supplier dimension table, including nation and region."""
    suppliers = projections.select_supplier_fields(sources.accepted(SUPPLIER))
    return _publish(suppliers, sources, [SUPPLIER], location, strict)


def publish_item_facts(
    sources: Screening, location: str, strict: bool = False
) -> Table:
    """Create or replace the enriched item fact table, including items with no matching order."""
    source_tables = [ITEM, PRODUCT, SUPPLIER, OFFER]
    return _publish(enriched_items(sources), sources, source_tables, location, strict)


def _publish(
    df: DataFrame,
    sources: Screening,
    source_tables: list[SourceTable],
    location: str,
    strict: bool,
) -> Table:
    table = Table(sources.spark, location)
    replace_with_quarantine(table, lambda: df, sources.rejects(source_tables, strict))
    return table
