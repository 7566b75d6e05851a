"""The main job: build the nested order table from the eight sources, and publish it."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit, trunc

from orderloom.operators.nesting import flatten, replace_array_with_size, nest_owned
from orderloom.plans.enrichment import enriched_items, enriched_orders
from orderloom.plans.screening import Screening
from orderloom.schemas.warehouse import ITEM_POSITION, ITEMS, NESTED_ORDER
from orderloom.sinks.quarantine import replace_with_quarantine
from orderloom.sinks.table import Table

MONTH = "order_month"


def with_month(orders: DataFrame) -> DataFrame:
    """Add `order_month`, the order date truncated to the first day of the month."""
    return orders.withColumn(MONTH, trunc("orderdate", "month"))


def monthly_orders(spark: SparkSession, location: str) -> Table:
    """Return a nested table partitioned by order month, for rows from `with_month`."""
    return Table(spark, location, NESTED_ORDER, partition_by=MONTH)


def build_nested_orders(sources: Screening) -> DataFrame:
    """Return each valid order row with its customer fields and all valid items for its key.

    The key keeps its source type, since casting to double could make distinct keys collide. The
    table casts it on write.
    """
    return nest_owned(
        enriched_orders(sources), enriched_items(sources), "orderkey", ITEMS
    )


def load_nested_orders(
    sources: Screening,
    location: str,
    strict: bool = False,
    by_day: bool = False,
    file_format: str = "parquet",
    options: Mapping[str, str] | None = None,
) -> Table:
    """Create or replace the nested table, and write rejected rows to its quarantine table.

    If `strict`, any invalid row raises `SourceValidationError` before anything is written. `by_day`
    partitions the table by `orderdate`, and `options` are passed to Spark's writer. A failed run
    leaves the existing table unchanged.
    """
    rejects = sources.rejects(strict=strict)
    partition_col = "orderdate" if by_day else None
    table = Table(
        sources.spark, location, NESTED_ORDER, partition_col, file_format, options
    )
    replace_with_quarantine(table, lambda: build_nested_orders(sources), rejects)
    return table


def flatten_orders(nested: DataFrame) -> DataFrame:
    """Return one row per item, with its order fields and position. Empty orders keep one row."""
    return flatten(nested, ITEMS, ITEM_POSITION)


def with_item_counts(nested: DataFrame) -> DataFrame:
    """Replace each order's items array with `item_count`."""
    return replace_array_with_size(nested, ITEMS, "item_count")


def order_and_item_count_exprs() -> list[Column]:
    """Return aggregate expressions that count orders and items in `with_item_counts` output."""
    total_items = coalesce(F.sum("item_count"), lit(0))
    return [count("*").alias("order_rows"), total_items.alias("item_rows")]
