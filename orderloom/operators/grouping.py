"""Aggregation and deduplication to one row per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from orderloom.operators.rows import select_columns, struct_of

Key = str | Sequence[str]


def key_columns(key: Key) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def other_columns(rows: DataFrame, key: Key) -> list[str]:
    return [name for name in rows.columns if name not in key_columns(key)]


def aggregate_by_key(rows: DataFrame, key: Key, *aggregates: Column) -> DataFrame:
    """Aggregate like `groupBy(key).agg(...)`, for a result that will be joined on skewed keys.

    AQE splits a skewed join only if both sides read directly from a shuffle. After a plain
    `groupBy` on the join key, the join reuses that partitioning, which silently disables skew
    handling. Grouping on a struct of the key avoids this, but reshuffles the aggregated rows.
    """
    key_struct = struct_of(key_columns(key)).alias("_key")
    if aggregates:
        grouped = rows.groupBy(key_struct).agg(*aggregates)
    else:
        grouped = rows.select(key_struct).distinct()
    return grouped.selectExpr("_key.*", "*").drop("_key")


def first_per_key(
    rows: DataFrame, key: Key, order_by: Sequence[str] = (), count_as: str | None = None
) -> DataFrame:
    """Keep the first row per key, ordered by `order_by` and then the other columns, nulls first.

    Null keys form their own group. Partial aggregation runs before the shuffle, so a hot key costs
    one row per task. `count_as` names an optional column with the input row count for each key.
    """
    count_cols = [count_as] if count_as else []
    min_row = F.min(_ordering_struct(rows, key, order_by)).alias("_row")
    deduped = aggregate_by_key(
        rows, key, min_row, *[count("*").alias(name) for name in count_cols]
    )
    return select_columns(
        deduped.selectExpr("*", "_row.*"), [*rows.columns, *count_cols]
    )


def last_per_key(rows: DataFrame, key: Key, order_by: Sequence[str]) -> DataFrame:
    """Keep the last row per key, ordered by `order_by` and then the other columns."""
    max_row = F.max(_ordering_struct(rows, key, order_by)).alias("_row")
    deduped = rows.groupBy(*key_columns(key)).agg(max_row)
    return select_columns(deduped.selectExpr("*", "_row.*"), rows.columns)


def _ordering_struct(rows: DataFrame, key: Key, order_by: Sequence[str]) -> Column:
    return struct_of(
        name for name in [*order_by, *rows.columns] if name not in key_columns(key)
    )
