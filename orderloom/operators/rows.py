"""Row-level DataFrame helpers."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    assert_true,
    explode,
    expr,
    format_string,
    inline,
    spark_partition_id,
    struct,
)

from orderloom.functions.names import quoted


def select_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Select the named columns in order of first occurrence, ignoring duplicate names."""
    names = list(dict.fromkeys(names))
    return df if names == df.columns else df.selectExpr(*map(quoted, names))


def struct_of(names: Iterable[str]) -> Column:
    """Build a struct of the named columns in order of first occurrence, ignoring duplicates."""
    return expr(f"struct({', '.join(map(quoted, dict.fromkeys(names)))})")


def agg_exprs(**sql_exprs: str) -> list[Column]:
    """Convert named SQL expressions into aliased columns to pass to `agg`."""
    return [expr(f"{sql} AS {quoted(name)}") for name, sql in sql_exprs.items()]


def select_with_pushdown_barrier(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Select expensive expressions, blocking predicate pushdown so each is evaluated only once.

    Spark pushes a filter below a projection by inlining the projected expression into each
    predicate, which would parse the same text repeatedly. A single-row generator prevents that.
    """
    return df.select(inline(array(struct(*columns))))


def with_column_pushdown_barrier(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a new column like `select_with_pushdown_barrier`, keeping the other columns prunable."""
    return df.select("*", explode(array(value)).alias(name))


def require(df: DataFrame, condition: Column, message: Column) -> DataFrame:
    """Assert `condition` on every row, failing the job with `message` on the first violation.

    The check is a filter rather than a column, so column pruning cannot remove it. Including the
    partition ID makes it non-deterministic, which keeps Spark from pushing it below a join or
    copying it to the join's other side, where it would fail on rows that never reach the result.
    """
    error_message = format_string("%s (in partition %d)", message, spark_partition_id())
    return df.filter(assert_true(condition, error_message).isNull())


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
