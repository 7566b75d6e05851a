"""Operators for nesting child rows into array columns and flattening them back into rows.

Arrays are sorted ascending by all fields in order, nulls first, so the output is deterministic.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    posexplode_outer,
    sort_array,
)

from orderloom.functions.names import quoted
from orderloom.operators.grouping import (
    Key,
    key_columns,
    other_columns,
    aggregate_by_key,
)
from orderloom.operators.rows import select_columns, struct_of, union_all


def collect_sorted_list(element: Column | str) -> Column:
    """Collect a group's elements into an array in ascending order, keeping duplicates."""
    return sort_array(collect_list(element))


def _collect_child_structs(name: str, children: DataFrame, on: Key) -> Column:
    return collect_sorted_list(struct_of(other_columns(children, on))).alias(name)


def _join_child_arrays(
    parents: DataFrame, child_arrays: DataFrame, on: Key, name: str
) -> DataFrame:
    joined = parents.drop(name).join(child_arrays, key_columns(on), "left")
    filled = joined.withColumn(name, coalesce(name, array()))
    return select_columns(filled, [*parents.columns, *child_arrays.columns])


def collect_children(children: DataFrame, on: Key, name: str) -> DataFrame:
    """Group by key and collect the non-key columns into the struct array `name`.

    Repartitions first, since map-side aggregation would add a sort without shrinking the shuffle.
    """
    key_cols = key_columns(on)
    return (
        children.repartition(*key_cols)
        .groupBy(*key_cols)
        .agg(_collect_child_structs(name, children, on))
    )


def nest(parents: DataFrame, children: DataFrame, on: Key, name: str) -> DataFrame:
    """Add each parent row's children as the array column `name`, or `[]` if it has none.

    Duplicate parents each get the full array, orphaned children are dropped, and an existing column
    of that name is replaced. Parents with a hot key are distributed across tasks, but each array
    must fit in a single task. An oversized array fails the job; it is never truncated.
    """
    return _join_child_arrays(
        parents,
        aggregate_by_key(children, on, _collect_child_structs(name, children, on)),
        on,
        name,
    )


def nest_owned(
    parents: DataFrame, children: DataFrame, on: Key, name: str
) -> DataFrame:
    """Like `nest`, but optimized for a much larger child side that may contain many orphans.

    Orphans are dropped by a join before any array is built. That join, the aggregation and the
    join with the parents share one partitioning, so the children are shuffled only once.
    """
    key_cols = key_columns(on)
    matched_children = children.join(parents.select(*key_cols).distinct(), key_cols)
    return _join_child_arrays(
        parents, collect_children(matched_children, on, name), on, name
    )


def cogroup(dfs: Mapping[str, DataFrame], on: Key) -> DataFrame:
    """Return one row per key in any input, with each input's rows in an array named after it.

    Uses a union instead of a full outer join, so any number of inputs needs a single shuffle.
    """
    key_cols = key_columns(on)
    unioned = union_all(
        df.select(*key_cols, struct_of(other_columns(df, key_cols)).alias(name))
        for name, df in dfs.items()
    )
    return unioned.groupBy(*key_cols).agg(
        *[collect_sorted_list(name).alias(name) for name in dfs]
    )


def replace_array_with_size(df: DataFrame, name: str, size_col: str) -> DataFrame:
    """Replace the array column `name` with its size, reading only one of its struct fields."""
    first_field = df.schema[name].dataType.elementType.names[0]
    size = array_size(f"{name}.{first_field}").cast("bigint")
    return df.withColumn(size_col, size).drop(name)


def flatten(df: DataFrame, name: str, position_col: str) -> DataFrame:
    """Explode array `name` into rows of parent columns, element position and element fields.

    A parent with an empty array yields one row with a null position and null element fields.
    """
    parent_cols = list(map(quoted, other_columns(df, name)))
    exploded = df.select(
        *parent_cols, posexplode_outer(name).alias(position_col, "_element")
    )
    return exploded.selectExpr(*parent_cols, quoted(position_col), "_element.*")


def project_array_fields(name: str, *fields: str) -> Column:
    """Project the struct array `name` onto `fields`, so that a columnar scan reads only those."""
    return arrays_zip(*[col(f"{name}.{field}").alias(field) for field in fields])
