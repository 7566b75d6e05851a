"""Checks for referential integrity and key uniqueness, both of which the load assumes."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from orderloom.functions.keys import combined_key
from orderloom.operators.rows import agg_exprs, union_all
from orderloom.schemas.source import FOREIGN_KEYS, ForeignKey, SourceTable
from orderloom.sources.parquet import Sources


def count_orphans(
    sources: Sources, foreign_keys: Iterable[ForeignKey] = FOREIGN_KEYS
) -> DataFrame:
    """Count the total, null-key and orphaned child rows for each foreign key.

    Child and parent keys are unioned and aggregated instead of joined, so only key columns are
    read and hot keys are partially aggregated before the shuffle.
    """
    return union_all(
        _count_orphans_for_key(sources, foreign_key) for foreign_key in foreign_keys
    )


def _count_orphans_for_key(sources: Sources, foreign_key: ForeignKey) -> DataFrame:
    child = foreign_key.child
    columns = foreign_key.columns
    parent = foreign_key.parent
    child_keys = sources[child].selectExpr(*columns, "true AS is_child")
    parent_keys = sources[parent].selectExpr(*parent.key, "false")
    grouped = child_keys.union(parent_keys).groupBy(*columns)
    key_counts = grouped.agg(
        *agg_exprs(rows="count_if(is_child)", unmatched="bool_and(is_child)")
    )
    is_null = " OR ".join(f"{name} IS NULL" for name in columns)
    is_orphan = f"unmatched AND NOT ({is_null})"
    return key_counts.selectExpr(
        f"'{child.name}' AS child_table",
        f"'{parent.name}' AS parent_table",
        "coalesce(sum(rows), 0) AS child_rows",
        f"coalesce(sum(rows) FILTER (WHERE {is_null}), 0) AS null_rows",
        f"coalesce(sum(rows) FILTER (WHERE {is_orphan}), 0) AS orphan_rows",
        f"count_if({is_orphan}) AS orphan_keys",
    )


def find_duplicate_keys(sources: Sources) -> DataFrame:
    """Find duplicate keys. `variants` counts a key's distinct rows; 1 means exact duplicates."""
    return union_all(_find_table_duplicates(table, df) for table, df in sources.items())


def _find_table_duplicates(table: SourceTable, df: DataFrame) -> DataFrame:
    variants = df.dropna(subset=list(table.key)).groupBy(*df.columns).count()
    aggregates = agg_exprs(row_count="sum(count)", variants="count(*)")
    key_counts = variants.groupBy(*table.key).agg(*aggregates)
    return key_counts.filter("row_count > 1").select(
        lit(table.name).alias("table_name"),
        combined_key(*table.key).alias("key_value"),
        "row_count",
        "variants",
    )
