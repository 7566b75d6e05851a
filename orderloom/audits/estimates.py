"""Approximate profiling with fixed-size sketches, which keep shuffles small at any table size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    broadcast,
    col,
    count,
    expr,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    struct,
)

from orderloom.audits.profiling import list_columns
from orderloom.functions.names import quoted
from orderloom.operators.rows import agg_exprs, union_all
from orderloom.schemas.source import SourceTable
from orderloom.sources.parquet import Sources

PERCENTILES = (1, 5, 25, 50, 75, 95, 99)

# Each scan task produces a sketch, and a single task must merge them. Where Spark can merge in
# stages, pre-aggregate into _MERGE_PARTITIONS sketches; otherwise, cap scan tasks at _MAX_SKETCHES.
_MERGE_PARTITIONS = 512
_MAX_SKETCHES = 20_000


def estimate_distinct(sources: Sources, log2_entries: int = 14) -> DataFrame:
    """Return the non-null count and approximate distinct count of every column.

    The theta sketch keeps the smallest hashes, so row order and duplicates do not affect it. It is
    exact up to its capacity; beyond that, the default size has a standard error of 0.8%. Values are
    hashed first because the sketch would otherwise ignore empty strings.
    """

    def build_partial_sketches(table: SourceTable, df: DataFrame) -> DataFrame:
        sketch_exprs = [
            f"""'{name}', count({quoted(name)}), theta_sketch_agg(
                IF({quoted(name)} IS NULL, NULL, xxhash64({quoted(name)})), {log2_entries})"""
            for name in df.columns
        ]
        stack_expr = f"stack({len(sketch_exprs)}, {', '.join(sketch_exprs)}) AS (column_name, filled, sketch)"
        buckets = df.withColumn(
            "_lane", spark_partition_id() % _MERGE_PARTITIONS
        ).groupBy("_lane")
        return buckets.agg(expr(stack_expr)).withColumn("table_name", lit(table.name))

    partial_sketches = union_all(
        build_partial_sketches(table, df) for table, df in sources.items()
    )
    estimates = partial_sketches.groupBy("table_name", "column_name").agg(
        *agg_exprs(
            filled_rows="sum(filled)",
            distinct_estimate=f"theta_sketch_estimate(theta_union_agg(sketch, {log2_entries}))",
        )
    )
    columns_df = list_columns(sources).drop("column_no")
    return columns_df.join(estimates, ["table_name", "column_name"], "left").fillna(0)


def estimate_percentiles(
    df: DataFrame,
    group_col: str,
    measures: Mapping[str, Column],
    percentiles: Sequence[int] = PERCENTILES,
    rank_error: float = 0.001,
) -> DataFrame:
    """Return one row per group, measure and percentile, with an observed value near that rank."""
    measures_df = df.select(
        group_col, *[value.cast("double").alias(n) for n, value in measures.items()]
    )
    quantiles = [percentile / 100 for percentile in percentiles]
    summaries = [
        struct(
            lit(name).alias("measure"),
            count(name).alias("value_count"),
            percentile_approx(name, quantiles, round(1 / rank_error)).alias("estimate"),
        )
        for name in measures
    ]
    grouped = measures_df.coalesce(_MAX_SKETCHES).groupBy(group_col)
    summary_df = grouped.agg(array(*summaries).alias("summaries"))
    percentile_estimates = arrays_zip(
        lit(list(percentiles)).alias("percentile"), "estimate"
    )
    return (
        summary_df.select(group_col, inline("summaries"))
        .select(group_col, "measure", "value_count", inline(percentile_estimates))
        .select(group_col, "measure", "percentile", "value_count", "estimate")
    )


def find_hot_keys(
    df: DataFrame, columns: Sequence[str], inverse_support: int = 100
) -> DataFrame:
    """Find and count the keys in at least 1 / `inverse_support` of a column's non-null rows.

    The first pass finds candidates using a fixed number of counters per column, with no false
    negatives. The second pass counts only those candidates, so the counts are exact. All columns
    must have the same type.
    """

    def unpivot_columns(wide_df: DataFrame, value_col: str) -> DataFrame:
        return wide_df.unpivot([], list(columns), "column_name", value_col)

    coalesced_df = df.coalesce(_MAX_SKETCHES)
    frequent_items = coalesced_df.freqItems(
        list(columns), support=0.5 / inverse_support
    ).toDF(*columns)
    candidates = unpivot_columns(frequent_items, "keys").selectExpr(
        "column_name", "explode(keys) AS key"
    )
    # Safe to broadcast: there are at most 2 * inverse_support candidates per column.
    candidate_lookup = broadcast(candidates.withColumn("key_value", col("key")))
    keys = (
        unpivot_columns(df, "key")
        .dropna()
        .join(candidate_lookup, ["column_name", "key"], "left")
    )
    counts = keys.groupBy("column_name", "key_value").agg(
        count("*").alias("row_estimate")
    )
    non_null_count = F.sum("row_estimate").over(Window.partitionBy("column_name"))
    return (
        counts.select(
            "column_name",
            "key_value",
            non_null_count.alias("filled_rows"),
            "row_estimate",
        )
        .filter("key_value IS NOT NULL")
        .filter(f"row_estimate * {inverse_support} >= filled_rows")
    )
