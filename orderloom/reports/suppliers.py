"""Supplier performance reports."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, unix_date

from orderloom.functions.forms import DATE
from orderloom.operators.rows import agg_exprs, select_with_pushdown_barrier
from orderloom.operators.windows import SlicedWindow
from orderloom.reports.items import REVENUE, explode_items
from orderloom.runtime.scratch import materialize


def supplier_scorecard(nested_df: DataFrame) -> DataFrame:
    """Compute each supplier's volume, revenue, late rate, returns and on-time delivery rank.

    Suppliers are ranked within their region, and those with equal `late_share` get the same rank.
    """
    supplier_cols = ["supplier_region", "supplier_nation", "supplier_name"]
    item_fields = [*supplier_cols, "returnflag", "extendedprice", "discount", "delay"]
    scores_df = (
        explode_items(nested_df, ["orderkey"], item_fields)
        .filter("supplier_name IS NOT NULL")
        .groupBy(*supplier_cols)
        .agg(
            *agg_exprs(
                order_count="count(DISTINCT orderkey)",
                item_rows="count(*)",
                returned_items="count_if(returnflag = 'R')",
                revenue=f"sum({REVENUE})",
                late_share="try_divide(count_if(delay < 0), count(delay))",
            )
        )
    )
    scores_df = materialize(scores_df, "supplier-scores")

    # Collapse ties before ranking to avoid skew from the many suppliers that are never late.
    tie_counts_df = (
        scores_df.filter("late_share IS NOT NULL")
        .groupBy("supplier_region", "late_share")
        .count()
    )
    rank_window = SlicedWindow(["supplier_region"], ["late_share"])
    ranks_df = rank_window.running_totals(
        tie_counts_df, reached=col("count")
    ).selectExpr(
        "supplier_region AS region",
        "late_share AS share",
        "reached - count + 1 AS region_rank",
    )
    join_condition = expr("supplier_region <=> region AND late_share = share")
    return scores_df.join(ranks_df, join_condition, "left").drop("region", "share")


def rolling_late_rate(items_df: DataFrame, window_days: int = 90) -> DataFrame:
    """Compute the late rate over the trailing `window_days` for each supplier and receipt date.

    The window runs over daily aggregates, so each partition has at most one row per day.
    """
    daily_df = (
        select_with_pushdown_barrier(
            items_df.filter("suppkey IS NOT NULL"),
            "suppkey",
            DATE.read("l_commitdate").alias("commitdate"),
            DATE.read("l_receiptdate").alias("receiptdate"),
        )
        .dropna()
        .groupBy("suppkey", "receiptdate")
        .agg(
            *agg_exprs(
                day_items="count(*)", day_late="count_if(receiptdate > commitdate)"
            )
        )
        .withColumn("day_no", unix_date("receiptdate"))
    )
    running_window = Window.partitionBy("suppkey").orderBy("day_no")
    expired_window = running_window.rangeBetween(
        Window.unboundedPreceding, -window_days
    )

    def rolling_sum(column: str) -> Column:
        # Subtracting two running sums is O(1) per row; a sliding frame is recomputed for each row.
        return F.sum(column).over(running_window) - coalesce(
            F.sum(column).over(expired_window), lit(0)
        )

    return daily_df.select(
        "suppkey",
        "receiptdate",
        "day_items",
        rolling_sum("day_items").alias("window_items"),
        rolling_sum("day_late").alias("window_late"),
    ).selectExpr("*", "window_late / window_items AS late_rate")
