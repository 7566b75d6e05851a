"""Delivery performance reports. A negative delay means a late delivery."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    datediff,
    expr,
    lead,
    trunc,
    try_divide,
)

from orderloom.functions.forms import DATE
from orderloom.operators.rows import agg_exprs, select_with_pushdown_barrier
from orderloom.reports.items import explode_items


def delay_by_shipmode(nested: DataFrame) -> DataFrame:
    """Compute late share and mean, median, p10 and worst delay by shipping mode and order priority.

    The percentiles are exact. They are computed from a histogram with one row per delay value,
    which avoids sorting the items themselves.
    """
    group_cols = ["shipmode", "orderpriority"]
    items = explode_items(nested, ["orderpriority"], ["shipmode", "delay"])
    histogram = (
        items.dropna(subset="delay")
        .groupBy(*group_cols, "delay")
        .agg(count("*").alias("n"))
    )
    group_window = Window.partitionBy(*group_cols)
    cumulative_counts = histogram.withColumns(
        {
            "reached": F.sum("n").over(group_window.orderBy("delay")),
            "total": F.sum("n").over(group_window),
        }
    )
    return cumulative_counts.groupBy(*group_cols).agg(
        *agg_exprs(
            item_rows="sum(n)",
            late_items="sum(IF(delay < 0, n, 0))",
            late_share="sum(IF(delay < 0, n, 0)) / sum(n)",
            mean_delay="sum(CAST(delay AS DOUBLE) * n) / sum(n)",
            median_delay="min(delay) FILTER (WHERE reached * 2 >= total)",
            p10_delay="min(delay) FILTER (WHERE reached * 10 >= total)",
            worst_delay="min(delay)",
        )
    )


def on_time_orders_by_month(nested: DataFrame) -> DataFrame:
    """Count orders delivered fully on time and without returns, by month and customer region.

    An order is evaluated only if it has items and none of their delays is null.
    """
    flags = {
        "unjudged": expr(
            "size(items.delay) = 0 OR exists(items.delay, days -> days IS NULL)"
        ),
        "late": expr("array_min(items.delay) < 0"),
        "returned": expr("array_contains(items.returnflag, 'R') IS true"),
    }
    orders = nested.withColumns(flags)
    grouped = orders.groupBy(
        trunc("orderdate", "month").alias("order_month"), "customer_region"
    )
    monthly_counts = grouped.agg(
        *agg_exprs(
            order_rows="count(*)",
            judged_orders="count_if(NOT unjudged)",
            on_time_orders="count_if(NOT (unjudged OR late))",
            clean_orders="count_if(NOT (unjudged OR late OR returned))",
        )
    )
    return monthly_counts.withColumn(
        "clean_share", try_divide("clean_orders", "judged_orders")
    )


def returns_by_lateness(nested: DataFrame) -> DataFrame:
    """Compute the return rate of received items by market segment and weeks late, rounded up."""
    buckets = (
        explode_items(nested, ["mktsegment"], ["delay", "returnflag"])
        .filter("delay IS NOT NULL AND returnflag IN ('R', 'A')")
        .withColumn("weeks_late", expr("IF(delay >= 0, 0, 1 - (delay + 1) DIV 7)"))
        .groupBy("mktsegment", "weeks_late")
        .agg(
            *agg_exprs(
                item_rows="count(*)", returned_items="count_if(returnflag = 'R')"
            )
        )
    )
    return buckets.selectExpr("*", "returned_items / item_rows AS return_rate")


def items_in_transit_daily(items: DataFrame) -> DataFrame:
    """Count items in transit, and how many of them are overdue, by day and shipping mode.

    To avoid one row per item per transit day, each item emits at most three delta events. The
    deltas are summed per day, and their running total is forward-filled over days with no events.
    """
    shipments = select_with_pushdown_barrier(
        items,
        col("l_shipmode").alias("shipmode"),
        DATE.read("l_shipdate").alias("shipped"),
        DATE.read("l_commitdate").alias("promised"),
        DATE.read("l_receiptdate").alias("received"),
    ).filter("shipped < received")
    overdue_delta = "IF(date_add(promised, 1) < received, 1, 0)"
    events = shipments.selectExpr(
        "shipmode",
        f"""stack(3,
            shipped, 1, 0,
            greatest(shipped, date_add(promised, 1)), 0, {overdue_delta},
            received, -1, -{overdue_delta}) AS (day, moving, late)""",
    )
    daily_deltas = (
        events.filter("moving != 0 OR late != 0")
        .groupBy("shipmode", "day")
        .agg(*agg_exprs(moving="sum(moving)", late="sum(late)"))
    )
    shipmode_window = Window.partitionBy("shipmode").orderBy("day")
    running_totals = daily_deltas.withColumns(
        {
            "in_transit": F.sum("moving").over(shipmode_window),
            "overdue": F.sum("late").over(shipmode_window),
            "days": datediff(lead("day").over(shipmode_window), "day"),
        }
    )
    daily_counts = running_totals.filter("in_transit > 0").selectExpr(
        "*", "explode(sequence(0, days - 1)) AS later"
    )
    transit_day = date_add("day", "later").alias("transit_day")
    return daily_counts.select(transit_day, "shipmode", "in_transit", "overdue")
