"""Reports on customer ordering behavior."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, datediff, flatten, lag, trunc

from orderloom.functions.forms import DATE, INT, NUMBER
from orderloom.operators.nesting import collect_children, nest
from orderloom.operators.rows import agg_exprs, select_with_pushdown_barrier

# 2 ** 14 HyperLogLog registers give a standard error of 0.8%.
_SKETCH_LOG2_SIZE = 14


def _order_days(orders: DataFrame) -> DataFrame:
    order_dates = select_with_pushdown_barrier(
        orders, "custkey", DATE.read("orderdate").alias("orderdate")
    )
    return order_dates.filter("orderdate IS NOT NULL")


def reorder_gaps(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute each customer's gaps between order dates and days of inactivity.

    Inactivity is measured up to the latest order date across all customers. Orders are deduplicated
    by customer and date first, so each window partition has at most one row per day.
    """
    days = _order_days(orders).distinct()
    customer_window = Window.partitionBy("custkey").orderBy("orderdate")
    gaps = days.withColumn(
        "gap", datediff("orderdate", lag("orderdate").over(customer_window))
    )
    order_stats = gaps.groupBy("custkey").agg(
        *agg_exprs(
            order_days="count(*)",
            first_order="min(orderdate)",
            last_order="max(orderdate)",
            mean_gap="avg(gap)",
            longest_gap="CAST(max(gap) AS BIGINT)",
        )
    )
    latest_order_date = orders.select(F.max(DATE.read("orderdate"))).scalar()
    all_customers = (
        customers.select("custkey").distinct().join(order_stats, "custkey", "left")
    )
    inactive_days = datediff(latest_order_date, "last_order").cast("bigint")
    return all_customers.fillna({"order_days": 0}).withColumn(
        "silent_days", inactive_days
    )


def active_customers(orders: DataFrame, window_days: int = 30) -> DataFrame:
    """Count orders and approximate distinct customers over a trailing window for each order date.

    Each day is aggregated into one HyperLogLog sketch, so only sketches are replicated across windows.
    """
    daily_sketches = (
        _order_days(orders.filter("custkey IS NOT NULL"))
        .groupBy("orderdate")
        .agg(
            *agg_exprs(
                orders="count(*)",
                sketch=f"hll_sketch_agg(custkey, {_SKETCH_LOG2_SIZE})",
            )
        )
    )
    exploded = daily_sketches.selectExpr(
        "*", f"explode(sequence(0, {window_days - 1})) AS age"
    )
    windows = exploded.groupBy(date_add("orderdate", "age").alias("orderdate")).agg(
        *agg_exprs(
            window_orders="sum(orders)",
            active_estimate="hll_sketch_estimate(hll_union_agg(sketch))",
            is_order_day="min(age) = 0",
        )
    )
    return windows.filter("is_order_day").drop("is_order_day")


def monthly_statements(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Build one statement per customer and month, with nested orders and items.

    A statement is a single row, so it must fit in one task. To limit skew, a customer's orders are
    collected and sorted per day in parallel, and the final task only concatenates the daily arrays.
    """
    headers = select_with_pushdown_barrier(
        orders.filter("custkey IS NOT NULL"),
        "custkey",
        DATE.read("orderdate").alias("orderdate"),
        "orderkey",
        NUMBER.read("totalprice").alias("totalprice"),
    ).filter("orderdate IS NOT NULL")
    line_items = items.select(
        "orderkey",
        INT.read("l_linenumber").alias("linenumber"),
        "partkey",
        NUMBER.read("l_quantity").alias("quantity"),
        NUMBER.read("l_extendedprice").alias("extendedprice"),
    )
    nested_orders = nest(headers, line_items, "orderkey", "items")
    orders_with_day = nested_orders.withColumn("day", col("orderdate"))
    days = collect_children(orders_with_day, ["custkey", "day"], "orders")
    days_with_month = days.withColumn("order_month", trunc("day", "month"))
    months = collect_children(days_with_month, ["custkey", "order_month"], "days")
    return months.select(
        "custkey", "order_month", flatten("days.orders").alias("orders")
    )
