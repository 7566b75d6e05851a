"""Product rankings, ABC classification and market basket analysis."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, desc, lit, row_number, trunc

from orderloom.functions.forms import EXACT
from orderloom.operators.pairs import frequent_pairs
from orderloom.operators.rows import agg_exprs
from orderloom.operators.windows import SlicedWindow
from orderloom.reports.items import explode_items
from orderloom.runtime.scratch import materialize

# A product is in a class if higher-ranked products make up less than this percentage of total revenue.
CLASS_A_PERCENT = 80
CLASS_B_PERCENT = 95


def top_products_by_region(nested: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top products by order count for each customer region and quarter.

    Spark keeps only each task's top N before the shuffle, so a region is never sorted in full.
    """
    group_cols = ["customer_region", "order_quarter"]
    quarter = trunc("orderdate", "quarter")
    orders = nested.withColumn("order_quarter", quarter).dropna(subset=group_cols)
    products = (
        explode_items(orders, [*group_cols, "orderkey"], ["product_name", "quantity"])
        .filter("product_name IS NOT NULL")
        .groupBy(*group_cols, "product_name")
        .agg(
            *agg_exprs(order_count="count(DISTINCT orderkey)", quantity="sum(quantity)")
        )
    )
    rank_window = Window.partitionBy(*group_cols).orderBy(
        desc("order_count"), "product_name"
    )
    position = row_number().over(rank_window).alias("position")
    ranked = products.select(
        *group_cols, position, "product_name", "order_count", "quantity"
    )
    return ranked.filter(col("position") <= top_n)


def revenue_classes(items: DataFrame) -> DataFrame:
    """Rank products with positive revenue and assign ABC classes by cumulative revenue share."""
    item_revenue = EXACT.read("l_extendedprice") * (1 - EXACT.read("l_discount"))
    products = (
        items.filter("partkey IS NOT NULL")
        .groupBy("partkey")
        .agg(F.sum(item_revenue).alias("revenue"))
        .filter("revenue > 0")
    )
    rank_window = SlicedWindow([], ["negated_revenue", "partkey"])
    sliced = rank_window.slice(products.selectExpr("*", "-revenue AS negated_revenue"))
    ranked = rank_window.compute(
        sliced, totals={"position": lit(1), "reached": col("revenue")}
    )
    return ranked.withColumn(
        "total", sliced.select(F.sum("revenue")).scalar()
    ).selectExpr(
        "partkey",
        "CAST(revenue AS DOUBLE) AS revenue",
        "position",
        "CAST(reached AS DOUBLE) / CAST(total AS DOUBLE) AS cumulative_share",
        f"""CASE WHEN (reached - revenue) * 100 < total * {CLASS_A_PERCENT} THEN 'A'
                 WHEN (reached - revenue) * 100 < total * {CLASS_B_PERCENT} THEN 'B'
                 ELSE 'C' END AS revenue_class""",
    )


def bought_together(items: DataFrame, min_orders: int = 3) -> DataFrame:
    """Return product pairs that co-occur in at least `min_orders` orders, with their lift.

    Orders of any size are included; see `frequent_pairs`. Products in fewer than `min_orders` orders
    cannot be part of a frequent pair and are pruned first.
    """
    order_products = (
        items.filter("partkey IS NOT NULL").select("orderkey", "partkey").distinct()
    )
    baskets = materialize(order_products, "baskets")
    support_counts = (
        baskets.groupBy("partkey").count().filter(col("count") >= min_orders)
    )
    frequent_products = materialize(support_counts, "common-products")

    candidates = baskets.join(frequent_products, "partkey", "left_semi").select(
        "orderkey", "partkey"
    )
    pairs = (
        frequent_pairs(candidates, min_orders)
        .toDF("partkey_a", "partkey_b", "orders_both")
        .join(frequent_products.toDF("partkey_a", "orders_a"), "partkey_a")
        .join(frequent_products.toDF("partkey_b", "orders_b"), "partkey_b")
        .withColumn("orders", baskets.select(count_distinct("orderkey")).scalar())
    )
    return pairs.selectExpr(
        "partkey_a",
        "partkey_b",
        "orders_both",
        "orders_a",
        "orders_b",
        "CAST(orders_both AS DOUBLE) * orders / (CAST(orders_a AS DOUBLE) * orders_b) AS lift",
    )
