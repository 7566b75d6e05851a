"""Reconciliation of orders against their line items and the warehouse table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from orderloom.functions.forms import DATE, EXACT, NUMBER
from orderloom.operators.grouping import aggregate_by_key
from orderloom.operators.rows import agg_exprs, select_with_pushdown_barrier


def find_mismatched_totals(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Find orders whose stated total differs from their item total by more than a cent per item.

    Exact duplicate rows are counted once. An order is checked only if its total and the price,
    discount and tax of all its items can be parsed.
    """
    amounts = select_with_pushdown_barrier(
        items.distinct(),
        "orderkey",
        (EXACT.read("l_extendedprice") * (1 - EXACT.read("l_discount"))).alias("net"),
        (1 + EXACT.read("l_tax")).alias("taxed"),
    )
    # A charge can overflow the decimal type. The mismatch is then so large that a double suffices.
    charges = amounts.selectExpr("*", "try_multiply(net, taxed) AS charge")
    item_totals = aggregate_by_key(
        charges,
        "orderkey",
        *agg_exprs(
            item_count="count(*)",
            readable="count(net, taxed) = count(*)",
            exact="IF(count(charge) = count(*), try_sum(charge), NULL)",
            rough="sum(CAST(net AS DOUBLE) * taxed)",
        ),
    )
    order_totals = orders.distinct().select(
        "orderkey", EXACT.read("totalprice").alias("totalprice")
    )
    joined_df = (
        order_totals.join(item_totals, "orderkey", "left")
        .filter("totalprice IS NOT NULL AND readable IS NOT false")
        .withColumns(
            {
                "item_count": expr("coalesce(item_count, 0)"),
                "exact": expr("IF(item_count IS NULL, 0, exact)"),
            }
        )
    )
    is_mismatch = "exact IS NULL OR abs(totalprice - exact) > 0.01 * item_count"
    return joined_df.filter(is_mismatch).selectExpr(
        "orderkey",
        "CAST(totalprice AS DOUBLE) AS totalprice",
        "item_count",
        "coalesce(CAST(exact AS DOUBLE), rough) AS items_total",
        "coalesce(CAST(totalprice - exact AS DOUBLE), totalprice - rough) AS difference",
    )


def compare_with_warehouse(warehouse: DataFrame, orders: DataFrame) -> DataFrame:
    """Diff `orders` against the warehouse, labeling each order key added, removed, amended or same.

    A key is unchanged if both sides have the same set of (date, total, priority) values.
    """
    compare_cols = ("orderkey", "orderdate", "totalprice", "orderpriority")
    existing_df = warehouse.selectExpr(*compare_cols, "true AS is_old")
    incoming_df = orders.select(
        col("orderkey").cast("double"),
        DATE.read("orderdate"),
        NUMBER.read("totalprice"),
        "orderpriority",
        lit(False),
    )
    variants = existing_df.union(incoming_df).groupBy(*compare_cols)
    variant_counts = variants.agg(
        *agg_exprs(old="count_if(is_old)", new="count_if(NOT is_old)")
    )
    change_type_sql = """
        CASE WHEN sum(old) = 0 THEN 'added'
             WHEN sum(new) = 0 THEN 'removed'
             WHEN bool_and(old > 0 AND new > 0) THEN 'same'
             ELSE 'amended' END
    """
    aggregates = agg_exprs(
        change=change_type_sql, old_rows="sum(old)", new_rows="sum(new)"
    )
    return variant_counts.groupBy("orderkey").agg(*aggregates)
