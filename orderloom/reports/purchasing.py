"""Reports comparing demand with supplier offers. Amounts use exact decimal arithmetic."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from orderloom.functions.forms import DATE, EXACT
from orderloom.operators.grouping import aggregate_by_key
from orderloom.operators.rows import agg_exprs, select_with_pushdown_barrier
from orderloom.operators.windows import SlicedWindow

_OFFER_KEY = ["partkey", "suppkey"]


def allocate_stock(items: DataFrame, offers: DataFrame) -> DataFrame:
    """Allocate each supplier's stock of a product to open demand, earliest commit date first.

    Duplicate offers use the lowest stock. Earlier demand is computed as a running total, so even a
    best-selling product's allocation is distributed across many tasks.
    """
    open_items = select_with_pushdown_barrier(
        items.filter(
            "l_linestatus = 'O' AND partkey IS NOT NULL AND suppkey IS NOT NULL"
        ),
        *_OFFER_KEY,
        DATE.read("l_commitdate").alias("commitdate"),
        "orderkey",
        EXACT.read("l_quantity").alias("quantity"),
    ).filter("commitdate IS NOT NULL AND quantity > 0")
    priority_cols = ["commitdate", "orderkey"]
    demand = open_items.groupBy(*_OFFER_KEY, *priority_cols).agg(
        F.sum("quantity").alias("demand")
    )
    cumulative_demand = SlicedWindow(_OFFER_KEY, priority_cols).running_totals(
        demand, claimed=col("demand")
    )

    stock = aggregate_by_key(
        offers, _OFFER_KEY, F.min(EXACT.read("availqty")).alias("stock")
    )
    allocated = expr(
        "least(demand, greatest(coalesce(stock, 0) - (claimed - demand), 0))"
    )
    allocations = cumulative_demand.join(stock, _OFFER_KEY, "left").withColumn(
        "allocated", allocated
    )
    return allocations.selectExpr(
        *_OFFER_KEY,
        *priority_cols,
        "CAST(demand AS DOUBLE) AS demand",
        "CAST(allocated AS DOUBLE) AS allocated",
        "CAST(demand - allocated AS DOUBLE) AS shortfall",
    )


def cheapest_offer_savings(items: DataFrame, offers: DataFrame) -> DataFrame:
    """Find each product's cheapest supplier and the savings from buying all ordered units there.

    Items are pre-aggregated by product and supplier before the join with offers. Savings are the
    actual spend minus all units at the lowest cost, which takes one aggregation and no second join.
    """
    costs = (
        offers.filter("suppkey IS NOT NULL")
        .groupBy(*_OFFER_KEY)
        .agg(F.min(EXACT.read("supplycost")).alias("cost"))
        .filter("cost IS NOT NULL")
    )
    purchases = (
        select_with_pushdown_barrier(
            items, *_OFFER_KEY, EXACT.read("l_quantity").alias("quantity")
        )
        .groupBy(*_OFFER_KEY)
        .agg(*agg_exprs(rows="count(quantity)", units="sum(quantity)"))
    )
    products = costs.join(purchases, _OFFER_KEY, "left").groupBy("partkey")
    return products.agg(
        *agg_exprs(
            best_suppkey="min(struct(cost, suppkey)).suppkey",
            best_cost="CAST(min(cost) AS DOUBLE)",
            item_rows="coalesce(sum(rows), 0)",
            savings="CAST(coalesce(sum(units * cost) - sum(units) * min(cost), 0) AS DOUBLE)",
        )
    )
