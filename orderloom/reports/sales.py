"""Revenue and margin reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, grouping_id, lit, posexplode_outer, trunc

from orderloom.operators.nesting import project_array_fields
from orderloom.operators.rows import agg_exprs, union_all
from orderloom.reports.items import REVENUE, explode_items
from orderloom.schemas.warehouse import ITEMS


def revenue_cube(nested_df: DataFrame) -> DataFrame:
    """Aggregate orders, items and revenue in a cube over month, customer region and segment.

    `level` is the grouping ID: 4 if month is rolled up, plus 2 for region and 1 for segment. Items
    are pre-aggregated at the finest grain, so the cube expands groups rather than item rows.
    """
    dimensions = ["order_month", "customer_region", "mktsegment"]
    items_df = nested_df.select(
        trunc("orderdate", "month").alias("order_month"),
        "customer_region",
        "mktsegment",
        "totalprice",
        posexplode_outer(
            project_array_fields(ITEMS, "extendedprice", "discount")
        ).alias("place", "item"),
    ).selectExpr("*", "item.*", "coalesce(place, 0) = 0 AS opens_order")
    measures = {
        "order_rows": "count_if(opens_order)",
        "totalprice": "sum(totalprice) FILTER (WHERE opens_order)",
        "item_rows": "count(place)",
        "revenue": f"sum({REVENUE})",
    }
    base_agg_df = items_df.groupBy(*dimensions).agg(*agg_exprs(**measures))
    level = grouping_id().cast("int").alias("level")
    cube_df = base_agg_df.cube(*dimensions).agg(
        level, *[F.sum(name).alias(name) for name in measures]
    )
    return cube_df.select("level", *dimensions, *measures)


def margin_rollup(nested_df: DataFrame) -> DataFrame:
    """Roll up revenue, cost and margin by brand (level 0), manufacturer (1) and grand total (2).

    Amounts include only items where both revenue and cost are non-null.
    """
    brand_cols = ["product_manufacture", "product_brand"]
    amount_cols = ["extendedprice", "discount", "quantity", "supplycost"]
    items_df = explode_items(nested_df, [], [*brand_cols, *amount_cols])
    amounts_df = items_df.selectExpr(
        *brand_cols, f"{REVENUE} AS earned", "quantity * supplycost AS spent"
    )
    measures = {
        "item_rows": "count(*)",
        "costed_items": "count(earned, spent)",
        "revenue": "sum(earned) FILTER (WHERE spent IS NOT NULL)",
        "cost": "sum(spent) FILTER (WHERE earned IS NOT NULL)",
    }
    brands_df = amounts_df.groupBy(*brand_cols).agg(*agg_exprs(**measures))
    sum_exprs = [F.sum(name).alias(name) for name in measures]
    # `rollup` would omit the grand total row when there are no items.
    level_dfs = [
        brands_df,
        brands_df.groupBy(brand_cols[0]).agg(*sum_exprs),
        brands_df.agg(*sum_exprs),
    ]
    rollup_df = union_all(
        df.withColumn("level", lit(level)) for level, df in enumerate(level_dfs)
    )
    filled_df = rollup_df.fillna(0, ["item_rows", "costed_items"])
    return filled_df.selectExpr(
        "level", *brand_cols, *measures, "revenue - cost AS margin"
    )


def trade_flows(nested_df: DataFrame) -> DataFrame:
    """Aggregate item count, revenue and mean transit time by supplier and customer nation.

    `supply_share` is each flow's share of the items bought by the customer nation.
    """
    item_fields = [
        "supplier_nation",
        "extendedprice",
        "discount",
        "shipdate",
        "receiptdate",
    ]
    flows_df = (
        explode_items(nested_df, ["customer_nation"], item_fields)
        .filter("supplier_nation IS NOT NULL AND customer_nation IS NOT NULL")
        .groupBy("supplier_nation", "customer_nation")
        .agg(
            *agg_exprs(
                item_rows="count(*)",
                revenue=f"sum({REVENUE})",
                mean_transit_days="avg(datediff(receiptdate, shipdate))",
            )
        )
    )
    nation_total = F.sum("item_rows").over(Window.partitionBy("customer_nation"))
    return flows_df.withColumn("supply_share", col("item_rows") / nation_total)
