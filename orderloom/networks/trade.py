"""Supplier and trade networks built from offers and orders."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from orderloom.networks.components import connected_components
from orderloom.networks.pagerank import pagerank
from orderloom.operators.grouping import aggregate_by_key
from orderloom.operators.rows import agg_exprs
from orderloom.runtime.scratch import materialize


def supplier_networks(offers: DataFrame) -> DataFrame:
    """Assign each supplier to a network: its connected component in the shared-product graph.

    Each product's suppliers are linked only to the one with the lowest key. This gives the same
    components as linking all pairs, with one edge per offer. Each product is counted once, under
    that same supplier.
    """
    valid_offers = offers.select("partkey", "suppkey").dropna()
    min_suppliers = aggregate_by_key(
        valid_offers, "partkey", F.min("suppkey").alias("leader")
    )
    edges = (
        valid_offers.distinct()
        .join(min_suppliers, "partkey")
        .groupBy("suppkey", "leader")
        .count()
    )
    edges = materialize(edges, "supplier-links")

    roots = connected_components(edges.select("suppkey", "leader")).toDF(
        "suppkey", "root"
    )
    suppliers = edges.groupBy("suppkey").agg(
        expr("sum(IF(suppkey = leader, count, 0)) AS led")
    )
    members = suppliers.join(roots, "suppkey", "left").selectExpr(
        "suppkey", "coalesce(root, suppkey) AS network_id", "led"
    )
    size_aggs = agg_exprs(network_suppliers="count(*)", network_products="sum(led)")
    return members.join(
        aggregate_by_key(members, "network_id", *size_aggs), "network_id"
    ).select("suppkey", "network_id", "network_suppliers", "network_products")


def trade_rank(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Compute PageRank for customers and suppliers, weighting edges by shared order count."""
    order_customers = orders.select("orderkey", "custkey").dropna().distinct()
    order_suppliers = items.select("orderkey", "suppkey").dropna().distinct()
    counts = (
        order_customers.join(order_suppliers, "orderkey")
        .groupBy("custkey", "suppkey")
        .count()
    )
    edges = counts.selectExpr(
        "struct(false AS sells, custkey AS key)",
        "struct(true AS sells, suppkey AS key)",
        "count",
    )
    return pagerank(edges).selectExpr(
        "IF(node.sells, 'supplier', 'customer') AS party_type",
        "node.key AS party_key",
        "degree AS partners",
        "score",
    )
