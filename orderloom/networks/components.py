"""Connected components by alternating star contraction (Kiveris et al., SoCC 2014).

Each step rewires edges towards smaller node ids, preserving connectivity without adding edges,
until each component is a star around its smallest node. In practice, paths shrink by a constant
factor per iteration. No step collects adjacency lists, so high-degree nodes need no special case.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or

from orderloom.operators.grouping import aggregate_by_key
from orderloom.runtime.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` to its component's `root`, given undirected `edges` as two non-null columns.

    The root is the smallest node in the component. Root nodes get no row of their own.
    """
    edges = (
        edges.toDF("one", "other")
        .selectExpr("greatest(one, other) AS high", "least(one, other) AS low")
        .filter("high != low")
    )
    edges = materialize(edges.distinct(), "edges")
    while True:
        edges = materialize(_small_star(_large_star(edges)), "edges")
        if edges.filter("moved").isEmpty():
            return edges.selectExpr("high AS node", "low AS root")


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return aggregate_by_key(edges, "high", F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of its neighbourhood."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    return edges.join(min_neighbours, "low", "left").selectExpr(
        "high", "coalesce(lowest, low) AS low", "lowest IS NOT NULL AS moved"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node and its smaller neighbours to the minimum of its neighbourhood."""
    rewired = edges.join(_min_neighbours(edges), "high").selectExpr(
        "IF(low = lowest, high, low) AS high",
        "lowest AS low",
        "moved OR low != lowest AS moved",
    )
    return rewired.groupBy("high", "low").agg(bool_or("moved").alias("moved"))
