"""Weighted PageRank on an undirected graph."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, monotonically_increasing_id

from orderloom.operators.grouping import aggregate_by_key
from orderloom.operators.rows import agg_exprs
from orderloom.runtime.scratch import materialize

# Iterations in one plan reuse a single shuffle of the edges; lineage is truncated between plans.
_ITERATIONS_PER_PLAN = 10


def pagerank(
    links: DataFrame, iterations: int = 10, damping: float = 0.85
) -> DataFrame:
    """Compute the `degree` and PageRank `score` of each `node`.

    `links` has two node columns and a positive weight. Each link is undirected and must appear only
    once. Every node therefore has incoming and outgoing edges, and no score is lost to dangling
    nodes. Nodes may be of any type; the iterations use numeric surrogate ids.
    """
    links = materialize(links.toDF("one", "other", "weight"), "links")
    endpoints = links.selectExpr("explode(array(one, other)) AS node", "weight")
    nodes = endpoints.groupBy("node").agg(
        *agg_exprs(degree="count(*)", strength="sum(weight)")
    )
    nodes = materialize(nodes.withColumn("id", monotonically_increasing_id()), "nodes")
    edges = materialize(_numbered_edges(links, nodes), "edges").dropna()

    uniform_score = 1 / max(nodes.count(), 1)
    scores = nodes.select("id", lit(uniform_score).alias("score"))
    updated_score = lit((1 - damping) * uniform_score) + damping * expr(
        "sum(score * share)"
    )
    for iteration in range(iterations):
        if iteration and iteration % _ITERATIONS_PER_PLAN == 0:
            scores = materialize(scores, "scores")
        contributions = edges.join(scores.withColumnRenamed("id", "giver"), "giver")
        scores = aggregate_by_key(contributions, "id", updated_score.alias("score"))
    return nodes.join(scores, "id").select("node", "degree", "score")


def _numbered_edges(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """Emit two directed edges per link: source `giver`, target `id`, normalized weight `share`."""
    for side in ("one", "other"):
        attrs = nodes.selectExpr(
            f"node AS {side}", f"id AS {side}_id", f"strength AS {side}_strength"
        )
        links = links.join(attrs, side)
    return links.selectExpr("""stack(2,
            one_id, other_id, weight / one_strength,
            other_id, one_id, weight / other_strength) AS (giver, id, share)""")
