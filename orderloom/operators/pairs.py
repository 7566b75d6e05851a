"""Exact co-occurrence counts for pairs of members that share groups."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array_union,
    col,
    collect_list,
    count,
    desc,
    expr,
    greatest,
    least,
    lit,
    row_number,
)

from orderloom.operators.grouping import aggregate_by_key
from orderloom.runtime.scratch import materialize

DEFAULT_TILE_SIZE = 64


def frequent_pairs(
    memberships: DataFrame, min_groups: int, tile_size: int = DEFAULT_TILE_SIZE
) -> DataFrame:
    """Return member pairs `a` < `b` sharing at least `min_groups` groups, counted in `shared`.

    `memberships` must contain distinct, non-null (group, member) rows, and is read several times.

    To avoid expanding a large group into all its pairs, each member skips its `min_groups - 1`
    largest groups, as in the prefix filter of set-similarity joins (Chaudhuri et al., ICDE 2006).
    This empties the largest groups and reduces the others to their most frequent members, while
    every qualifying pair still co-occurs at least once. The skipped groups are then added to the
    count by lookup, only for candidate pairs that can still reach the threshold.
    """
    memberships = memberships.toDF("group_id", "member")
    large_groups = _group_sizes(memberships).filter(col("size") > tile_size)
    large_memberships = materialize(
        memberships.join(large_groups, "group_id"), "large-groups"
    )
    small_memberships = memberships.join(
        aggregate_by_key(large_memberships, "group_id"), "group_id", "left_anti"
    )

    size_desc_window = Window.partitionBy("member").orderBy(desc("size"), "group_id")
    ranked = large_memberships.withColumn("rank", row_number().over(size_desc_window))
    skipped = ranked.filter(col("rank") < min_groups).select("group_id", "member")
    large_memberships = large_memberships.drop("size")
    filtered = large_memberships.join(skipped, ["group_id", "member"], "left_anti")

    tiled = filtered.join(_group_sizes(filtered), "group_id").selectExpr(
        "group_id", "member", f"CAST(ceil(size / {tile_size}) AS INT) AS tiles"
    )
    pair_counts = _count_cooccurrences(
        tiled.unionByName(small_memberships.withColumn("tiles", lit(1)))
    )
    return _add_skipped_group_counts(
        pair_counts, skipped, large_memberships, min_groups
    )


def _group_sizes(memberships: DataFrame) -> DataFrame:
    return aggregate_by_key(memberships, "group_id", count("*").alias("size"))


def _count_cooccurrences(memberships: DataFrame) -> DataFrame:
    """Count co-occurrences by pairs of tiles, so that no task holds an entire large group."""
    replicated = memberships.selectExpr(
        "group_id",
        "member",
        "CAST(pmod(xxhash64(member), tiles) AS INT) AS tile",
        "explode(sequence(0, tiles - 1)) AS facing",
    )
    tile_pairs = replicated.groupBy(
        "group_id", least("tile", "facing"), greatest("tile", "facing")
    ).agg(
        expr("collect_list(member) FILTER (WHERE tile <= facing) AS near"),
        expr("collect_list(member) FILTER (WHERE tile >= facing) AS far"),
        expr("bool_or(tile != facing) AS two_tiles"),
    )
    cooccurrences = (
        tile_pairs.selectExpr("two_tiles", "far", "explode(near) AS x")
        .selectExpr("two_tiles", "x", "explode(far) AS y")
        .filter("two_tiles OR x < y")
    )
    pairs = cooccurrences.selectExpr("least(x, y) AS a", "greatest(x, y) AS b")
    return pairs.groupBy("a", "b").agg(count("*").alias("met"))


def _add_skipped_group_counts(
    pair_counts: DataFrame,
    skipped: DataFrame,
    large_memberships: DataFrame,
    min_groups: int,
) -> DataFrame:
    skipped_groups = aggregate_by_key(
        skipped, "member", collect_list("group_id").alias("missed")
    )
    candidates = (
        pair_counts.join(skipped_groups.toDF("a", "missed_a"), "a", "left")
        .join(skipped_groups.toDF("b", "missed_b"), "b", "left")
        .withColumn("missed", array_union("missed_a", "missed_b"))
        .withColumn(
            "most", expr("IF(missed IS NULL, 0, least(size(missed_a), size(missed_b)))")
        )
        .filter(f"met + most >= {min_groups}")
    )
    # One member of the pair is known to be in each skipped group; only the other needs a lookup.
    probes = candidates.selectExpr("*", "explode_outer(missed) AS group_id").withColumn(
        "member", expr("IF(array_contains(missed_a, group_id), b, a)")
    )
    joined = probes.join(
        large_memberships.withColumn("found", lit(True)), ["group_id", "member"], "left"
    )
    total_counts = joined.groupBy("a", "b").agg(
        expr("max(met) + count(found) AS shared")
    )
    return total_counts.filter(col("shared") >= min_groups)
