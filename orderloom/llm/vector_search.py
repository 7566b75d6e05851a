"""Exact top-k inner product search over a distributed M-tree.

The root page is small and broadcast. Each root entry covers a *region* of the vectors, which is
hash-partitioned into bounded shards. Each shard has a subtree, stored as one table row per entry. A
query first searches one shard of its highest-scoring region. The resulting k-th score is a lower
bound, used to skip regions by their covering radius and to prune the search of remaining shards.
"""

import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    col,
    count,
    desc,
    expr,
    floor,
    forall,
    format_string,
    inline,
    lit,
    pmod,
    raise_error,
    row_number,
    transform,
    when,
    xxhash64,
)

from orderloom.llm.arrays import sizes_to_offsets, concat_ranges
from orderloom.llm.corpus import broadcast, deduplicate_by_key, store
from orderloom.llm.mtree import MTree, build_tree, search_tree

# Below this squared norm, inner products cannot overflow int64.
_MAX_SQUARED_NORM = 2.0**62
_MAX_REGIONS = 1024
_BATCH_SIZE = 512
_SHARD_COLUMNS = ["region", "shard"]


class VectorIndex(NamedTuple):
    """The `root` page, with one row per region, and the `entries` of all descendant pages."""

    root: pa.Table
    entries: DataFrame


def quantize(embeddings: DataFrame, scale: int) -> DataFrame:
    """Quantize each `embedding` to an integer `vector` of floor(scale * x), keyed by `vec_id`.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Duplicate
    ids keep their lowest vector. The job fails if a vector's norm is too large for exact 64-bit
    scores.
    """
    is_finite = forall("embedding", lambda x: F.abs(x.cast("double")) < math.inf)
    valid_df = embeddings.filter(is_finite).select(
        col("vec_id").cast("long"), "embedding"
    )
    vector = transform("embedding", lambda x: floor(x.cast("double") * scale))
    sq_norm = aggregate(
        "embedding", lit(0.0), lambda acc, x: acc + F.pow(x, 2) * scale**2
    )
    error = raise_error(
        format_string("Vector %d is too long for exact scores", "vec_id")
    )
    return deduplicate_by_key(valid_df, "vec_id", "embedding").select(
        "vec_id",
        when(sq_norm < _MAX_SQUARED_NORM, vector).otherwise(error).alias("vector"),
    )


def build_index(
    vectors: DataFrame, shard_size: int = 4096, page_size: int = 32
) -> VectorIndex:
    """Build an M-tree index from the `vec_id` and integer `vector` columns.

    The root's routing vectors are a deterministic sample of at most 1024 vectors. They affect only
    pruning efficiency, not search results.
    """
    if page_size < 2:
        raise ValueError("A page must hold at least two entries")
    vectors = vectors.select("vec_id", "vector")
    num_regions = min(math.ceil(vectors.count() / shard_size), _MAX_REGIONS)
    pivots = vectors.orderBy(xxhash64("vec_id")).limit(num_regions).toArrow()["vector"]
    assigned = store(
        _assign_nearest_region(vectors, pivots.combine_chunks()), "regions"
    )
    summary = assigned.groupBy("region").agg(
        F.max("distance").alias("radius"),
        F.max("norm").alias("longest"),
        ceil(count("*") / shard_size).alias("shards"),
    )
    summary = store(summary, "root-page")

    def build_subtree(shard):
        shard = shard.sort_by("vec_id")
        tree = build_tree(
            shard["vec_id"].to_numpy(), *_to_padded_matrices(shard["vector"]), page_size
        )
        offsets = np.arange(len(tree.page) + 1) * tree.vector.shape[1]
        columns = tree._replace(
            vector=pa.ListArray.from_arrays(offsets, tree.vector.ravel())
        )
        keys = {
            name: np.full(len(tree.page), shard[name][0].as_py())
            for name in _SHARD_COLUMNS
        }
        return pa.table(keys | columns._asdict())

    sharded = assigned.join(F.broadcast(summary), "region").withColumn(
        "shard", _hash_partition("shards")
    )
    entries = (
        sharded.select(*_SHARD_COLUMNS, "vec_id", "vector")
        .groupBy(*_SHARD_COLUMNS)
        .applyInArrow(
            build_subtree,
            "region long, shard long, page long, child long, radius double, to_parent double, "
            "vec_id long, vector array<long>",
        )
    )
    root = summary.toArrow()
    root = root.append_column("vector", pivots.take(root["region"]))
    return VectorIndex(root, store(entries, "m-trees"))


def top_k(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    exclude_self: bool = True,
    block_size: int = 4096,
) -> DataFrame:
    """Return each query's top `k` inner products as `query_id`, `rank`, `vec_id` and `score`.

    `queries` must have a unique `vec_id` and a `vector`. Ties go to the smaller `vec_id`, and a
    query with fewer than `k` candidates returns all of them. `exclude_self` skips the entry with
    the query's own id. Shorter vectors are zero-padded. Each task searches one shard for up to
    roughly `block_size` queries.
    """
    if k < 1:
        raise ValueError("k must be positive")
    queries = queries.select("vec_id", "vector")
    initial_routes = visits(
        index, queries.withColumn("floor", lit(None).cast("long")), opening=True
    )
    initial_hits = store(
        _search_shards(index, initial_routes, k, exclude_self, block_size),
        "first-finds",
    )

    kth_score = when(count("*") == k, F.min("score")).alias("floor")
    lower_bounds = initial_hits.groupBy(col("query_id").alias("vec_id")).agg(kth_score)
    remaining_routes = visits(
        index, queries.join(lower_bounds, "vec_id", "left"), opening=False
    )

    window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return (
        initial_hits.union(
            _search_shards(index, remaining_routes, k, exclude_self, block_size)
        )
        .select("query_id", row_number().over(window).alias("rank"), "vec_id", "score")
        .filter(col("rank") <= k)
    )


def visits(index: VectorIndex, queries: DataFrame, opening: bool) -> DataFrame:
    """Route each query to its first shard if `opening`, else to others that could reach `floor`."""
    root_bc = broadcast(queries.sparkSession, index.root)

    def route_batches(batches):
        for batch in _split_batches(batches) if len(root_bc.value) else ():
            yield batch.append_column(
                "stops", _route_queries(batch, root_bc.value, opening)
            )

    routed = queries.select("vec_id", "vector", "floor").mapInArrow(
        route_batches,
        "vec_id long, vector array<long>, floor long, "
        "stops array<struct<region:long,first:long,last:long>>",
    )
    shard_ranges = store(routed, "routes").select(
        "vec_id", "vector", "floor", inline("stops")
    )
    return shard_ranges.filter("first <= last").selectExpr(
        "vec_id", "vector", "floor", "region", "explode(sequence(first, last)) AS shard"
    )


def _route_queries(queries: pa.RecordBatch, root: pa.Table, opening: bool) -> pa.Array:
    """Return the regions and shard ranges to search for each query."""
    query_vectors, pivots = _to_padded_matrices(
        queries["vector"], root["vector"], dtype=float
    )
    norms = np.linalg.norm(query_vectors, axis=1)[:, None]
    products = query_vectors @ pivots.T
    is_best = np.arange(len(root)) == products.argmax(axis=1)[:, None]
    if opening:
        mask, first, last = is_best, *np.zeros((2, len(queries)), np.int64)
    else:
        radius = root["radius"].to_numpy()
        max_norm = root["longest"].to_numpy()
        upper_bound = np.minimum(products + norms * radius, norms * max_norm)
        tolerance = 1e-6 * norms * (max_norm + radius)
        mask = ~(
            upper_bound + tolerance
            < queries["floor"].to_numpy(zero_copy_only=False)[:, None]
        )
        first = is_best[mask].astype(np.int64)
        last = root["shards"].to_numpy()[mask.nonzero()[1]] - 1
    columns = [root["region"].to_numpy()[mask.nonzero()[1]], first, last]
    shard_ranges = pa.StructArray.from_arrays(columns, ["region", "first", "last"])
    return pa.ListArray.from_arrays(sizes_to_offsets(mask.sum(axis=1)), shard_ranges)


def _assign_nearest_region(vectors: DataFrame, pivots: pa.Array) -> DataFrame:
    pivots_bc = broadcast(vectors.sparkSession, pivots)

    def assign_regions(batches):
        for batch in _split_batches(batches):
            points, centres = _to_padded_matrices(
                batch["vector"], pivots_bc.value, dtype=float
            )
            region = (points @ centres.T - (centres**2).sum(axis=1) / 2).argmax(axis=1)
            norms = (
                np.linalg.norm(x, axis=1) for x in (points - centres[region], points)
            )
            names = ["vec_id", "vector", "region", "distance", "norm"]
            yield pa.record_batch([*batch.columns, region, *norms], names)

    schema = (
        "vec_id long, vector array<long>, region long, distance double, norm double"
    )
    return vectors.mapInArrow(assign_regions, schema)


def _search_shards(
    index: VectorIndex, routes: DataFrame, k: int, exclude_self: bool, block_size: int
) -> DataFrame:
    """Return the top k hits per query and shard. Each shard is replicated once per query block."""
    blocks = routes.groupBy(*_SHARD_COLUMNS).agg(
        ceil(count("*") / block_size).alias("blocks")
    )
    blocks = store(blocks, "query-blocks")
    block_ids = expr("explode(sequence(0L, blocks - 1))")
    trees = (
        index.entries.join(blocks, _SHARD_COLUMNS)
        .withColumn("block", block_ids)
        .drop("blocks")
    )
    queries = (
        routes.join(blocks, _SHARD_COLUMNS)
        .withColumn("block", _hash_partition("blocks"))
        .drop("blocks")
    )

    def search_shard(entries, block):
        entries = entries.sort_by("page")
        vectors, query_vectors = _to_padded_matrices(entries["vector"], block["vector"])
        tree = MTree(
            *(entries[name].to_numpy() for name in MTree._fields[:-1]), vectors
        )
        ids = block["vec_id"].to_numpy()
        lower_bounds = np.fmax(block["floor"].to_numpy(), -np.inf)
        results = []
        for indices in np.array_split(
            np.arange(len(ids)), math.ceil(len(ids) / _BATCH_SIZE)
        ):
            excluded_ids = ids[indices] if exclude_self else None
            hits = search_tree(
                tree, query_vectors[indices], excluded_ids, k, lower_bounds[indices]
            )
            results.append(
                np.stack([ids[indices][hits.query], hits.vec_id, hits.score])
            )
        return pa.table(
            list(np.concatenate(results, axis=1)), names=["query_id", "vec_id", "score"]
        )

    cogrouped = trees.groupBy(*_SHARD_COLUMNS, "block").cogroup(
        queries.groupBy(*_SHARD_COLUMNS, "block")
    )
    return cogrouped.applyInArrow(
        search_shard, "query_id long, vec_id long, score long"
    )


def _hash_partition(num_partitions_col: str) -> Column:
    return pmod(xxhash64("vec_id"), col(num_partitions_col))


def _split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from pa.table(batch).to_batches(_BATCH_SIZE)


def _to_padded_matrices(
    *columns: pa.Array | pa.ChunkedArray, dtype=np.int64
) -> list[np.ndarray]:
    """Convert vector columns to matrices, zero-padded to the same width."""
    lengths = [pc.list_value_length(column).to_numpy() for column in columns]
    width = max(col_lengths.max(initial=0) for col_lengths in lengths)
    matrices = [np.zeros((len(column), width), dtype) for column in columns]
    for matrix, column, sizes in zip(matrices, columns, lengths):
        matrix.ravel()[concat_ranges(np.arange(len(column)) * width, sizes)] = (
            pc.list_flatten(column)
        )
    return matrices
