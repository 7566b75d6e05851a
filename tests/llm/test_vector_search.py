import math

import numpy as np
import pyarrow as pa
import pytest

from orderloom.llm.mtree import NO_CHILD, build_tree, search_tree
from orderloom.llm.vector_search import build_index, quantize, top_k, visits


def embeddings(spark, rows):
    ids, vectors = zip(*rows) if rows else ((), ())
    columns = [pa.array(ids, pa.int64()), pa.array(vectors, pa.list_(pa.float32()))]
    extra_columns = [pa.array(["useless"] * len(ids), pa.string())] * 3
    names = ["vec_id", "embedding", "vector", "shard", "score"]
    return spark.createDataFrame(pa.table(columns + extra_columns, names=names))


def search(spark, rows, **index_options):
    vectors_df = quantize(embeddings(spark, rows), 256)
    result_df = top_k(
        build_index(vectors_df, **index_options),
        vectors_df.filter("vec_id % 20 = 0"),
        5,
        block_size=9,
    )
    return sorted(map(tuple, result_df.collect()))


def brute_force(vectors):
    quantized = {
        vec_id: [math.floor(256 * x) for x in vector]
        for vec_id, vector in vectors.items()
    }
    results = []
    for query_id in sorted(vec_id for vec_id in quantized if vec_id % 20 == 0):
        scores = {
            vec_id: sum(a * b for a, b in zip(quantized[query_id], quantized[vec_id]))
            for vec_id in quantized
        }
        top_ids = sorted(
            set(quantized) - {query_id}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )[:5]
        results += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, start=1)
        ]
    return results


@pytest.mark.parametrize("sizes", [{}, {"shard_size": 150, "page_size": 4}])
def test_top_k_matches_brute_force(spark, sizes):
    rng = np.random.default_rng(3)
    random_points = rng.normal(size=(400, 6)) * rng.uniform(0.01, 3, (400, 1))
    tied_points = rng.integers(-1, 2, (100, 6))
    points = [
        *random_points.astype(np.float32).tolist(),
        *tied_points.tolist(),
        *[[3.0] * 6] * 250,
    ]
    vectors = dict(enumerate([[0.0] * 6, [], [9.0, -9.0], *points], start=-40))
    invalid_vector_rows = [
        (1000, None),
        (1020, [1.0, None]),
        (1040, [math.nan]),
        (1060, [-math.inf]),
    ]
    invalid_id_rows = [(5, vectors[5]), (6, [99.0] * 6), (None, [99.0] * 6)]
    assert search(
        spark, [*vectors.items(), *invalid_vector_rows, *invalid_id_rows], **sizes
    ) == brute_force(vectors)


def test_returns_all_candidates_when_fewer_than_k(spark):
    assert search(spark, [(0, [1.0]), (1, [-1.0])]) == [(0, 1, 1, -65536)]
    assert search(spark, [(0, [1.0])]) == []
    assert search(spark, []) == []


def test_rejects_vectors_whose_scores_would_overflow(spark):
    with pytest.raises(Exception, match="Vector 7 is too long"):
        search(spark, [(7, [1e30])])


def test_search_prunes_regions_below_score_threshold(spark):
    rng = np.random.default_rng(5)
    points = np.repeat(np.eye(8), 100, axis=0) + rng.normal(0, 0.02, (800, 8))
    vectors = dict(enumerate(points.astype(np.float32).tolist()))
    assert search(spark, list(vectors.items()), shard_size=16) == brute_force(vectors)

    quantized_df = quantize(embeddings(spark, list(vectors.items())), 256)
    index = build_index(quantized_df, shard_size=16)
    queries_df = quantized_df.selectExpr("*", "60000L AS floor")
    num_shards = index.entries.select("region", "shard").distinct().count()
    assert visits(index, queries_df, opening=False).count() < 0.25 * 800 * num_shards


def test_pruning_skips_most_dot_products_for_clustered_vectors():
    rng = np.random.default_rng(4)
    vectors = np.repeat(rng.integers(-900, 900, (40, 16)), 100, 0) + rng.integers(
        -9, 9, (4000, 16)
    )
    tree = build_tree(np.arange(4000), vectors, page_size=32)
    assert np.bincount(tree.page).max() <= 32
    assert sorted(tree.vec_id[tree.child == NO_CHILD]) == list(range(4000))

    result = search_tree(tree, vectors[::100], None, k=3)
    assert (result.score == -np.sort(-vectors[::100] @ vectors.T)[:, :3].ravel()).all()
    assert result.computed < 0.1 * 40 * 4000
