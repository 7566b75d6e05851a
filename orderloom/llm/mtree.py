"""Per-shard M-tree (Ciaccia, Patella and Zezula, 1997) for integer maximum inner product search.

An extra coordinate maps the shard's vectors onto a sphere and is zero for queries. In that space, a
higher inner product is equivalent to a shorter distance, so the triangle inequality applies.
Distances are only used for pruning, with a rounding tolerance. Scores are compared as integers.
"""

from typing import NamedTuple

import numpy as np

from orderloom.llm.arrays import changes, sizes_to_offsets, concat_ranges

NO_CHILD = -1
_NO_SCORE = np.iinfo(np.int64).min
_NO_ID = np.iinfo(np.int64).max


class MTree(NamedTuple):
    """Tree entries sorted by `page`, where page 0 is the root.

    A routing entry points to a `child` page, and its entire subtree lies within its `radius`.
    `to_parent` is an entry's distance from the routing entry of its page.
    """

    page: np.ndarray
    child: np.ndarray
    radius: np.ndarray
    to_parent: np.ndarray
    vec_id: np.ndarray
    vector: np.ndarray


class SearchResult(NamedTuple):
    """The top-k entries by query row index, and the total number of inner products computed."""

    query: np.ndarray
    vec_id: np.ndarray
    score: np.ndarray
    computed: int


def build_tree(ids: np.ndarray, vectors: np.ndarray, page_size: int) -> MTree:
    """Bulk-load a tree, splitting rows around far-apart routing vectors until they fit a page."""
    squared_norms = _inner_products(vectors, vectors)
    points = np.column_stack([vectors, np.sqrt(squared_norms.max() - squared_norms)])
    pages = []
    pending = [(np.arange(len(ids)), np.zeros(len(ids)))]
    for page_id, (rows, to_parent) in enumerate(pending):
        child = np.full(len(rows), NO_CHILD)
        radius = np.zeros(len(rows))
        if len(rows) > page_size:
            fan_out = min(page_size, -(-len(rows) // page_size) + 1)
            centers, nearest, distance = _split_farthest_first(points[rows], fan_out)
            cluster_masks = [nearest == center for center in centers]
            child = len(pending) + np.arange(len(cluster_masks))
            radius = np.array([distance[mask].max() for mask in cluster_masks])
            pending.extend((rows[mask], distance[mask]) for mask in cluster_masks)
            rows, to_parent = rows[centers], to_parent[centers]
        pages.append((np.full(len(rows), page_id), child, radius, to_parent, rows))
    *columns, rows = map(np.concatenate, zip(*pages))
    return MTree(*columns, ids[rows], vectors[rows])


def _split_farthest_first(
    points: np.ndarray, n_centers: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return farthest-first centers, each point's nearest center, and its distance to it."""
    nearest = np.zeros(len(points), np.int64)
    distance = np.full(len(points), np.inf)
    for _ in range(n_centers):
        center = distance.argmax()
        center_dist = np.linalg.norm(points - points[center], axis=1)
        nearest[center_dist < distance] = center
        distance = np.minimum(distance, center_dist)
    if not nearest.any():
        # Identical points cannot be split by distance, so assign them round-robin.
        nearest = np.arange(len(points)) % n_centers
    return np.unique(nearest), nearest, distance


def search_tree(
    tree: MTree,
    queries: np.ndarray,
    query_ids: np.ndarray | None,
    k: int,
    min_scores=-np.inf,
) -> SearchResult:
    """Run a best-first top-k search for all queries in lockstep, each with its own priority queue.

    Ties are broken by the smaller id. Self-matches are excluded using `query_ids`. `min_scores` are
    scores each query has already reached k times elsewhere, so lower-scoring entries can be pruned.
    """
    starts = sizes_to_offsets(np.bincount(tree.page))
    # The squared distance is `sq_norm_sum - 2 * score`.
    sq_norm_sum = _inner_products(queries, queries) + float(
        _inner_products(tree.vector, tree.vector).max()
    )
    tolerance = 1e-6 * np.sqrt(sq_norm_sum)
    best_scores = np.full((len(queries), k), _NO_SCORE)
    best_ids = np.full((len(queries), k), _NO_ID)
    search_radius = np.minimum(
        np.sqrt(np.maximum(sq_norm_sum - 2.0 * min_scores, 0)) + tolerance,
        np.finfo(float).max,
    )
    # Per query and queued page: a lower bound on distance, and the distance to its routing entry.
    queue = np.full((len(queries), len(starts) - 1), np.inf)
    routing_dist = np.zeros(queue.shape)
    queue[:, 0] = 0

    active, n_computed = np.arange(len(queries)), 0
    while len(active):
        pages = queue.argmin(axis=1)[active]
        in_range = queue[active, pages] <= search_radius[active]
        active, pages = active[in_range], pages[in_range]
        queue[active, pages] = np.inf

        sizes = starts[pages + 1] - starts[pages]
        query = np.repeat(active, sizes)
        entry = concat_ranges(starts[pages], sizes)
        lower_bound = np.abs(
            np.repeat(routing_dist[active, pages], sizes) - tree.to_parent[entry]
        )
        is_candidate = lower_bound - tree.radius[entry] <= search_radius[query]
        query = query[is_candidate]
        entry = entry[is_candidate]
        scores = _inner_products(queries[query], tree.vector[entry])
        n_computed += len(scores)

        is_routing = tree.child[entry] != NO_CHILD
        idx = query[is_routing], tree.child[entry[is_routing]]
        routing_dist[idx] = np.sqrt(
            np.maximum(sq_norm_sum[idx[0]] - 2.0 * scores[is_routing], 0)
        )
        queue[idx] = routing_dist[idx] - tree.radius[entry[is_routing]]

        ids = tree.vec_id[entry]
        kth_score = best_scores[query, -1]
        better = ~is_routing & (
            (scores > kth_score) | (scores == kth_score) & (ids < best_ids[query, -1])
        )
        if query_ids is not None:
            better &= ids != query_ids[query]
        updated = _merge_top_k(
            best_scores, best_ids, query[better], scores[better], ids[better]
        )
        full = updated[best_scores[updated, -1] != _NO_SCORE]
        kth_dist = np.sqrt(
            np.maximum(sq_norm_sum[full] - 2.0 * best_scores[full, -1], 0)
        )
        search_radius[full] = np.minimum(
            search_radius[full], kth_dist + tolerance[full]
        )

    filled = best_scores != _NO_SCORE
    return SearchResult(
        np.nonzero(filled)[0], best_ids[filled], best_scores[filled], n_computed
    )


def _merge_top_k(best_scores, best_ids, query, scores, ids) -> np.ndarray:
    """Merge candidates, sorted by query, into the top k in place and return the updated queries."""
    updated = query[changes(query)]
    k = best_scores.shape[1]
    query = np.concatenate([np.repeat(updated, k), query])
    scores = np.concatenate([best_scores[updated].ravel(), scores])
    ids = np.concatenate([best_ids[updated].ravel(), ids])
    order = np.lexsort((ids, ~scores, query))
    top_k = order[np.flatnonzero(changes(query[order]))[:, None] + np.arange(k)]
    best_scores[updated], best_ids[updated] = scores[top_k], ids[top_k]
    return updated


def _inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", left, right)
