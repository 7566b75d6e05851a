import random
from itertools import pairwise

import numpy as np
import pytest

from orderloom.networks.components import connected_components
from orderloom.networks.pagerank import pagerank


def test_paths_stars_and_cycles_each_form_one_component(spark, many_tasks):
    nodes = random.Random(2).sample(range(-500, 500), 700)
    path = nodes[:300]
    sorted_path = sorted(nodes[300:500])
    star = nodes[500:650]
    cycle = nodes[650:699]
    edges = [
        *pairwise(path),
        *pairwise(sorted_path),
        *[(star[0], node) for node in star] * 2,
        *pairwise([*cycle, cycle[0]]),
        (nodes[699], nodes[699]),
    ]
    roots = connected_components(spark.createDataFrame(edges, "a long, b long"))
    components = (path, sorted_path, star, cycle)
    expected = [
        (node, min(members))
        for members in components
        for node in members
        if node != min(members)
    ]
    assert sorted(roots.collect()) == sorted(expected)


def test_pagerank_matches_power_iteration(spark):
    edges = [(0, 1, 5), (0, 2, 1), (1, 2, 2), (2, 3, 1), (4, 5, 9)]
    weights = np.zeros((6, 6))
    for src, dst, weight in edges:
        weights[src, dst] = weights[dst, src] = weight
    scores = np.full(6, 1 / 6)
    for _ in range(7):
        scores = 0.15 / 6 + 0.85 * weights @ (scores / weights.sum(axis=0))

    ranked = sorted(pagerank(spark.createDataFrame(edges), iterations=7).collect())

    assert [row.degree for row in ranked] == [2, 2, 3, 1, 1, 1]
    assert [row.score for row in ranked] == pytest.approx(scores)
