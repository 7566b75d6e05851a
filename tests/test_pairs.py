import random
from collections import Counter
from itertools import combinations

import pytest

from orderloom.operators.pairs import frequent_pairs


@pytest.mark.parametrize(
    "min_groups, tile_size", [(1, 4), (2, 4), (3, 2), (3, 6), (4, 100)]
)
def test_pair_counts_match_brute_force(spark, min_groups, tile_size):
    rng = random.Random(tile_size)
    groups = [
        rng.sample(range(30), rng.choice([1, 2, 3, 5, 12, 12, 25])) for _ in range(25)
    ]
    rows = [
        (group_id, member) for group_id, group in enumerate(groups) for member in group
    ]

    actual = frequent_pairs(
        spark.createDataFrame(rows, "g int, m int"), min_groups, tile_size
    )

    counts = Counter(
        pair for group in groups for pair in combinations(sorted(group), 2)
    )
    expected = [(*pair, count) for pair, count in counts.items() if count >= min_groups]
    assert sorted(actual.collect()) == sorted(expected)


def test_large_groups_are_counted_without_enumerating_all_pairs(spark):
    large_groups = spark.range(400_000).selectExpr(
        "id DIV 200000 AS g", "id % 200000 AS m"
    )
    small_group = spark.createDataFrame([(7, 1), (7, 2), (7, -1)], "g long, m long")
    assert frequent_pairs(large_groups.union(small_group), min_groups=3).collect() == [
        (1, 2, 3)
    ]
