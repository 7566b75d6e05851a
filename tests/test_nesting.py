import random

import pytest

from orderloom.operators.nesting import (
    cogroup,
    flatten,
    replace_array_with_size,
    nest,
    nest_owned,
)
from tests.comparing import rows_of


@pytest.mark.parametrize("nest", [nest, nest_owned])
def test_each_parent_row_gets_sorted_array_of_all_its_children(spark, nest):
    parents = spark.createDataFrame(
        [(key, "x") for key in (1, 1, 2, None)], "key int, kids string"
    )
    children = [(1, 10), (1, 2), (1, 2), (1, None), (3, 0), (None, 0)]
    nested = nest(
        parents, spark.createDataFrame(children, "key int, n int"), "key", "kids"
    )
    assert nested.schema.simpleString() == "struct<key:int,kids:array<struct<n:int>>>"
    matched_row = (1, [None, 2, 2, 10])
    assert rows_of(nested, "key", "kids.n") == [
        matched_row,
        matched_row,
        (2, []),
        (None, []),
    ]


def test_cogroup_keeps_keys_from_all_inputs(spark):
    inputs = {"a": [(1, 5), (1, 4)], "b": [(2, None)], "c": [(1, 7), (3, 8)]}
    dfs = {
        name: spark.createDataFrame(rows, "key int, n int")
        for name, rows in inputs.items()
    }
    assert rows_of(cogroup(dfs, "key"), "key", "a.n", "b.n", "c.n") == [
        (1, [4, 5], [], [7]),
        (2, [], [None], []),
        (3, [], [], [8]),
    ]


def test_flatten_restores_children_in_sorted_order(spark, many_tasks):
    rng = random.Random(7)
    # Key 1 has many children, key 2 has duplicate children, and key 3 has many parents but no child.
    parent_keys = [1, 1, 2, *[3] * 9, 4, 5]
    child_rows = [
        (rng.choice([1, 1, 1, 4, 6]), rng.choice([None, *range(9)])) for _ in range(40)
    ]
    child_rows += [(2, 0)] * 21
    parents = spark.createDataFrame([(key,) for key in parent_keys], "key int")
    children = spark.createDataFrame(child_rows, "key int, n int")

    nested = nest_owned(parents, children, "key", "kids")

    def get_children(key):
        return sorted(
            (n for k, n in child_rows if k == key), key=lambda n: (n is not None, n)
        )

    expected = [
        (k, *child)
        for k in parent_keys
        for child in list(enumerate(get_children(k))) or [(None, None)]
    ]
    assert rows_of(flatten(nested, "kids", "position")) == sorted(expected, key=repr)
    assert rows_of(replace_array_with_size(nested, "kids", "n")) == [
        (key, len(get_children(key))) for key in parent_keys
    ]
