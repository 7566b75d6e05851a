import pytest
from pyspark.errors import PySparkException

from orderloom.operators.grouping import first_per_key, last_per_key
from orderloom.operators.joins import enrich, lookup
from tests.comparing import rows_of


@pytest.fixture
def table(spark):
    return lambda rows, schema="key long, name string": spark.createDataFrame(
        rows, schema
    )


def test_enrich_uses_lowest_match_and_drops_join_key(table):
    joined = enrich(
        table([(1, "left")] * 2), table([(1, "b"), (1, "a"), (2, "c")]), "key"
    )
    assert joined.columns == ["name"]
    assert rows_of(joined) == [("a",), ("a",)]


def test_enrich_overwrites_shared_column_on_match_even_with_null(table):
    left = table([(1, "L"), (2, "M"), (None, "N")])
    right = table([(1, None), (None, "x")])
    joined = enrich(left, right, "key", keep_key=True, found_as="found")
    assert rows_of(joined) == [(1, None, True), (2, "M", False), (None, "N", False)]


def test_enrich_respects_order_by(table):
    right = table([(1, "a", 2), (1, "b", 1)], "key long, name string, rank int")
    assert rows_of(enrich(table([(1, "")]), right, "key", order_by=["rank"])) == [
        ("b", 1)
    ]


def test_composite_string_keys_match_exactly_per_column(table):
    left = table(
        [("1", "23"), ("01", "23"), ("12", "3"), ("", "")], "a string, b string"
    )
    right = table([("1", "23", "x"), ("", "", "y")], "a string, b string, name string")
    assert rows_of(enrich(left, right, ["a", "b"])) == [
        ("x",),
        ("y",),
        (None,),
        (None,),
    ]


def test_lookup_replaces_column_without_duplicating_rows(table):
    lookup_df = table([(1, "b"), (1, "a"), (2, None)])
    joined = lookup(table([(1, "old"), (2, "old")]), lookup_df, "key", "name")
    assert rows_of(joined) == [(1, "a"), (2, None)]


@pytest.mark.parametrize("key, named", [(42, "key = 42"), (None, "key = null")])
def test_lookup_raises_on_missing_key_even_if_column_is_unused(table, key, named):
    joined = lookup(table([(1, ""), (key, "")]), table([(1, "a")]), "key", "other")
    with pytest.raises(PySparkException, match=named):
        joined.count()


def test_lookup_can_flag_unmatched_rows(table):
    joined = lookup(
        table([(1, ""), (2, "")]), table([(1, None)]), "key", "name", "null", "found"
    )
    assert rows_of(joined) == [(1, None, True), (2, None, False)]


def test_lookup_validates_arguments(table):
    df = table([(1, "a")])
    with pytest.raises(ValueError, match="on_missing"):
        lookup(df, df, "key", "name", "ignore")
    with pytest.raises(ValueError, match="a key and a value"):
        lookup(df, df.select("key"), "key", "name")


@pytest.mark.parametrize("tasks", [1, 5])
def test_deduplication_keeps_one_whole_row_per_key_regardless_of_partitioning(
    table, tasks
):
    rows = [
        (1, "b", "a"),
        (1, "a", "z"),
        (None, "x", None),
        (None, None, "y"),
        (None, "", "a"),
    ]
    df = table(rows, "key long, first string, second string").repartition(tasks)
    deduplicated = first_per_key(df, "key", count_as="rows")
    assert rows_of(deduplicated) == [(1, "a", "z", 2), (None, None, "y", 3)]
    assert rows_of(last_per_key(df, "key", ["first"])) == [
        (1, "b", "a"),
        (None, "x", None),
    ]
