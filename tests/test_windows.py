import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lag, lead, lit

from orderloom.catalog import sql_definition
from orderloom.operators.windows import SLICE, SlicedWindow
from orderloom.reports import queries
from tests.comparing import assert_matches_sql, rows_of


@pytest.mark.parametrize("partition_by", [["team"], []], ids=["grouped", "global"])
def test_sliced_window_matches_native_window(spark, many_tasks, partition_by):
    rng = random.Random(3)
    teams = [None, "hot", "hot", "hot", "a", "b", "c"]
    data = [
        (rng.choice(teams), position, rng.choice([None, 1, -4, 9]))
        for position in range(300)
    ]
    df = spark.createDataFrame(
        [*data, ("alone", None, 2)], "team string, place int, value int"
    )
    value = col("value")
    amount = coalesce("value", lit(0))

    window = SlicedWindow(partition_by, ["place"])
    sliced_df = window.slice(df)
    actual_df = window.compute(
        sliced_df, {"total": amount}, {"before": value}, {"after": value}
    )

    native_window = Window.partitionBy(*partition_by).orderBy("place")
    window_exprs = (F.sum(amount), lag(value), lead(value))
    expected_df = df.select("*", *[expr.over(native_window) for expr in window_exprs])
    assert rows_of(actual_df.drop(SLICE)) == rows_of(expected_df)
    assert sliced_df.filter("team = 'hot'").select(SLICE).distinct().count() >= 3


@pytest.mark.parametrize(
    "query",
    [
        queries.order_status_history,
        queries.stock_allocation,
        queries.product_revenue_classes,
        queries.supplier_scorecard,
    ],
)
def test_reports_match_sql_with_split_window_partitions(
    spark, many_tasks, awkward_dir, query
):
    assert_matches_sql(query(spark, awkward_dir), sql_definition(query), awkward_dir)
