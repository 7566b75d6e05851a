"""Test that approximate aggregates match exact results within their error bounds."""

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import expr

from orderloom.audits import estimates, queries
from orderloom.plans.queries import conform_to_schema
from orderloom.reports.customers import active_customers
from orderloom.schemas.source import ITEM, ORDER
from tests.comparing import connect, rows_of


def test_distinct_counts_are_exact_at_low_cardinality(spark, awkward_dir):
    connection = connect(awkward_dir)
    profile_df = queries.approx_distinct_profile(spark, awkward_dir)
    results = profile_df.collect()
    assert len(results) == len(ORDER.columns) + len(ITEM.columns)
    for table, column, non_null_count, estimate in results:
        exact_counts = connection.sql(
            f"SELECT count({column}), count(DISTINCT {column}) FROM {table}"
        )
        assert [(non_null_count, estimate)] == exact_counts.fetchall()


def test_distinct_estimate_ignores_duplicates_and_row_order(spark):
    input_df = spark.range(0, 150_000, 1, 1).selectExpr(
        "id", "CAST(NULL AS STRING) AS nothing"
    )
    baseline, with_duplicates = (
        rows_of(
            estimates.estimate_distinct({ORDER: df}), "column_name", "distinct_estimate"
        )
        for df in (input_df, input_df.union(input_df).repartition(5))
    )
    assert (
        baseline
        == with_duplicates
        == [("id", pytest.approx(150_000, rel=0.03)), ("nothing", 0)]
    )


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir"])
def test_percentiles_are_input_values_within_rank_error(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    values_by_group = defaultdict(list)
    for row in conform_to_schema(spark, data_dir).collect():
        for measure in ("extendedprice", "delay"):
            if row[measure] is not None:
                values_by_group[row.shipmode, measure].append(row[measure])

    results = queries.approx_value_quantiles(spark, data_dir).collect()

    assert Counter(row[:2] for row in results) == dict.fromkeys(
        values_by_group, len(estimates.PERCENTILES)
    )
    for shipmode, measure, percentile, count, estimate in results:
        group, quantile = values_by_group[shipmode, measure], percentile / 100
        assert count == len(group) and estimate in group
        assert (
            sum(value < estimate for value in group) <= (quantile + 0.005) * count + 1
        )
        assert (
            sum(value <= estimate for value in group) >= (quantile - 0.005) * count - 1
        )


def test_detects_hot_keys_among_rare_keys_and_nulls(spark):
    key = expr("""CASE WHEN id >= 50000 THEN NULL
                WHEN id % 100 = 0 THEN -1
                WHEN id > 49600 THEN -2
                ELSE id END""")
    df = spark.range(0, 200_000, 1, 16).select(
        key.alias("key"), expr("bigint(NULL) AS none")
    )
    assert rows_of(estimates.find_hot_keys(df, ["key", "none"])) == [
        ("key", -1, 50_000, 500)
    ]


def test_active_customers_are_counted_once_per_window(spark):
    rng, start = random.Random(5), dt.date(2024, 1, 1)
    days = [
        start + dt.timedelta(days=offset) for offset in (0, 1, 15, 29, 30, 31, 60, 200)
    ]
    customer_orders = [(rng.randrange(9000), rng.choice(days)) for _ in range(30_000)]
    rows = [(key, f'"{day}"') for key, day in customer_orders] + [
        (None, '"2024-01-05"'),
        (1, "2024-01-06"),
    ]

    orders = spark.createDataFrame(rows, "custkey long, orderdate string")
    results = active_customers(orders).collect()

    assert sorted(row.orderdate for row in results) == days
    for day, orders, estimate in results:
        window_keys = [
            key
            for key, order_date in customer_orders
            if 0 <= (day - order_date).days < 30
        ]
        assert orders == len(window_keys) and estimate == pytest.approx(
            len(set(window_keys)), rel=0.03
        )
