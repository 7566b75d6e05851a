"""Check the built-in queries against hand-calculated results on small inputs."""

import datetime as dt

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from orderloom.audits import queries as audits
from orderloom.reports import queries as reports
from orderloom.sources.parquet import DECLARED_SCHEMAS
from tests.comparing import rows_of

JANUARY = dt.date(2024, 1, 1)


@pytest.fixture
def run(spark, tmp_path):
    """Run a query on the given rows. Omitted tables are empty and omitted fields are null."""

    def run_query(query, **tables):
        for name, schema in DECLARED_SCHEMAS.items():
            arrow_table = pa.Table.from_pylist(
                tables.get(name, []), to_arrow_schema(schema)
            )
            pq.write_table(arrow_table, tmp_path / f"{name}.parquet")
        return query(spark, str(tmp_path))

    return run_query


def table(columns, *rows):
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def make_order(items, orderkey=1.0, **fields):
    return {"orderkey": orderkey, "items": items, **fields}


def assert_rows(actual_df, *expected):
    assert rows_of(actual_df) == sorted(expected, key=repr)


def test_partially_null_composite_key_counts_as_null_not_orphan(run):
    audit_df = run(
        audits.orphan_key_audit,
        dss_part=table("partkey", [1], [1]),
        dss_partsupp=table("partkey suppkey", (1, 5), (2, 6)),
        dss_lineitem=table(
            "partkey suppkey", (1, 5), (1, 6), (1, 6), (2, 5), (1, None), (None, 9)
        ),
    )
    assert audit_df.count() == 10
    assert_rows(
        audit_df.where("child_rows > 0"),
        ("dss_lineitem", "dss_order", 6, 6, 0, 0),
        ("dss_lineitem", "dss_part", 6, 1, 1, 1),
        ("dss_lineitem", "dss_partsupp", 6, 2, 3, 2),
        ("dss_lineitem", "dss_supplier", 6, 1, 5, 3),
        ("dss_partsupp", "dss_part", 2, 0, 1, 1),
        ("dss_partsupp", "dss_supplier", 2, 0, 2, 2),
    )


def test_audit_distinguishes_exact_duplicates_from_conflicts(run):
    customers = [
        (1, None),
        (1, None),
        (2, None),
        (2, ""),
        (2, "a"),
        (2, "a"),
        (2, "A "),
        (3, "c"),
    ]
    audit_df = run(
        audits.duplicate_key_audit,
        dss_customer=table("custkey customer_name", *customers),
        dss_partsupp=table(
            "partkey suppkey", (1, None), (1, None), (1, 23), (1, 23), (12, 3)
        ),
    )
    assert_rows(
        audit_df,
        ("dss_customer", "1", 2, 1),
        ("dss_customer", "2", 5, 4),
        ("dss_partsupp", "1|23", 2, 1),
    )


def test_profiles_keys_as_numbers_and_other_columns_as_strings(run):
    regions = table("r_regionkey r_name", (9, "9"), (10, "10"), (10, ""), (-1, None))
    profile_df = run(audits.profile_table, dss_region=regions)
    assert_rows(
        profile_df.where("table_name = 'dss_region' OR column_name = 'clerk'"),
        ("dss_order", "clerk", 0, 0, 0, 0, None, None),
        ("dss_region", "r_comment", 4, 4, 0, 0, None, None),
        ("dss_region", "r_name", 4, 1, 1, 3, "", "9"),
        ("dss_region", "r_regionkey", 4, 0, 0, 3, "-1", "10"),
    )


def test_cube_distinguishes_null_group_from_subtotal(run):
    items = table("extendedprice discount", (100, 0.25), (50, None))
    orders = [
        make_order(
            items, orderdate=dt.date(2024, 1, 31), customer_region="N", totalprice=10
        ),
        make_order([], orderdate=JANUARY),
    ]
    cube = run(reports.revenue_cube, warehouse_orders=orders)
    assert cube.count() == 12
    assert_rows(
        cube.where("level IN (1, 3, 7)"),
        (1, JANUARY, "N", None, 1, 10.0, 2, 75.0),
        (1, JANUARY, None, None, 1, None, 0, None),
        (3, JANUARY, None, None, 2, 10.0, 2, 75.0),
        (7, None, None, None, 2, 10.0, 2, 75.0),
    )


def test_margins_exclude_items_with_null_revenue_or_cost(run):
    items = table(
        "product_manufacture product_brand extendedprice discount quantity supplycost",
        ("M", "B", 100, 0.5, 2, 10),
        ("M", "B", 900, 0, 2, None),
        ("M", None, 8, 0, 1, 9),
        (None, None, None, 0, 1, 1),
    )
    assert_rows(
        run(reports.margin_rollup, warehouse_orders=[make_order(items)]),
        (0, "M", "B", 2, 1, 50.0, 20.0, 30.0),
        (0, "M", None, 1, 1, 8.0, 9.0, -1.0),
        (0, None, None, 1, 0, None, None, None),
        (1, "M", None, 3, 2, 58.0, 29.0, 29.0),
        (1, None, None, 1, 0, None, None, None),
        (2, None, None, 4, 2, 58.0, 29.0, 29.0),
    )


def test_supply_shares_exclude_null_supplier_nations(run):
    jan_5 = dt.date(2024, 1, 5)
    items = table(
        "supplier_nation extendedprice discount shipdate receiptdate",
        ("A", 10, 0.5, JANUARY, jan_5),
        ("A", 10, None, jan_5, dt.date(2024, 1, 4)),
        ("A", 1, 0, None, jan_5),
        ("B", None, None, None, None),
        (None, 7, 0, JANUARY, jan_5),
    )
    orders = [make_order(items, customer_nation="A"), make_order(items)]
    flows = run(reports.trade_flows, warehouse_orders=orders)
    assert_rows(flows, ("A", "A", 3, 6.0, 1.5, 0.75), ("B", "A", 1, None, None, 0.25))


def test_percentiles_use_nearest_rank_method(run):
    air_rows = [("AIR", n) for n in range(-4, 6)]
    null_rows = [(None, n) for n in range(-4, 7)]
    items = table(
        "shipmode delay", *air_rows, *null_rows, ("AIR", None), ("SHIP", None)
    )
    assert_rows(
        run(
            reports.delay_by_shipmode,
            warehouse_orders=[make_order(items, orderpriority="1")],
        ),
        ("AIR", "1", 10, 4, 0.4, 0.5, 0, -4, -4),
        (None, "1", 11, 4, 4 / 11, 1.0, 1, -3, -4),
    )


def test_second_week_lateness_bucket_starts_on_day_eight(run):
    valid_rows = [
        (5, "A"),
        (0, "R"),
        (-1, "A"),
        (-7, "A"),
        (-8, "R"),
        (-14, "R"),
        (-15, "A"),
    ]
    items = table("delay returnflag", *valid_rows, (-1, "r"), (-1, "N"), (None, "R"))
    assert_rows(
        run(reports.returns_by_lateness, warehouse_orders=[make_order(items)]),
        (None, 0, 2, 1, 0.5),
        (None, 1, 2, 0, 0.0),
        (None, 2, 2, 2, 1.0),
        (None, 3, 1, 0, 0.0),
    )


def test_top_ten_products_break_ties_by_name_ascending(run):
    attrs = {"orderdate": dt.date(2024, 3, 31), "customer_region": "N"}
    items = table("product_name quantity", *[(name, 1) for name in "abcdefghiiZz"])
    full_order = make_order(items, **attrs)
    orders = [
        full_order,
        full_order,
        make_order(table("product_name", ["z"], [None]), 2.0, **attrs),
    ]
    assert_rows(
        run(reports.top_products_by_region, warehouse_orders=orders),
        ("N", JANUARY, 1, "z", 2, 2.0),
        *[
            ("N", JANUARY, rank, name, 1, 2.0)
            for rank, name in enumerate("Zabcdefgh", start=2)
        ],
    )


def test_savings_use_lowest_numeric_supply_cost(run):
    offers = [(1, 3, "9.5"), (1, 2, "9.50"), (1, 1, "10"), (1, 1, "12"), (2, 1, "4")]
    items = [
        (1, 1, "3"),
        (1, 1, "-1"),
        (1, 3, "7"),
        (1, 1, "1,5"),
        (1, 8, "2"),
        (3, 1, "2"),
    ]
    savings = run(
        reports.cheapest_offer_savings,
        dss_partsupp=table(
            "partkey suppkey supplycost", *offers, (1, None, "1"), (3, 1, "n/a")
        ),
        dss_lineitem=table("partkey suppkey l_quantity", *items),
    )
    assert_rows(savings, (1, 2, 9.5, 3, 1.0), (2, 1, 4.0, 0, 0.0))


def test_reorder_gaps_use_distinct_order_dates(run):
    dates = ['"2024-1-1"', '"2024-01-01"', '"2024-1-3"', '"2024-1-10"', "2024-1-11"]
    orders = [*[(1, date) for date in dates], (2, '"2024-1-1"'), (None, '"2024-1-31"')]
    gaps = run(
        reports.customer_reorder_gaps,
        dss_customer=table("custkey", [1], [1], [2], [3]),
        dss_order=table("custkey orderdate", *orders),
    )
    assert_rows(
        gaps,
        (1, 3, JANUARY, dt.date(2024, 1, 10), 4.5, 7, 21),
        (2, 1, JANUARY, JANUARY, None, None, 30),
        (3, 0, None, None, None, None, None),
    )


def test_statement_orders_and_items_are_typed_and_sorted(run):
    jan_rows = [
        (1, 7, '"2024-1-10"', "5"),
        (2, 7, '"2024-1-9"', "1"),
        (1, 7, '"2024-1-10"', "n/a"),
    ]
    other_rows = [
        (3, 7, '"2024-2-1"', ""),
        (4, None, '"2024-1-1"', "1"),
        (5, 7, "soon", "1"),
    ]
    statements = run(
        reports.customer_statements_nested,
        dss_order=table(
            "orderkey custkey orderdate totalprice", *jan_rows, *other_rows
        ),
        dss_lineitem=table(
            "orderkey l_linenumber", (1, "10"), (1, "2"), (1, "x"), (9, "1")
        ),
    )
    lines_expr = "transform(orders, one -> one.items.linenumber)"
    assert rows_of(
        statements, "order_month", "orders.orderkey", "orders.totalprice", lines_expr
    ) == [
        (JANUARY, [2, 1, 1], [1.0, None, 5.0], [[], [None, 2, 10], [None, 2, 10]]),
        (dt.date(2024, 2, 1), [3], [None], [[]]),
    ]


def test_active_customers_use_thirty_day_rolling_window(run):
    order_days = [
        (1, "1-1"),
        (1, "1-1"),
        (2, "1-1"),
        (1, "1-30"),
        (3, "1-31"),
        (None, "1-2"),
    ]
    orders = table(
        "custkey orderdate", *[(key, f'"2024-{day}"') for key, day in order_days]
    )
    assert_rows(
        run(reports.approx_active_customers, dss_order=orders),
        (JANUARY, 3, 2),
        (dt.date(2024, 1, 30), 4, 2),
        (dt.date(2024, 1, 31), 2, 2),
    )
