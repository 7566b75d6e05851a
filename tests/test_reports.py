"""Boundary tests with hand-computed results to catch off-by-one and rounding errors."""

import pytest

from orderloom.audits.reconciliation import find_mismatched_totals
from orderloom.reports import delivery, products, purchasing, suppliers
from orderloom.schemas.source import ITEM, OFFER, ORDER
from tests.comparing import rows_of


@pytest.fixture
def source(spark):
    """Return a factory for source table DataFrames in which unspecified columns are null."""

    def build_df(table, columns, *rows):
        records = [dict(zip(columns.split(), row)) for row in rows]
        return spark.createDataFrame(records, table.schema)

    return build_df


def test_order_total_tolerance_is_one_cent_per_item_inclusive(source):
    max_value = "999999999999.99"
    totals = [(1, "0.32"), (1, "0.33"), (2, "0"), (3, "0.01"), (4, "9"), (5, "1")]
    items = source(
        ITEM,
        "orderkey l_extendedprice l_discount l_tax",
        *[(1, "0.10", "0", "0"), (1, "0.20", "0", "0")] * 2,
        (4, "1", "0", "0"),
        (4, "1", "", "0"),
        (5, max_value, f"-{max_value}", max_value),
    )
    mismatches = find_mismatched_totals(
        source(ORDER, "orderkey totalprice", *totals), items
    )
    assert rows_of(mismatches) == [
        (1, 0.33, 2, 0.3, 0.03),
        (3, 0.01, 0, 0.0, 0.01),
        (5, 1.0, 1, pytest.approx(1e36), pytest.approx(-1e36)),
    ]


def test_revenue_class_thresholds_are_inclusive(source):
    sales = [
        (1, "0.70", "0"),
        (1, "0.10", "0"),
        (2, "0.15", "0"),
        (3, "0.05", "0"),
        (4, "5", "1"),
    ]
    classes = products.revenue_classes(
        source(ITEM, "partkey l_extendedprice l_discount", *sales)
    )
    assert rows_of(classes, "partkey", "revenue_class") == [
        (1, "A"),
        (2, "B"),
        (3, "C"),
    ]


def test_in_transit_period_excludes_receipt_date(source):
    shipments = [
        ('"2024-2-27"', '"2024-2-28"', '"2024-3-1"'),
        ('"2024-2-28"', "unknown", '"2024-2-29"'),
        ('"2024-3-5"', '"2024-1-1"', '"2024-3-6"'),
        ('"2024-3-9"', '"2024-1-1"', '"2024-3-9"'),
    ]
    items = source(ITEM, "l_shipdate l_commitdate l_receiptdate", *shipments)
    daily_counts = delivery.items_in_transit_daily(items)
    assert rows_of(daily_counts, "string(transit_day)", "in_transit", "overdue") == [
        ("2024-02-27", 1, 0),
        ("2024-02-28", 2, 0),
        ("2024-02-29", 1, 1),
        ("2024-03-05", 1, 1),
    ]


def test_rolling_late_rate_uses_90_day_window(source):
    receipt_dates = ['"2024-1-1"', '"2024-3-30"', '"2024-3-31"']
    deliveries = [(1, '"2024-1-1"', receipt_date) for receipt_date in receipt_dates]
    items = source(ITEM, "suppkey l_commitdate l_receiptdate", *deliveries)
    rates = suppliers.rolling_late_rate(items)
    assert rows_of(rates, "window_items", "window_late") == [(1, 0), (2, 1), (2, 2)]


def test_allocation_exhausts_stock_without_rounding_error(source):
    demand = [
        (3, '"2024-1-9"', "0.1"),
        (1, '"2024-1-10"', "0.2"),
        (2, '"2024-01-10"', "4"),
    ]
    columns = "partkey suppkey l_linestatus orderkey l_commitdate l_quantity"
    items = source(ITEM, columns, *[(1, 1, "O", *row) for row in demand])
    offers = source(
        OFFER, "partkey suppkey availqty", (1, 1, "0.3"), (1, 1, "00.4"), (1, 1, "?")
    )
    allocations = purchasing.allocate_stock(items, offers)
    assert rows_of(allocations, "orderkey", "allocated", "shortfall") == [
        (1, 0.2, 0.0),
        (2, 0.0, 4.0),
        (3, 0.1, 0.0),
    ]
