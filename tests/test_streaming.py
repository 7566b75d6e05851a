"""Tests for the streaming jobs, with input added incrementally and a restart after each addition."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException

from orderloom.cli import main
from orderloom.schemas.source import (
    CUSTOMER,
    ITEM,
    NATION,
    ORDER,
    ORDER_VERSION,
    REGION,
)
from orderloom.sinks.keyed_table import KeyedTable
from orderloom.sinks.table import Table
from orderloom.streaming import deliveries, ingest, nesting, order_book
from orderloom.streaming.running import LAST_BATCH, StreamConfig
from tests.comparing import rows_of
from tests.tiny_export import order_line


@pytest.fixture(autouse=True)
def little_state(settings):
    settings({"spark.sql.shuffle.partitions": 2})


@pytest.fixture
def location(tmp_path):
    return str(tmp_path / "table")


@pytest.fixture
def land(spark, tmp_path):
    """Append rows, given as dicts of non-null fields, to a landing folder as one Parquet file."""

    def write(schema, *rows, folder="landing"):
        df = spark.createDataFrame(list(rows), schema).repartition(1)
        df.write.mode("append").parquet(str(tmp_path / folder))

    return write


@pytest.fixture
def catch_up(tmp_path, location):
    path_args = ["--input", f"{tmp_path}/landing", "--output", location]
    return lambda *job_args: main(["stream", *job_args, *path_args])


@pytest.fixture
def die_after_next_commit(monkeypatch, catch_up):
    """Run a job that fails after the table commit, before Spark checkpoints the batch as done."""
    original_merge = KeyedTable.merge

    def merge_then_fail(*args, **kwargs):
        original_merge(*args, **kwargs)
        raise InterruptedError

    def run(*job_args):
        with monkeypatch.context() as patch:
            patch.setattr(KeyedTable, "merge", merge_then_fail)
            with pytest.raises(StreamingQueryException, match="InterruptedError"):
                catch_up(*job_args)

    return run


def item(order_key, line_number, due="2024-1-5", came="2024-1-7", comment=None):
    dates = {"l_commitdate": f'"{due}"', "l_receiptdate": f'"{came}"'}
    return {
        "orderkey": order_key,
        "l_linenumber": str(line_number),
        "l_comment": comment,
        **dates,
    }


def version(change_id, po, customer_id, status, due_day=1):
    modified_at = dt.datetime(2024, 1, 1) + dt.timedelta(days=change_id)
    return {
        "change_id": change_id,
        "po": po,
        "customer_id": customer_id,
        "status": status,
        "total": Decimal("1.50"),
        "modification_date": modified_at,
        "due_date": dt.datetime(2024, 6, due_day),
        "arrived_at": modified_at,
    }


def test_order_files_are_ingested_once(spark, tmp_path, location, catch_up):
    (tmp_path / "landing").mkdir()
    input_files = {
        "b.csv": [order_line(9), order_line(1), order_line(1), "", "2;short"],
        "a.csv": ["", order_line(3, total=""), order_line(4, total="1,5")],
    }
    for name, lines in input_files.items():
        (tmp_path / "landing" / name).write_text("\n".join(lines))
        catch_up("ingest")
    catch_up("ingest")

    orders = ingest.read_accepted_orders(spark, location, ingest.INGESTED_ORDER)
    assert rows_of(orders, "orderkey", "totalprice") == [(1, 1.0), (1, 1.0), (3, None)]
    assert rows_of(ingest.read_quarantined_orders(spark, location)) == [
        ("bad_number", order_line(4, total="1,5")),
        ("short_line", "2;short"),
    ]


def test_interval_trigger_keeps_running_without_changing_session_conf(
    spark, tmp_path, location
):
    (tmp_path / "landing").mkdir()
    original_conf = spark.conf.getAll
    stream_config = StreamConfig(interval="100 milliseconds", state_partitions=7)
    query = ingest.ingest_order_files(
        spark, f"{tmp_path}/landing", location, stream_config
    )
    try:
        assert spark.conf.getAll == original_conf
        for count in (1, 2):
            (tmp_path / "draft").write_text(f"header\n{order_line(count)}")
            (tmp_path / "draft").rename(tmp_path / "landing" / f"{count}.csv")
            # The first call may return based on a directory listing taken before the file arrived.
            query.processAllAvailable()
            query.processAllAvailable()
            assert (
                ingest.read_accepted_orders(
                    spark, location, ingest.INGESTED_ORDER
                ).count()
                == count
            )
    finally:
        query.stop()


def test_orders_are_enriched_with_customer_fields(
    spark, tmp_path, location, land, catch_up
):
    land(
        REGION.schema,
        {"r_regionkey": 1, "r_name": "NORTH"},
        folder="dss_region.parquet",
    )
    land(NATION.schema, {"nationkey": 1, "regionkey": 1}, folder="dss_nation.parquet")
    variants = [("b", 1), ("c", 1), ("a", None)]
    customers = [
        {"custkey": 1, "customer_name": name, "nationkey": n} for name, n in variants
    ]
    land(CUSTOMER.schema, *customers, folder="dss_customer.parquet")
    for key, order_date in [(1, '"2024-1-1"'), (2, '"2024-1-1"'), (3, "")]:
        land(ORDER.schema, {"orderkey": key, "custkey": key, "orderdate": order_date})
    catch_up("enrich", "--customers", str(tmp_path), "--files-per-batch", "2")

    orders = ingest.read_accepted_orders(spark, location, ingest.ENRICHED_ORDER)
    assert rows_of(orders, "orderkey", "customer_name", "customer_region") == [
        (1, "b", "NORTH"),
        (2, None, None),
    ]
    assert rows_of(ingest.read_quarantined_orders(spark, location), "reason") == [
        ("bad_date",)
    ]


def test_items_are_deduplicated_and_buffered_until_order_arrives(
    spark, tmp_path, location, land, catch_up, die_after_next_commit
):
    job_args = ("nest", "--orders", f"{tmp_path}/orders")

    def read_nested_orders():
        orders = nesting.current_nested_orders(spark, location)
        return rows_of(orders, "orderkey", "day(orderdate)", "items.linenumber")

    land(ITEM.schema, item(1, 10), item(1, 10), item(3, 1))
    land(ORDER.schema, {"orderkey": 2, "orderdate": '"2024-1-9"'}, folder="orders")
    catch_up(*job_args)
    assert read_nested_orders() == [(2, 9, [])]

    land(ITEM.schema, item(1, 10), item(1, 2), item(1, 2, comment=""), item(2, 5))
    land(
        ORDER.schema,
        {"orderkey": 1},
        {"orderkey": 2, "orderdate": '"2024-1-3"'},
        folder="orders",
    )
    die_after_next_commit(*job_args)
    catch_up(*job_args)
    assert read_nested_orders() == [(1, None, [2, 2, 10]), (2, 3, [5])]


def test_delivery_counts_are_idempotent_on_batch_replay(
    spark, location, land, catch_up, die_after_next_commit
):
    land(
        ITEM.schema,
        item(1, 1),
        item(1, 1),
        item(2, 1, due="2024-1-9"),
        item(3, 1, due="soon"),
    )
    die_after_next_commit("late-deliveries")
    land(
        ITEM.schema, item(1, 1), item(4, 1, due="2024-1-1"), item(5, 1, came="2020-1-1")
    )
    catch_up("late-deliveries")
    assert rows_of(deliveries.current_delivery_counts(spark, location)) == [
        (dt.date(2020, 1, 1), None, 1, 0, 1465),
        (dt.date(2024, 1, 7), None, 3, 2, -6),
    ]


def test_job_fails_when_checkpoint_is_behind_table(spark, location, land, catch_up):
    Table(spark, location).replace(spark.range(0), {LAST_BATCH: 5})
    land(ITEM.schema, item(1, 1))
    with pytest.raises(StreamingQueryException, match="batch 0, but the table at 5"):
        catch_up("late-deliveries")


def test_order_book_handles_reassignments_closures_and_late_versions(
    spark, location, land, catch_up, die_after_next_commit
):
    def read_order_book():
        entries = order_book.current_order_book(spark, location)
        return rows_of(
            entries, "customer_id", "open_orders", "open_total", "day(next_due)"
        )

    drafts = [
        version(2, 1, 7, "draft", 3),
        version(3, 2, 7, "draft", 9),
        version(4, 3, 8, "draft"),
    ]
    land(ORDER_VERSION, *drafts)
    catch_up("order-book")
    assert read_order_book() == [(7, 2, Decimal("3.00"), 3), (8, 1, Decimal("1.50"), 1)]

    reassigned = version(5, 1, None, "shipped", 4)
    deleted = version(6, 3, 9, "deleted")
    land(ORDER_VERSION, reassigned, deleted, version(1, 2, 7, "closed"), drafts[2])
    die_after_next_commit("order-book")
    catch_up("order-book")
    assert read_order_book() == [
        (7, 1, Decimal("1.50"), 9),
        (None, 1, Decimal("1.50"), 4),
    ]


def test_batch_writes_only_affected_rows(spark, location, land, catch_up):
    land(ORDER_VERSION, *[version(po, po, po % 500, "draft") for po in range(2000)])
    catch_up("order-book")
    land(
        ORDER_VERSION,
        version(2001, 3, 499, "draft"),
        version(2002, 1700, 200, "closed"),
    )
    catch_up("order-book")

    assert rows_of(Table(spark, location).read([2]), "po") == [(1700,), (3,)]
    entries = Table(spark, f"{location}/book").read([2])
    assert rows_of(entries, "customer_id", "open_orders") == [
        (200, 3),
        (3, 3),
        (499, 5),
    ]
    assert rows_of(
        order_book.current_order_book(spark, location), "sum(open_orders)"
    ) == [(1999,)]


def test_late_item_does_not_rewrite_unaffected_orders(
    spark, tmp_path, location, land, catch_up
):
    land(ORDER.schema, *[{"orderkey": key} for key in range(1000)], folder="orders")
    land(ITEM.schema, *[item(key, 5) for key in range(1000)])
    catch_up("nest", "--orders", f"{tmp_path}/orders")
    land(ITEM.schema, item(3, 1), item(900, 9))
    catch_up("nest", "--orders", f"{tmp_path}/orders")

    assert Table(spark, location).read([2]).count() == 2
    updated_df = nesting.current_nested_orders(spark, location).filter(
        "size(items) > 1"
    )
    assert rows_of(updated_df, "orderkey", "items.linenumber") == [
        (3, [1, 5]),
        (900, [5, 9]),
    ]
