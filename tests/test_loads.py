"""End-to-end tests for the load jobs, mostly run through the CLI."""

import datetime as dt
import json
from pathlib import Path

import pytest

from orderloom.cli import main
from orderloom.plans import backfill, queries
from orderloom.plans.dimensions import publish_customers
from orderloom.plans.nested_load import flatten_orders, monthly_orders
from orderloom.plans.screening import SourceValidationError, Screening
from orderloom.schemas.source import CUSTOMER, ITEM, NATION, OFFER, ORDER, SUPPLIER
from orderloom.schemas.warehouse import NESTED_ORDER
from orderloom.sinks.quarantine import get_quarantine_table
from orderloom.sinks.queries import reporting_view
from orderloom.sinks.table import Table
from orderloom.sources.delimited import read_export
from orderloom.sources.parquet import read_sources
from tests.comparing import assert_matches_sql, rows_of
from tests.tiny_export import LINES, item_line, order_line, write_export

ORDERS = [(100.0, [1, 2, 10]), (101.0, []), (102.0, [1])]

# Order 100 gets a new date and different items, 102 is rejected, and 200 is new.
INCREMENTAL_LOAD = {
    ORDER: [
        order_line(100, "1996-05-06"),
        order_line(102, "no day"),
        order_line(200, "1996-5-6"),
    ],
    ITEM: [item_line(100, 77)],
}
MERGED_ORDERS = [(100.0, [77]), (101.0, []), (102.0, [1]), (200.0, [])]


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "orders"))


@pytest.fixture
def run(tmp_path_factory, table):
    """Return a CLI runner that loads the tiny export into `table`, with optional line overrides."""

    def run_command(*args, lines=None):
        prefix = write_export(tmp_path_factory.mktemp("run") / "export", lines)
        return main([*args, "--input", prefix, "--output", table.location])

    return run_command


def line_numbers(table):
    return rows_of(table.read(), "orderkey", "items.linenumber")


def test_load_builds_nested_table_from_export(spark, tmp_path):
    assert (
        main(
            [
                "load",
                "--input",
                write_export(tmp_path / "in"),
                "--output",
                "tiny_orders",
            ]
        )
        == 0
    )

    orders = spark.table("tiny_orders")
    assert rows_of(
        orders, "orderkey", "orderdate", "totalprice", "customer_region"
    ) == [
        (100.0, dt.date(1996, 1, 2), 300.5, "NORTH"),
        (101.0, dt.date(1996, 2, 3), None, "NORTH"),
        (102.0, dt.date(1996, 3, 4), 50.0, None),
    ]
    columns = "orderkey item_position linenumber delay product_name supplier_nation supplycost"
    assert rows_of(flatten_orders(orders), *columns.split()) == [
        (100.0, 0, 1, -3, '"red bolt"', "BETA", 4.25),
        (100.0, 1, 2, 5, None, "BETA", None),
        (100.0, 2, 10, 0, '"red bolt"', "BETA", 4.25),
        (101.0, None, None, None, None, None, None),
        (102.0, 0, 1, -1, '"red bolt"', None, None),
    ]
    table = Table(spark, f"{spark.conf.get('spark.sql.warehouse.dir')}/tiny_orders")
    assert table.snapshot().schema == NESTED_ORDER
    file_schema = spark.read.parquet(*table.folders()).schema
    assert all(
        f.metadata["comment"]
        for f in [*file_schema, *file_schema["items"].dataType.elementType]
    )


def test_invalid_records_are_quarantined_but_fail_a_strict_load(run, table, capsys):
    # These lines are intentionally invalid.
    bad_lines = {
        ORDER: {"bad_key": order_line("x"), "bad_date": order_line(103, "1996-02-30")},
        ITEM: {"short_line": "100;5;7"},
        OFFER: {"bad_number": "5;7;1;4,25;x"},
        CUSTOMER: {"unknown_nation": "9;C;A;010;555;0;S;x"},
        SUPPLIER: {"unknown_region": "8;S;A;12"},
    }
    lines = {
        source: [*LINES[source], *cases.values()] for source, cases in bad_lines.items()
    }
    lines[NATION] = [*LINES[NATION], "12;GAMMA;5;x"]

    assert run("load", lines=lines) == 0
    assert line_numbers(table) == ORDERS
    expected = [
        (t.file_name, *case) for t, cases in bad_lines.items() for case in cases.items()
    ]
    assert rows_of(get_quarantine_table(table).read()) == sorted(expected)

    assert run("load", "--strict", lines=lines) == 1
    assert "dss_partsupp.csv: 1 x bad_number" in capsys.readouterr().err
    assert table.version() == 1 and line_numbers(table) == ORDERS


def test_load_supports_quoted_fields_and_daily_partition_pruning(run, table):
    customers = [
        '1;Cust1;"1 Main St; rear";10;555;0;BUILDING;x',
        '2;"Open;A;10;555;0;S;x',
    ]
    assert run("load", "--respect-quotes", "--by-day", lines={CUSTOMER: customers}) == 0

    partition_df = table.read([dt.date(1996, 1, 2)])
    assert rows_of(partition_df, "customer_addres", "items[0].product_name") == [
        ("1 Main St; rear", "red bolt")
    ]
    assert [Path(file).parent.name for file in partition_df.inputFiles()] == [
        "orderdate=1996-01-02"
    ]
    assert rows_of(get_quarantine_table(table).read(), "reason") == [("bad_quoting",)]


def test_upsert_replaces_whole_orders_and_is_idempotent(run, table):
    run("load")
    for _ in range(2):
        assert run("upsert", lines=INCREMENTAL_LOAD) == 0
        assert line_numbers(table) == MERGED_ORDERS


def test_upsert_rewrites_only_changed_partitions(run, table):
    run("load", "--by-day")
    unchanged = table.folders()[1:]
    run("upsert", lines=INCREMENTAL_LOAD)
    assert line_numbers(table) == MERGED_ORDERS
    assert table.folders()[:-1] == unchanged and table.folders()[-1].endswith(
        "=1996-05-06"
    )


def test_reporting_view_reflects_subsequent_loads(spark, tmp_path):
    def run_command(command, export_name, lines=None):
        prefix = write_export(tmp_path / export_name, lines)
        assert (
            main(
                [command, "--input", prefix, "--output", f"{tmp_path}/warehouse_orders"]
            )
            == 0
        )

    def read_view():
        return rows_of(spark.table("live_items"), "int(orderkey)", "linenumber")

    run_command("load", "first", INCREMENTAL_LOAD)
    reporting_view(spark, str(tmp_path), "live_items")
    assert read_view() == [(100, 77), (200, None)]
    run_command("load", "second")
    assert read_view() == [(100, 1), (100, 10), (100, 2), (101, None), (102, 1)]
    run_command("upsert", "third", INCREMENTAL_LOAD)
    assert read_view() == [(100, 77), (101, None), (102, 1), (200, None)]


@pytest.mark.parametrize("file_format, codec", [("orc", "zlib"), ("json", "deflate")])
def test_load_accepts_format_and_writer_options(spark, run, table, file_format, codec):
    assert (
        run(
            "load",
            "--by-day",
            "--format",
            file_format,
            "--option",
            f"compression={codec}",
        )
        == 0
    )
    suffixes = {
        frozenset(Path(file).suffixes[-2:]) for file in table.read().inputFiles()
    }
    assert suffixes == {frozenset([f".{file_format}", f".{codec}"])}

    name = table.register(f"orders_as_{file_format}")
    assert run("upsert", lines=INCREMENTAL_LOAD) == 0
    assert line_numbers(table) == MERGED_ORDERS
    assert spark.table(name).schema.simpleString() == NESTED_ORDER.simpleString()
    assert rows_of(spark.table(name)) == rows_of(table.read())


def test_backfill_does_not_overwrite_months_written_by_another_job(run, table):
    run("upsert")
    with pytest.raises(ValueError, match="another job"):
        run("backfill")
    assert line_numbers(table) == ORDERS


def test_backfill_resumes_after_failure_between_write_and_commit(
    spark, tmp_path, monkeypatch
):
    sources = Screening(
        read_export(spark, write_export(tmp_path / "in")), parse_once=True
    )
    table = monthly_orders(spark, str(tmp_path / "orders"))
    january, february, march = (dt.date(1996, month, 1) for month in (1, 2, 3))
    original_stage = table.stage

    def fail_after_first_month(*args, **kwargs):
        staged = original_stage(*args, **kwargs)
        if table.version():
            raise InterruptedError
        return staged

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(table, "stage", fail_after_first_month)
        backfill.backfill_orders(sources, table, months_at_once=1)
    assert line_numbers(table) == ORDERS[:1] and table.obsolete_folders()
    first_folder = table.folders()[0]

    assert backfill.backfill_orders(sources, table) == [february, march]
    assert backfill.get_completed_months(table) == {january: 1, february: 2, march: 2}
    assert line_numbers(table) == ORDERS and table.folders()[0] == first_folder

    written_paths = set((tmp_path / "orders").rglob("*"))
    assert backfill.backfill_orders(sources, table) == []
    assert set((tmp_path / "orders").rglob("*")) == written_paths


def test_backfill_handles_extreme_dates(run, table):
    lines = {ORDER: [order_line(1, "0024-01-31"), order_line(2, "9999-12-31")]}
    run("backfill", "--stop-before", "2000-01-01", lines=lines)
    run("backfill", lines=lines)
    progress = backfill.backfill_progress(table)
    assert rows_of(progress, "year(order_month)", "loaded_by_run") == [
        (24, 1),
        (9999, 2),
    ]


def test_downstream_commands_accept_staged_files(spark, tmp_path):
    staged, sample, orders, text = (
        str(tmp_path / name) for name in ("a", "b", "c", "d")
    )
    assert (
        main(["stage", "--input", write_export(tmp_path / "in"), "--output", staged])
        == 0
    )
    assert main(["sample", "--input", staged, "--output", sample, "--lots", "256"]) == 0
    assert (
        main(["backfill", "--source", "tables", "--input", sample, "--output", orders])
        == 0
    )
    assert line_numbers(Table(spark, orders)) == ORDERS
    assert main(["export", "--input", orders, "--output", text]) == 0
    assert spark.read.text(text).count() == len(ORDERS)


def test_typed_load_quarantines_customers_and_suppliers_with_unknown_nation(
    awkward_dir, table
):
    assert main(["load-typed", "--input", awkward_dir, "--output", table.location]) == 0
    unmatched_sql = """
        SELECT 'customer' AS source FROM customer ANTI JOIN nation ON c_nationkey = n_nationkey
        UNION ALL SELECT 'supplier' FROM supplier ANTI JOIN nation ON s_nationkey = n_nationkey
    """
    assert_matches_sql(
        get_quarantine_table(table).read().select("source"), unmatched_sql, awkward_dir
    )


def test_dimension_and_quarantine_together_contain_each_row_once(
    spark, awkward_dir, table
):
    raw = read_sources(spark, awkward_dir)
    sources = Screening(raw)
    with pytest.raises(SourceValidationError, match="dss_customer"):
        publish_customers(sources, table.location, strict=True)
    assert table.version() == 0

    publish_customers(sources, table.location)
    records = rows_of(get_quarantine_table(table).read(), "record")
    keys = rows_of(table.read(), "custkey") + [
        (json.loads(r)["custkey"],) for (r,) in records
    ]
    assert sorted(keys) == sorted(rows_of(raw[CUSTOMER], "custkey"))


def test_query_publishes_result_to_table(spark, small_dir, table):
    args = ["project_region_lookup", "--input", small_dir, "--output", table.location]
    assert main(["query", *args]) == 0
    assert rows_of(table.read()) == rows_of(
        queries.project_region_lookup(spark, small_dir)
    )


def test_query_writes_quarantine_under_output_path(spark, awkward_dir, tmp_path):
    for name in ("customer_dimension", "export_line_faults"):
        assert (
            main(
                [
                    "query",
                    name,
                    "--input",
                    awkward_dir,
                    "--output",
                    f"{tmp_path}/{name}",
                ]
            )
            == 0
        )
        (quarantine,) = (tmp_path / name).rglob("quarantine")
        assert Table(spark, str(quarantine)).read().count() > 0
        assert Table(spark, f"{tmp_path}/{name}").version() == 1


def test_load_fails_on_missing_argument_file_or_database(spark, tmp_path, capsys):
    with pytest.raises(SystemExit):
        main(["load", "--input", str(tmp_path)])
    assert main(["load", "--input", str(tmp_path), "--output", "nothing"]) == 1
    assert "dss_region.csv" in capsys.readouterr().err
    assert main(["load", "--input", str(tmp_path), "--output", "orders.parquet"]) == 1
    assert "no database orders" in capsys.readouterr().err


def test_very_large_order_is_stored_as_one_row_with_declared_schema(spark, run, table):
    order_items = [item_line(100, line_number) for line_number in range(100_007)]
    orphan_items = [item_line(999, 1), item_line(999, "unreadable")] * 50_001
    assert run("load", lines={ITEM: order_items + orphan_items}) == 0

    stored = spark.read.parquet(*table.folders())
    assert stored.schema.simpleString() == NESTED_ORDER.simpleString()
    assert rows_of(stored, "orderkey", "size(items)", "totalprice") == [
        (100.0, 100_007, 300.5),
        (101.0, 0, None),
        (102.0, 0, 50.0),
    ]
    assert stored.filter("items.linenumber = sequence(0L, 100006L)").count() == 1
