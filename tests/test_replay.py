"""Tests for quarantine replay and load reconciliation, using the tiny export."""

import pytest
from pyspark.sql.functions import col

from orderloom.audits.sign_off import LoadMismatchError, reconcile_load
from orderloom.cli import main
from orderloom.functions.forms import NUMBER
from orderloom.plans.nested_load import load_nested_orders
from orderloom.plans.replay import comma_to_point, replay_quarantine, replay_report
from orderloom.plans.screening import Screening
from orderloom.schemas.source import CUSTOMER, ITEM, OFFER, ORDER
from orderloom.sinks.quarantine import get_quarantine_table
from orderloom.sinks.table import Table
from orderloom.sources.delimited import read_export
from tests.comparing import rows_of
from tests.tiny_export import LINES, item_line, order_line, write_export

# These lines are intentionally malformed. Order 999 has an item that the load drops as an orphan.
REPAIRABLE_LINES = {
    ORDER: [
        order_line(999).replace('"', ""),
        order_line(102, "1996-03-04", "50,0", customer=9),
    ],
    ITEM: [item_line(order, 4).replace("20.00", "20,00") for order in (101, 101, 999)],
}
UNREPAIRABLE_LINES = {
    ORDER: [order_line(103, "1996-02-30")],
    ITEM: [item_line(100, "1,5"), "100;5;7"],
    OFFER: ["5;7;1;4,25;x"],
}


@pytest.fixture(scope="module")
def export(tmp_path_factory):
    lines = {
        src: [*LINES[src], *REPAIRABLE_LINES.get(src, []), *UNREPAIRABLE_LINES[src]]
        for src in UNREPAIRABLE_LINES
    }
    lines[CUSTOMER] = LINES[CUSTOMER] * 2
    return write_export(tmp_path_factory.mktemp("replay") / "export", lines)


@pytest.fixture(scope="module")
def sources(spark, export):
    return Screening(read_export(spark, export), parse_once=True)


def test_replay_does_not_lose_or_duplicate_records_after_failure(
    export, sources, tmp_path, monkeypatch
):
    table = load_nested_orders(sources, str(tmp_path))
    assert replay_quarantine(sources, table.location, {NUMBER: comma_to_point}) == 4
    assert table.read().filter("orderkey = 999").isEmpty()

    def simulate_failure(*args):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "replace", simulate_failure)
        replay_quarantine(sources, table.location)
    assert main(["replay", "--input", export, "--output", table.location]) == 0
    assert replay_quarantine(sources, table.location) == 0

    columns = "int(orderkey) action item_count recovered_items quantity".split()
    assert rows_of(replay_report(sources, table.location), *columns) == [
        (100, "kept", 3, 0, 6.0),
        (101, "updated", 2, 2, 4.0),
        (102, "inserted", 1, 0, 2.0),
        (102, "kept", 1, 0, 2.0),
        (999, "inserted", 2, 1, 4.0),
    ]
    recovered = table.read().filter("orderkey = 999")
    assert rows_of(recovered, "customer_region", "items.supplycost") == [
        ("NORTH", [4.25, 4.25])
    ]
    remaining = [
        (src.file_name, line)
        for src, lines in UNREPAIRABLE_LINES.items()
        for line in lines
    ]
    assert rows_of(get_quarantine_table(table).read(), "source", "record") == sorted(
        remaining, key=repr
    )


def test_reconciliation_passes_only_if_stored_data_matches_sources(sources, tmp_path):
    table = load_nested_orders(sources, str(tmp_path))
    assert rows_of(reconcile_load(sources, table)) == [
        ("dss_customer", 4, 0, 1, 1, 2, None, None, None),
        ("dss_lineitem", 10, 5, 4, 0, 1, 80.0, 4, 80.0),
        ("dss_order", 6, 3, 3, 0, 0, 350.5, 3, 350.5),
        ("dss_part", 1, 0, 1, 0, 0, None, None, None),
        ("dss_partsupp", 2, 1, 1, 0, 0, None, None, None),
        ("dss_supplier", 1, 0, 1, 0, 0, None, None, None),
    ]

    quarantine = get_quarantine_table(table)
    quarantine.replace(quarantine.read().filter("source != 'dss_partsupp.csv'"))
    table.replace(table.read().withColumn("totalprice", col("totalprice") + 0.01))
    with pytest.raises(LoadMismatchError, match="with dss_order, dss_partsupp$"):
        reconcile_load(sources, table)
