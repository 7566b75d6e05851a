"""Upsert a new load into an existing nested table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from orderloom.operators.conform import conform_to_schema
from orderloom.operators.grouping import aggregate_by_key
from orderloom.operators.rows import union_all
from orderloom.plans.nested_load import (
    MONTH,
    build_nested_orders,
    with_item_counts,
    with_month,
)
from orderloom.plans.projections import select_order_fields
from orderloom.plans.screening import Screening
from orderloom.runtime.concurrency import run_concurrently
from orderloom.runtime.scratch import materialize
from orderloom.schemas.source import ORDER
from orderloom.schemas.warehouse import NESTED_ORDER
from orderloom.sinks.quarantine import get_quarantine_table
from orderloom.sinks.table import Snapshot, Table


def upsert_orders(sources: Screening, location: str) -> DataFrame:
    """Replace matching orders, insert new ones and keep the rest, in a single commit.

    Orders are replaced in full, so old and new items never mix, and a rejected order overwrites
    nothing. In a table partitioned by day or month, only the partitions that gain or lose an order
    are rewritten. A new table is partitioned by month.

    Returns each row of the merged table with its `action`: kept, updated or inserted.
    """
    table = Table(sources.spark, location, NESTED_ORDER)
    existing = table.read()
    quarantine = get_quarantine_table(table)
    incoming_keys, _ = run_concurrently(
        sources.spark,
        [
            lambda: replace_orders(sources, location),
            lambda: quarantine.replace(sources.rejects()),
        ],
    )
    return _with_action(with_item_counts(table.read()), existing, incoming_keys)


def replace_orders(sources: Screening, location: str) -> DataFrame:
    """Run only the merge step of `upsert_orders`, and return the incoming order keys and dates."""
    snapshot = Table(sources.spark, location).snapshot() or Snapshot(
        NESTED_ORDER, MONTH, {}
    )
    table = Table(
        sources.spark,
        location,
        NESTED_ORDER,
        snapshot.partition_by,
        snapshot.file_format,
    )
    orders = select_order_fields(sources.accepted(ORDER))
    order_dates = orders.selectExpr(
        "CAST(orderkey AS DOUBLE) AS orderkey", "orderdate"
    ).distinct()
    incoming_keys = materialize(order_dates, "load-keys")
    _rewrite_affected_partitions(
        table,
        snapshot,
        conform_to_schema(build_nested_orders(sources), NESTED_ORDER),
        incoming_keys,
    )
    return incoming_keys


def _rewrite_affected_partitions(
    table: Table, snapshot: Snapshot, incoming: DataFrame, incoming_keys: DataFrame
) -> None:
    def merge_incoming(existing: DataFrame) -> DataFrame:
        merged = union_all(
            [incoming, existing.join(incoming_keys, "orderkey", "left_anti")]
        )
        return with_month(merged) if table.partition_by == MONTH else merged

    if not table.partition_by:
        table.replace(merge_incoming(table.rows_of(snapshot)))
        return

    # An order's date may have changed, so search all partitions for its existing rows.
    existing_keys = table.rows_of(snapshot).select(*incoming_keys.columns)
    matched_keys = existing_keys.join(incoming_keys, "orderkey", "left_semi")
    affected_partitions = (
        with_month(matched_keys.union(incoming_keys))
        .select(table.partition_by)
        .distinct()
    )
    partition_values = [value for (value,) in affected_partitions.collect()]
    merged = merge_incoming(table.rows_of(snapshot, partition_values))
    table.replace_partitions(merged, partition_values, based_on=snapshot.version)


def _with_action(
    merged: DataFrame, existing: DataFrame, incoming_keys: DataFrame
) -> DataFrame:
    tagged_keys = union_all(
        [
            existing.selectExpr("orderkey", "true AS old"),
            incoming_keys.selectExpr("orderkey", "true AS new"),
        ]
    )
    action = expr(
        "IF(count(new) = 0, 'kept', IF(count(old) = 0, 'inserted', 'updated'))"
    )
    return merged.join(
        aggregate_by_key(tagged_keys, "orderkey", action.alias("action")),
        "orderkey",
        "left",
    )
