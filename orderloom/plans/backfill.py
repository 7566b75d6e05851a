"""Resumable, month-by-month backfill of the nested table."""

import datetime as dt
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, create_map, lit

from orderloom.functions.dates import date_literal
from orderloom.operators.grouping import aggregate_by_key
from orderloom.operators.nesting import nest_owned
from orderloom.plans import projections
from orderloom.plans.enrichment import enriched_items, enriched_orders
from orderloom.plans.nested_load import (
    MONTH,
    order_and_item_count_exprs,
    with_item_counts,
    with_month,
)
from orderloom.plans.screening import Screening
from orderloom.runtime.concurrency import run_concurrently
from orderloom.runtime.scratch import materialize
from orderloom.schemas.source import ITEM, ORDER
from orderloom.schemas.warehouse import ITEMS
from orderloom.sinks.quarantine import get_quarantine_table
from orderloom.sinks.table import Table


def get_completed_months(table: Table) -> dict[dt.date, int]:
    """Map the start date of each loaded month to the ID of the run that loaded it."""
    return {
        dt.date.fromisoformat(month): run_id for month, run_id in table.notes().items()
    }


def backfill_orders(
    sources: Screening,
    table: Table,
    run_id: int | None = None,
    stop_before: dt.date | None = None,
    months_at_once: int = 4,
) -> list[dt.date]:
    """Load the months missing from a `monthly_orders` table, oldest first, and return them.

    Each month's rows and checkpoint are committed atomically, so an interruption never loses or
    duplicates data. `run_id` identifies this run in the checkpoint and defaults to the next number.
    `stop_before` defers the month containing that date, and all later months, to another run.
    """
    completed_months = get_completed_months(table)
    run_id = max(completed_months.values(), default=0) + 1 if run_id is None else run_id
    is_pending = ~col(MONTH).isin([date_literal(month) for month in completed_months])
    if stop_before:
        is_pending &= col(MONTH) < stop_before.replace(day=1)

    def filter_pending(orders: DataFrame) -> DataFrame:
        return with_month(orders).filter(is_pending)

    order_months = filter_pending(
        projections.select_order_fields(sources.accepted(ORDER))
    ).select("orderkey", MONTH)
    months = sorted(
        month for (month,) in order_months.select(MONTH).distinct().collect()
    )
    if snapshot := table.snapshot():
        has_conflict = any(
            snapshot.partition_name(month) in snapshot.writes for month in months
        )
        if has_conflict or snapshot.partition_by != MONTH:
            raise ValueError(
                f"A backfill would replace what another job wrote to {table.location}"
            )
        if not months:
            return []

    # Items have no order month column. Partition them by month once per run, so that each monthly
    # load doesn't rescan all items and repeat the lookup shuffles.
    items = projections.select_item_fields(sources.accepted(ITEM))
    pending_items = items.join(
        aggregate_by_key(order_months, ["orderkey", MONTH]), "orderkey"
    )
    _, orders, items = run_concurrently(
        sources.spark,
        [
            lambda: get_quarantine_table(table).replace(sources.rejects()),
            lambda: materialize(
                filter_pending(enriched_orders(sources)), "due-orders", MONTH
            ),
            lambda: materialize(
                enriched_items(sources, pending_items), "due-items", MONTH
            ),
        ],
    )

    def build_nested_rows(month_filter: Column) -> DataFrame:
        parents = orders.filter(month_filter)
        children = items.filter(month_filter).drop(MONTH)
        return nest_owned(parents, children, "orderkey", ITEMS)

    def load_month(month: dt.date) -> None:
        nested = build_nested_rows(col(MONTH) == date_literal(month))
        table.replace_partitions(nested, [month], {str(month): run_id})

    if not months:
        table.replace(build_nested_rows(lit(False)))
    run_concurrently(
        sources.spark, [partial(load_month, month) for month in months], months_at_once
    )
    return months


def backfill_progress(table: Table) -> DataFrame:
    """Return the run ID, order count and item count for each loaded month."""
    map_args = [lit(value) for entry in table.notes().items() for value in entry]
    run_by_month = create_map(*map_args).cast("map<date,int>")
    counts = (
        with_item_counts(table.read()).groupBy(MONTH).agg(*order_and_item_count_exprs())
    )
    return counts.select(
        MONTH,
        run_by_month[col(MONTH)].alias("loaded_by_run"),
        "order_rows",
        "item_rows",
    )
