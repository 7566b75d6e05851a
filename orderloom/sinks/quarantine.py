"""Quarantine tables that store a job's rejected records alongside its published output."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, to_json

from orderloom.operators.rows import struct_of
from orderloom.runtime.concurrency import run_concurrently
from orderloom.sinks.table import Table

SOURCE = "source"
REASON = "reason"
RECORD = "record"


def as_json(columns: Iterable[str]) -> Column:
    return to_json(struct_of(columns), {"ignoreNullFields": "false"})


def to_quarantine_rows(
    rejected_df: DataFrame, source: str, record: Column
) -> DataFrame:
    """Project rows with a `reason` onto the common quarantine schema: source, reason, record."""
    return rejected_df.select(lit(source).alias(SOURCE), REASON, record.alias(RECORD))


def get_quarantine_table(table: Table) -> Table:
    """Return the table of records rejected by the latest run that wrote to `table`."""
    return Table(table.spark, f"{table.location}/quarantine")


def replace_with_quarantine(
    table: Table, build_df: Callable[[], DataFrame], rejected_df: DataFrame
) -> None:
    """Replace a table and its quarantine.

    Both are staged concurrently, and neither is committed unless both writes succeed.
    """
    quarantine = get_quarantine_table(table)
    staged_rows, staged_rejects = run_concurrently(
        table.spark,
        [lambda: table.stage(build_df()), lambda: quarantine.stage(rejected_df)],
    )
    quarantine.publish(staged_rejects)
    table.publish(staged_rows)
