"""Pre-load validation of export files."""

from pyspark.sql import DataFrame

from orderloom.operators.rows import select_columns, union_all
from orderloom.plans.screening import Screening
from orderloom.schemas.source import EXPORT_LINE, SOURCE_TABLES
from orderloom.sinks.quarantine import REASON
from orderloom.sinks.table import Table
from orderloom.sources.delimited import split_export_lines


def quarantine_faulty_lines(export_lines: DataFrame, location: str) -> Table:
    """Quarantine each line that would fail a strict load, with its position, text and reason.

    Reuses the load's validation logic, so the audit and the load always agree.
    """
    screening = Screening(split_export_lines(export_lines))
    columns = [*EXPORT_LINE.names, REASON]
    quarantine = Table(export_lines.sparkSession, location)
    quarantine.replace(
        union_all(
            select_columns(screening.faulty(table), columns) for table in SOURCE_TABLES
        )
    )
    return quarantine
