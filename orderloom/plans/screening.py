"""Validate source rows and assign a reject reason to the invalid ones.

A row's reject reason is the first of these that applies:

    bad_quoting     its line has an unclosed quote, when quote handling is enabled
    short_line      its line ends before the last field that the load reads
    bad_key         an order whose key is not an integer
    bad_date        a date that is missing or unparseable
    bad_number      a number that is neither blank nor parseable
    unknown_nation  a customer or supplier whose nation is not among the accepted nations
    unknown_region  a customer or supplier whose nation's region is not among the accepted regions
"""

from collections.abc import Iterable, Mapping
from copy import copy
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnotnull, isnull, when
from pyspark.sql.types import StringType

from orderloom.functions.forms import DATE, INT
from orderloom.operators.grouping import first_per_key
from orderloom.operators.joins import lookup
from orderloom.operators.rows import (
    select_columns,
    union_all,
    with_column_pushdown_barrier,
)
from orderloom.plans.projections import select_region_names
from orderloom.runtime.concurrency import run_concurrently
from orderloom.runtime.scratch import materialize
from orderloom.schemas.source import (
    CUSTOMER,
    NATION,
    ORDER,
    REGION,
    SUPPLIER,
    SourceTable,
)
from orderloom.sinks.quarantine import REASON, SOURCE, as_json, to_quarantine_rows
from orderloom.sources.delimited import FIELD_COUNT, LINE
from orderloom.sources.parquet import Sources

_TABLES_WITH_GEOGRAPHY = (CUSTOMER, SUPPLIER)


class SourceValidationError(ValueError):
    """Raised on invalid rows in strict mode. `counts` holds the row counts by source and reason."""

    def __init__(self, counts: Mapping[tuple[str, str], int]):
        self.counts = dict(sorted(counts.items()))
        details = (
            f"{source}: {count} x {reason}"
            for (source, reason), count in self.counts.items()
        )
        super().__init__(
            f"Faulty source rows, so nothing was published ({'; '.join(details)})"
        )


def with_field_reject_reason(table: SourceTable, df: DataFrame) -> DataFrame:
    """Add a `reason` column with the first failed field-level check, or null if all pass."""
    checks = []
    if FIELD_COUNT in df.columns:
        checks.append(("bad_quoting", f"{FIELD_COUNT} IS NULL"))
        checks.append(("short_line", f"{FIELD_COUNT} < {len(table.loaded_columns)}"))
    if table is ORDER and isinstance(df.schema["orderkey"].dataType, StringType):
        checks.append(("bad_key", f"{INT.read_sql('orderkey')} IS NULL"))
    formats = table.forms.items()
    checks += [
        ("bad_date", text_format.faulty_sql(name))
        for name, text_format in formats
        if text_format is DATE
    ]
    checks += [
        ("bad_number", text_format.faulty_sql(name))
        for name, text_format in formats
        if text_format is not DATE
    ]
    cases = " ".join(
        f"WHEN {condition} THEN '{reason}'" for reason, condition in checks
    )
    return with_column_pushdown_barrier(
        df, REASON, expr(f"CASE {cases} END" if cases else "string(NULL)")
    )


class Screening:
    """Source tables with a validation result for every row.

    Validating customers and suppliers requires nations and regions in `sources`. The same lookup
    enriches them with `nation_name` and `region_name`.

    A load scans its sources several times, usually for a few columns. That is cheap for columnar
    tables. For text files, set `parse_once` to eagerly materialize the validated rows in one pass.
    """

    def __init__(self, sources: Sources, parse_once: bool = False):
        self.spark = next(iter(sources.values())).sparkSession
        self._judged = {
            table: with_field_reject_reason(table, df) for table, df in sources.items()
        }
        self._cheapest_scan = sources
        if parse_once:
            staging_jobs = [
                partial(_project_for_staging, table, df)
                for table, df in self._judged.items()
            ]
            self._judged = dict(
                zip(sources, run_concurrently(self.spark, staging_jobs))
            )
            self._cheapest_scan = dict(self._judged)
        if tables_to_enrich := [
            table for table in _TABLES_WITH_GEOGRAPHY if table in sources
        ]:
            geography = self._geography()
            self._judged |= {
                table: _join_geography(self._judged[table], geography)
                for table in tables_to_enrich
            }

    def replacing(self, facts: Sources) -> "Screening":
        """Return a copy with its orders or items replaced by `facts`, which are also validated."""
        updated = copy(self)
        updated._cheapest_scan = self._cheapest_scan | facts
        updated._judged = self._judged | {
            table: with_field_reject_reason(table, facts[table]) for table in facts
        }
        return updated

    def keys(self, table: SourceTable, *columns: str) -> DataFrame:
        """Return key columns for all rows, accepted or not, without running validation."""
        return self._cheapest_scan[table].select(*columns)

    def accepted(self, table: SourceTable) -> DataFrame:
        return self._judged[table].filter(isnull(REASON)).drop(REASON)

    def faulty(self, table: SourceTable) -> DataFrame:
        return self._judged[table].filter(isnotnull(REASON))

    def rejects(
        self, tables: Iterable[SourceTable] = (), strict: bool = False
    ) -> DataFrame:
        """Return the invalid rows of `tables` (all tables by default) in the quarantine schema.

        If `strict`, count them eagerly and raise `SourceValidationError` if there are any.
        """
        rejects = union_all(self._rejects_of(table) for table in tables or self._judged)
        if not strict:
            return rejects
        if counts := rejects.groupBy(SOURCE, REASON).count().collect():
            raise SourceValidationError(
                {(source, reason): count for source, reason, count in counts}
            )
        return rejects.limit(0)

    def _rejects_of(self, table: SourceTable) -> DataFrame:
        invalid_rows = self.faulty(table)
        if LINE in invalid_rows.columns:
            return to_quarantine_rows(invalid_rows, table.file_name, col(LINE))
        return to_quarantine_rows(invalid_rows, table.name, as_json(table.columns))

    def _geography(self) -> DataFrame:
        """Return one row per nation, materialized so Spark knows its actual size and broadcasts it."""
        nations = self.accepted(NATION).select("nationkey", "nation_name", "regionkey")
        regions = select_region_names(self.accepted(REGION))
        enriched = lookup(
            nations, regions, "regionkey", "region_name", "null", "_has_region"
        )
        return materialize(
            first_per_key(enriched, "nationkey").drop("regionkey"), "geography"
        )


def _project_for_staging(table: SourceTable, judged: DataFrame) -> DataFrame:
    """Materialize the loaded columns, keeping raw lines only for rows that are or may be rejected."""
    if table not in _TABLES_WITH_GEOGRAPHY:
        judged = judged.withColumn(LINE, when(isnotnull(REASON), col(LINE)))
    return materialize(
        select_columns(judged, [*table.loaded_columns, LINE, REASON]), table.name
    )


def _join_geography(df: DataFrame, geography: DataFrame) -> DataFrame:
    reason = f"""
        CASE WHEN {REASON} IS NOT NULL THEN {REASON}
             WHEN _has_region IS NULL THEN 'unknown_nation'
             WHEN NOT _has_region THEN 'unknown_region' END
    """
    enriched = df.join(geography, "nationkey", "left")
    return enriched.withColumn(REASON, expr(reason)).drop("_has_region")
