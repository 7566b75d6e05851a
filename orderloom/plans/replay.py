"""Repair quarantined orders and items and merge them into the published table.

Every order that gains a row is rebuilt from the load's sources and all rows recovered since that
load. Each step is therefore idempotent, and the last one commits the replay:

1. Write the repaired rows to `<location>/recovered`, partitioned by the quarantine version they
   came from.
2. Replace the affected orders in the table in a single commit.
3. Overwrite the quarantine with the remaining rejects, recording the replayed version in its notes.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    expr,
    from_json,
    inline,
    isnull,
    lit,
    struct,
    translate,
    when,
)
from pyspark.sql.types import StructType

from orderloom.functions.forms import DATE, INT, NUMBER, TextFormat
from orderloom.operators.conform import convert_fields
from orderloom.operators.grouping import aggregate_by_key
from orderloom.operators.rows import agg_exprs, select_columns, union_all
from orderloom.plans.screening import Screening, with_field_reject_reason
from orderloom.plans.upsert import replace_orders
from orderloom.runtime.scratch import materialize
from orderloom.schemas.source import ITEM, ORDER, SourceTable
from orderloom.schemas.warehouse import ORDER_FIELDS
from orderloom.sinks.quarantine import (
    REASON,
    RECORD,
    SOURCE,
    as_json,
    get_quarantine_table,
)
from orderloom.sinks.table import Table
from orderloom.sources.delimited import LINE, split_source_lines
from orderloom.sources.parquet import Sources

Repairs = Mapping[TextFormat, Callable[[Column], Column]]

_REPLAYED = "replayed"
_QUARANTINE_VERSION = "quarantine_version"
_RECOVERED_SCHEMA = f"{SOURCE} string, {RECORD} string, {_QUARANTINE_VERSION} int"


def in_quotes(text: Column) -> Column:
    return concat(lit('"'), text, lit('"'))


def comma_to_point(text: Column) -> Column:
    return translate(text, ",", ".")


DEFAULT_REPAIRS = {DATE: in_quotes, NUMBER: comma_to_point, INT: comma_to_point}


def replay_quarantine(
    sources: Screening,
    location: str,
    repairs: Repairs = DEFAULT_REPAIRS,
    respect_quotes: bool = False,
) -> int:
    """Recover quarantined orders and items that are valid after `repairs`, and return their count.

    Each repair applies to the invalid values of its format. `sources` and `respect_quotes` must
    match the load that wrote the table. Items orphaned in that load are nested once their order is
    recovered. All other rows stay in the quarantine unchanged.
    """
    quarantine = get_quarantine_table(Table(sources.spark, location))
    version = quarantine.version()
    rejects = quarantine.read(version=version)
    repaired_dfs = [
        _repair_rejects(rejects, sources, table, repairs, respect_quotes)
        for table in (ORDER, ITEM)
    ]
    repaired = materialize(union_all(repaired_dfs), "mended-rows")
    if not (count := repaired.count()):
        return 0

    recovered = _recovered_table(sources.spark, location)
    new_records = repaired.select(
        SOURCE, RECORD, lit(version).alias(_QUARANTINE_VERSION)
    )
    recovered.replace_partitions(new_records, [version])
    replayed_versions = [*quarantine.notes().get(_REPLAYED, []), version]

    affected = _get_affected_rows(
        sources, new_records, recovered.read(replayed_versions)
    )
    replace_orders(sources.replacing(affected), location)
    remaining_rejects = rejects.join(
        repaired.select("reject.*"), rejects.columns, "left_anti"
    )
    quarantine.replace(remaining_rejects, {_REPLAYED: replayed_versions})
    return count


def replay_report(sources: Screening, location: str) -> DataFrame:
    """Report how each row of the table was affected by the replays since its load.

    The `action` column is inserted, updated or kept.
    """
    table = Table(sources.spark, location)
    quarantine = get_quarantine_table(table)
    recovered = _recovered_table(sources.spark, location).read(
        quarantine.notes().get(_REPLAYED, [])
    )
    affected = _get_affected_rows(sources, recovered, recovered)
    item_totals = aggregate_by_key(
        affected[ITEM],
        "orderkey",
        *agg_exprs(item_count="count(*)", recovered_items="count(recovered)"),
        F.sum(NUMBER.read("l_quantity")).alias("quantity"),
    )
    headers = convert_fields(
        affected[ORDER].join(item_totals, "orderkey", "left"), ORDER_FIELDS
    )

    # Stored rows carry no lineage, so match them on their values. A recovered order may be identical
    # to a loaded one, so count the duplicates and explode them back into rows after the join.
    fingerprint = expr(
        "struct(orderkey, orderdate, totalprice, coalesce(item_count, 0) AS item_count, "
        "round(quantity, 2) AS quantity) AS looks"
    )
    changes = aggregate_by_key(
        headers.select(fingerprint, "recovered", "recovered_items"),
        "looks",
        *agg_exprs(inserted="count(recovered)", gained="max(recovered_items)"),
    )
    stored = table.read().selectExpr(
        "*",
        "CAST(size(items.quantity) AS BIGINT) AS item_count",
        "aggregate(items.quantity, double(NULL), (a, b) -> coalesce(a + b, a, b)) AS quantity",
    )
    return (
        aggregate_by_key(
            stored.select(fingerprint), "looks", F.count("*").alias("copies")
        )
        .join(changes, "looks", "left")
        .withColumn("copy", expr("explode(sequence(1, copies))"))
        .selectExpr(
            "looks.orderkey",
            "IF(copy <= inserted, 'inserted', IF(gained > 0, 'updated', 'kept')) AS action",
            "looks.orderdate",
            "looks.totalprice",
            "looks.item_count",
            "coalesce(gained, 0) AS recovered_items",
            "looks.quantity",
        )
    )


def _get_affected_rows(
    sources: Screening, changed_records: DataFrame, recovered: DataFrame
) -> Sources:
    """Return the accepted and `recovered` orders and items whose order key is in `changed_records`.

    Keys are compared in the table's storage type, since that is how rows are matched for replacement.
    """
    join_key = col("orderkey").try_cast("double")
    changed_rows = union_all(
        _parse_json_records(changed_records, sources, table) for table in (ORDER, ITEM)
    )
    affected_keys = materialize(
        changed_rows.select(join_key.alias("key")).distinct(), "touched-keys"
    )

    def select_affected(table: SourceTable) -> DataFrame:
        accepted = select_columns(sources.accepted(table), table.loaded_columns)
        recovered_rows = _parse_json_records(
            recovered, sources, table, lit(True).alias("recovered")
        )
        return union_all([accepted, recovered_rows]).join(
            affected_keys, join_key == col("key"), "left_semi"
        )

    return {table: select_affected(table) for table in (ORDER, ITEM)}


def _recovered_table(spark: SparkSession, location: str) -> Table:
    return Table(
        spark,
        f"{location}/recovered",
        StructType.fromDDL(_RECOVERED_SCHEMA),
        _QUARANTINE_VERSION,
    )


def _parse_json_records(
    records: DataFrame, sources: Screening, table: SourceTable, *extra_cols: Column
) -> DataFrame:
    """Parse a table's JSON records into its loaded columns, and append `extra_cols`."""
    schema = select_columns(sources.accepted(table), table.loaded_columns).schema
    fields = inline(array(from_json(RECORD, schema)))
    return records.filter(col(SOURCE) == table.name).select(fields, *extra_cols)


def _repair_rejects(
    rejects: DataFrame,
    sources: Screening,
    table: SourceTable,
    repairs: Repairs,
    respect_quotes: bool,
) -> DataFrame:
    """Return a table's successfully repaired rows, with the new `record` and the original `reject`."""
    reject = struct(*rejects.columns).alias("reject")
    repairable = rejects.filter(col(REASON).isin("bad_date", "bad_number"))
    lines = repairable.filter(col(SOURCE) == table.file_name)
    lines = lines.select(col(RECORD).alias(LINE), reject)
    repair_exprs = {
        name: when(expr(text_format.faulty_sql(name)), repair(col(name))).otherwise(
            col(name)
        )
        for name, text_format in table.forms.items()
        if (repair := repairs.get(text_format))
    }

    def repair_and_validate(df: DataFrame) -> DataFrame:
        valid_rows = with_field_reject_reason(
            table, df.withColumns(repair_exprs)
        ).filter(isnull(REASON))
        record = as_json(table.loaded_columns).alias(RECORD)
        return valid_rows.select(lit(table.name).alias(SOURCE), record, "reject")

    from_tables = repair_and_validate(
        _parse_json_records(repairable, sources, table, reject)
    )
    return from_tables.union(
        repair_and_validate(split_source_lines(lines, table, respect_quotes))
    )
