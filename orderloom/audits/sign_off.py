"""Source-to-target reconciliation of row counts and control totals for a nested load."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, regexp_replace

from orderloom.functions.forms import EXACT
from orderloom.operators.rows import agg_exprs, union_all
from orderloom.plans.screening import Screening
from orderloom.reports.items import explode_items
from orderloom.runtime.scratch import materialize
from orderloom.schemas.source import (
    CUSTOMER,
    ITEM,
    OFFER,
    ORDER,
    PRODUCT,
    SUPPLIER,
    SourceTable,
)
from orderloom.sinks.quarantine import SOURCE, get_quarantine_table
from orderloom.sinks.table import Table

_RECONCILED_TABLES = (CUSTOMER, SUPPLIER, PRODUCT, OFFER, ORDER, ITEM)
_COUNT_COLUMNS = (
    "source_rows",
    "rejected_rows",
    "loaded_rows",
    "shadowed_rows",
    "unused_rows",
)
_TOTAL_COLUMNS = (
    "loaded_amount",
    "stored_rows",
    "stored_amount",
    "implied_rows",
    "implied_amount",
)


class LoadMismatchError(ValueError):
    """Raised when the loaded data does not reconcile with its sources."""


def reconcile_load(sources: Screening, table: Table) -> DataFrame:
    """Return row counts by outcome for each non-static source, plus totals for orders and items.

    Each row is rejected, loaded, shadowed (another row with its key was loaded) or unused. Rejected
    and stored metrics are read from the quarantine and the target table. If they do not match the
    sources to the cent, raises `LoadMismatchError` listing the mismatched sources.
    """
    grouped_metrics = union_all(
        [*_source_metrics(sources), *_load_metrics(table)]
    ).groupBy("table_name")
    count_aggs = [coalesce(F.sum(name), lit(0)).alias(name) for name in _COUNT_COLUMNS]
    report = grouped_metrics.agg(
        *count_aggs, *[F.sum(name).alias(name) for name in _TOTAL_COLUMNS]
    )
    report = report.filter(
        col("table_name").isin([source.name for source in _RECONCILED_TABLES])
    )
    report = materialize(report, "load-account")

    is_reconciled = f"""{_COUNT_COLUMNS[0]} = {" + ".join(_COUNT_COLUMNS[1:])}
        AND stored_rows <=> implied_rows AND stored_amount <=> implied_amount"""
    if mismatched_tables := sorted(
        row.table_name for row in report.filter(~expr(is_reconciled)).collect()
    ):
        raise LoadMismatchError(
            f"{table.location} disagrees with {', '.join(mismatched_tables)}"
        )
    return report.selectExpr(
        "table_name",
        *_COUNT_COLUMNS,
        "CAST(loaded_amount AS DOUBLE)",
        "stored_rows",
        "CAST(stored_amount AS DOUBLE)",
    )


def _aggregate_metrics(
    source: SourceTable, rows: DataFrame, **metrics: str
) -> DataFrame:
    coalesced_exprs = {name: f"coalesce({sql}, 0)" for name, sql in metrics.items()}
    return rows.agg(lit(source.name).alias("table_name"), *agg_exprs(**coalesced_exprs))


def _load_metrics(table: Table) -> list[DataFrame]:
    table_name = regexp_replace(SOURCE, r"\.csv$", "").alias("table_name")
    rejected_counts = (
        get_quarantine_table(table)
        .read()
        .groupBy(table_name)
        .agg(count("*").alias("rejected_rows"))
    )
    orders = table.read()
    amounts = {
        ORDER: orders.select("totalprice"),
        ITEM: explode_items(orders, [], ["extendedprice"]),
    }
    metrics = {
        "stored_rows": "count(*)",
        "stored_amount": "sum(CAST(amount AS DECIMAL(14, 2)))",
    }
    return [
        rejected_counts,
        *(
            _aggregate_metrics(source, df.toDF("amount"), **metrics)
            for source, df in amounts.items()
        ),
    ]


def _source_metrics(sources: Screening) -> list[DataFrame]:
    orders = sources.accepted(ORDER).withColumn("amount", EXACT.read("totalprice"))
    order_key_counts = orders.groupBy("orderkey").agg(count("*").alias("repeats"))
    items = sources.accepted(ITEM).withColumn("amount", EXACT.read("l_extendedprice"))
    items = items.join(order_key_counts, "orderkey", "left").select(
        *OFFER.key, "amount", "repeats"
    )
    items = materialize(items, "accounted-items")

    metrics = [
        _aggregate_metrics(
            table, sources.keys(table, *table.key), source_rows="count(*)"
        )
        for table in _RECONCILED_TABLES
    ]
    for source, rows in ((ORDER, orders.withColumn("repeats", lit(1))), (ITEM, items)):
        metrics.append(
            _aggregate_metrics(
                source,
                rows,
                loaded_rows="count(repeats)",
                unused_rows="count(*) - count(repeats)",
                loaded_amount="sum(amount) FILTER (WHERE repeats > 0)",
                implied_rows="sum(repeats)",
                implied_amount="sum(amount * repeats)",
            )
        )
    loaded_items = items.filter("repeats > 0")
    for source in (CUSTOMER, SUPPLIER, PRODUCT, OFFER):
        fact_df = orders if source is CUSTOMER else loaded_items
        dimension_keys = sources.accepted(source).selectExpr(
            *source.key, "true AS held"
        )
        grouped = union_all(
            [dimension_keys, fact_df.select(*source.key).dropna()]
        ).groupBy(*source.key)
        metrics.append(
            _aggregate_metrics(
                source,
                grouped.agg(
                    *agg_exprs(held="count(held)", named="count(*) > count(held)")
                ),
                loaded_rows="count_if(named AND held > 0)",
                shadowed_rows="sum(held - 1) FILTER (WHERE named AND held > 0)",
                unused_rows="sum(held) FILTER (WHERE NOT named)",
            )
        )
    return metrics
