"""Export a small, self-contained sample of the sources for development."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from orderloom.functions.keys import hash_bucket
from orderloom.operators.grouping import aggregate_by_key
from orderloom.operators.rows import select_columns, union_all
from orderloom.runtime.concurrency import run_concurrently
from orderloom.schemas.source import (
    CUSTOMER,
    ITEM,
    NATION,
    OFFER,
    ORDER,
    PRODUCT,
    REGION,
    SUPPLIER,
    SourceTable,
)
from orderloom.sinks.table import Snapshot, Table
from orderloom.sources.parquet import Sources

DEFAULT_SAMPLE_BUCKETS = 26


def export_sample(
    sources: Sources, location: str, num_buckets: int = DEFAULT_SAMPLE_BUCKETS
) -> Sources:
    """Publish the orders in `num_buckets` of 256 hash buckets, with their items and referenced rows.

    Orders are sampled by key hash, so the sample is deterministic and a larger one is a superset of
    a smaller one. Each dimension is filtered by the staged samples of the tables that reference it.
    The previous sample is replaced only after all eight tables are staged.
    """
    spark = sources[ORDER].sparkSession
    targets = {table: Table(spark, f"{location}/{table.name}") for table in sources}
    staged: dict[SourceTable, Snapshot] = {}

    def stage_samples(samples: Sources) -> None:
        writes = [partial(targets[table].stage, df) for table, df in samples.items()]
        staged.update(zip(samples, run_concurrently(spark, writes)))

    def read_staged(table: SourceTable) -> DataFrame:
        return targets[table].rows_of(staged[table])

    def select_referenced(
        table: SourceTable, by: list[SourceTable], foreign_key: Sequence[str] = ()
    ) -> DataFrame:
        keys = union_all(
            select_columns(read_staged(child), foreign_key or table.key) for child in by
        ).toDF(*table.key)
        return sources[table].join(
            aggregate_by_key(keys, table.key), list(table.key), "left_semi"
        )

    is_sampled = hash_bucket("orderkey") < num_buckets
    orders = sources[ORDER].filter(is_sampled)
    items = (
        sources[ITEM]
        .filter(is_sampled)
        .join(aggregate_by_key(orders, "orderkey"), "orderkey", "left_semi")
    )
    stage_samples({ORDER: orders, ITEM: items})
    stage_samples(
        {CUSTOMER: select_referenced(CUSTOMER, by=[ORDER])}
        | {
            table: select_referenced(table, by=[ITEM])
            for table in (PRODUCT, SUPPLIER, OFFER)
        }
    )
    stage_samples({NATION: select_referenced(NATION, by=[CUSTOMER, SUPPLIER])})
    stage_samples(
        {REGION: select_referenced(REGION, by=[NATION], foreign_key=["regionkey"])}
    )

    for table, target in targets.items():
        target.publish(staged[table])
    return {table: target.read() for table, target in targets.items()}


def count_rows_per_key(tables: Sources) -> DataFrame:
    """Count each table's rows, grouped by its first column."""
    keys = union_all(
        df.selectExpr(
            f"'{table.name}' AS table_name", f"{table.columns[0]} AS key_value"
        )
        for table, df in tables.items()
    )
    return keys.groupBy("table_name", "key_value").agg(count("*").alias("row_count"))
