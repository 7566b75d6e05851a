"""Read tables from a data directory.

Each table is stored either as `<name>.parquet` (a file or directory) or as a `Table` published at
`<name>`. This lets the output of an extract or sampling job serve as the next job's input.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from orderloom.runtime import files
from orderloom.schemas.source import (
    COMMENT_LABEL,
    EXPORT_LINE,
    ORDER_VERSION,
    SOURCE_TABLES,
    SourceTable,
)
from orderloom.schemas.warehouse import NESTED_ORDER
from orderloom.sinks.table import Table

Sources = dict[SourceTable, DataFrame]

DECLARED_SCHEMAS = {
    **{table.name: table.schema for table in SOURCE_TABLES},
    "export_lines": EXPORT_LINE,
    "warehouse_orders": NESTED_ORDER,
    "purchase_orders": ORDER_VERSION,
    "comment_labels": COMMENT_LABEL,
}


def read_table(
    spark: SparkSession, data_dir: str, table: SourceTable | str
) -> DataFrame:
    """Read a table, using its declared schema if there is one and its stored schema otherwise."""
    name = table if isinstance(table, str) else table.name
    parquet_path = f"{data_dir}/{name}.parquet"
    if not files.exists(spark, parquet_path):
        return Table(spark, f"{data_dir}/{name}").read()
    reader = (
        spark.read.schema(DECLARED_SCHEMAS[name])
        if name in DECLARED_SCHEMAS
        else spark.read
    )
    return reader.parquet(parquet_path)


def read_sources(
    spark: SparkSession, data_dir: str, tables: Iterable[SourceTable] = SOURCE_TABLES
) -> Sources:
    return {table: read_table(spark, data_dir, table) for table in tables}
