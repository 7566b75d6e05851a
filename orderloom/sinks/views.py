"""Register tables as catalog views for dashboards and SQL users."""

from __future__ import annotations

from typing import TYPE_CHECKING
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from orderloom.functions.names import quoted
from orderloom.operators.grouping import other_columns
from orderloom.runtime import files
from orderloom.schemas.warehouse import ITEM_POSITION, ITEMS

if TYPE_CHECKING:
    from orderloom.sinks.table import Table


def quote_table_identifier(name: str) -> str:
    """Quote a table name, optionally database-qualified, for use in SQL."""
    return ".".join(map(quoted, name.split(".")))


def files_as_relation(
    spark: SparkSession, location: str, file_format: str = "parquet"
) -> str:
    """Return a SQL relation that reads the files at `location`."""
    return f"{file_format}.{quoted(files.qualify_path(spark, location))}"


def table_as_relation(table: Table) -> str:
    """Return a SQL subquery that reads the table's current snapshot."""
    snapshot = table.snapshot()

    def build_select_list(stored_columns: list[str]) -> str:
        return ", ".join(
            (
                quoted(field.name)
                if field.name in stored_columns
                else f"CAST(NULL AS {field.dataType.simpleString()}) AS {quoted(field.name)}"
            )
            for field in snapshot.schema
        )

    def build_write_relation(write_id: str) -> str:
        path = f"{table.location}/data/{write_id}"
        if snapshot.file_format != "json":
            return files_as_relation(table.spark, path, snapshot.file_format)
        # JSON files carry no schema, so parse with an explicit one to avoid type inference.
        data_schema = StructType(
            [f for f in snapshot.schema if f.name != snapshot.partition_by]
        )
        parse_expr = f"inline(array(from_json(value, '{data_schema.simpleString()}')))"
        partition_sql = (
            f", {quoted(snapshot.partition_by)}" if snapshot.partition_by else ""
        )
        return f"(SELECT {parse_expr}{partition_sql} FROM {files_as_relation(table.spark, path, 'text')})"

    def build_current_rows_query(write_id: str) -> str:
        source = build_write_relation(write_id)
        stored_columns = table.spark.sql(f"SELECT * FROM {source}").columns
        if not snapshot.partition_by:
            return f"SELECT {build_select_list(stored_columns)} FROM {source}"
        values = ", ".join(
            f"'{value or ''}'" for value in snapshot.partitions_of(write_id)
        )
        partition_expr = (
            f"coalesce(CAST({quoted(snapshot.partition_by)} AS STRING), '')"
        )
        return f"SELECT {build_select_list(stored_columns)} FROM {source} WHERE {partition_expr} IN ({values})"

    queries = [
        build_current_rows_query(write_id)
        for write_id in sorted(set(snapshot.writes.values()))
    ]
    return (
        "("
        + " UNION ALL ".join(queries or [f"SELECT {build_select_list([])} WHERE false"])
        + ")"
    )


def publish_view(spark: SparkSession, name: str, query: str) -> DataFrame:
    """Create or replace the view `name`, which may be database-qualified."""
    spark.sql(f"CREATE OR REPLACE VIEW {quote_table_identifier(name)} AS {query}")
    return spark.table(name)


def publish_table_view(name: str, table: Table) -> None:
    """Create or replace the view `name` over the table's current snapshot."""
    table.spark.sql(
        f"CREATE OR REPLACE VIEW {quote_table_identifier(name)} COMMENT '{_view_comment(table)}' "
        f"AS SELECT * FROM {table_as_relation(table)}"
    )


def is_view_of_table(name: str, table: Table) -> bool:
    """Return whether `name` exists in the session catalog and still points to `table`."""
    catalog = table.spark.catalog
    exists = catalog.tableExists(quote_table_identifier(name))
    return exists and catalog.getTable(
        quote_table_identifier(name)
    ).description == _view_comment(table)


def _view_comment(table: Table) -> str:
    return f"The current rows of {quote(files.qualify_path(table.spark, table.location), safe='/:')}"


def publish_reporting_view(
    spark: SparkSession, name: str, nested_relation: str
) -> DataFrame:
    """Publish the dashboard view, which flattens `nested_relation` to one row per item.

    Orders without items keep one row. The view is not materialized, so it reflects updates when
    `nested_relation` is a named table.
    """
    orders_df = spark.sql(f"SELECT * FROM {nested_relation}")
    order_fields = ", ".join(map(quoted, other_columns(orders_df, ITEMS)))
    return publish_view(
        spark,
        name,
        f"""SELECT {order_fields}, place AS {ITEM_POSITION}, item.*
            FROM {nested_relation} LATERAL VIEW OUTER posexplode({ITEMS}) AS place, item""",
    )
