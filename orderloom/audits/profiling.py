"""Exact column profiles."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import count
from pyspark.sql.types import IntegralType, StructField

from orderloom.functions.names import quoted
from orderloom.operators.rows import agg_exprs, union_all
from orderloom.schemas.source import SourceTable
from orderloom.sources.parquet import Sources


def list_columns(sources: Sources) -> DataFrame:
    """Return one sequentially numbered row per column across all tables, including empty ones."""
    names = [(table.name, name) for table, df in sources.items() for name in df.columns]
    arrow_table = pa.table(
        [range(len(names)), *zip(*names)], ["column_no", "table_name", "column_name"]
    )
    return next(iter(sources.values())).sparkSession.createDataFrame(arrow_table)


def profile_columns(sources: Sources) -> DataFrame:
    """Compute row, null, empty-string and distinct counts, plus min and max, for every column.

    Integer columns are compared numerically and all others as strings. Each table is scanned once
    and unpivoted. Values are partially aggregated before the shuffle, so frequent values do not
    cause skew.
    """
    columns = [(table, field) for table, df in sources.items() for field in df.schema]

    def unpivot_table(table: SourceTable, df: DataFrame) -> DataFrame:
        exprs = [
            _profile_value_sql(i, field)
            for i, (source, field) in enumerate(columns)
            if source is table
        ]
        return df.selectExpr(
            f"stack({len(exprs)}, {', '.join(exprs)}) AS (column_no, number, text)"
        )

    values = union_all(unpivot_table(table, df) for table, df in sources.items())
    profiles = (
        values.groupBy("column_no", "number", "text")
        .agg(count("*").alias("rows"))
        .groupBy("column_no")
        .agg(
            *agg_exprs(
                row_count="sum(rows)",
                null_count="sum(IF(number IS NULL AND text IS NULL, rows, 0))",
                empty_count="sum(IF(text = '', rows, 0))",
                distinct_count="count(number) + count(text)",
                min_value="coalesce(CAST(min(number) AS STRING), min(text))",
                max_value="coalesce(CAST(max(number) AS STRING), max(text))",
            )
        )
    )
    return (
        list_columns(sources)
        .join(profiles, "column_no", "left")
        .drop("column_no")
        .fillna(0)
    )


def _profile_value_sql(column_no: int, field: StructField) -> str:
    if isinstance(field.dataType, IntegralType):
        return (
            f"{column_no}, CAST({quoted(field.name)} AS BIGINT), CAST(NULL AS STRING)"
        )
    return f"{column_no}, CAST(NULL AS BIGINT), CAST({quoted(field.name)} AS STRING)"
