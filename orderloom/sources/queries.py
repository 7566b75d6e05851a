"""Parse the export lines in a data directory into fields."""

from pyspark.sql import DataFrame, SparkSession

from orderloom.schemas.source import ITEM
from orderloom.sources.delimited import (
    filter_data_lines,
    parse_quoted_field_arrays,
    split_fields,
)
from orderloom.sources.parquet import read_table


def parse_delimited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split item lines into named string columns on every semicolon, ignoring quoting."""
    lines_df = filter_data_lines(read_table(spark, data_dir, "export_lines"), ITEM)
    return split_fields(lines_df, ITEM.columns).select(
        "shard", "line_no", *ITEM.columns
    )


def parse_delimited_quoted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the lines of all files into field arrays, treating quoted semicolons as literals."""
    lines_df = filter_data_lines(read_table(spark, data_dir, "export_lines"))
    return parse_quoted_field_arrays(lines_df).select(
        "file_name", "shard", "line_no", "fields"
    )
