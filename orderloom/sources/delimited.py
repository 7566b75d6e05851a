"""Read an export: eight semicolon-delimited files, each with a header line."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    lit,
    regexp_extract_all,
    split,
    when,
    xxhash64,
)

from orderloom.functions.forms import DATE
from orderloom.functions.names import quoted
from orderloom.operators.rows import (
    select_with_pushdown_barrier,
    with_column_pushdown_barrier,
)
from orderloom.runtime import files
from orderloom.schemas.source import SOURCE_TABLES, SourceTable
from orderloom.sources.parquet import Sources

LINE = "line"
FIELD_COUNT = "field_count"
SEPARATOR = ";"

# Matches one field and its trailing separator, anchored at the end of the previous match. A field
# is either quoted, with "" as an escaped quote, or doesn't start with a quote. Possessive
# quantifiers keep the regex engine from recursing on long fields.
QUOTED_FIELD_PATTERN = r'\G("(?:[^"]++|"")*+"|(?!")[^;]*+);'


def skip_headers(text_df: DataFrame) -> DataFrame:
    """Drop each file's first line and all empty lines from a batch or streaming text scan.

    Headers are identified by position only, since a file may repeat its header later or start with
    something else. The CSV reader can't be used because it also drops lines containing only spaces.
    A task reads its files sequentially, so a header is the line that starts a file's first block.
    Detecting it requires the previous row, which column expressions can't access without a shuffle.
    """
    in_first_block = col("_metadata.file_block_start") == 0
    block_id = when(in_first_block, xxhash64("_metadata.file_path")).otherwise(0)

    def drop_first_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prev_block_id = np.zeros(1, np.int64)
        for batch in batches:
            block_ids = np.concatenate([prev_block_id, batch["block"].to_numpy()])
            is_header = (block_ids[1:] != 0) & (block_ids[1:] != block_ids[:-1])
            prev_block_id = block_ids[-1:]
            yield batch.select([LINE]).filter(pa.array(~is_header))

    tagged_df = text_df.select(col("value").alias(LINE), block_id.alias("block"))
    return tagged_df.mapInArrow(drop_first_lines, f"{LINE} string").filter(
        col(LINE) != ""
    )


def read_lines(
    spark: SparkSession, location: str, spread_over: int | None = None
) -> DataFrame:
    """Read the data lines of a file, or of a directory of shards that each have a header.

    `spread_over` repartitions the lines into that many partitions, for unsplittable compressed files.
    """
    lines_df = skip_headers(spark.read.text(location, recursiveFileLookup=True))
    return lines_df.repartition(spread_over) if spread_over else lines_df


def filter_data_lines(
    export_lines_df: DataFrame, table: SourceTable | None = None
) -> DataFrame:
    """Drop headers and empty lines from numbered export lines, optionally filtering to `table`."""
    if table:
        export_lines_df = export_lines_df.filter(col("file_name") == table.file_name)
    return export_lines_df.filter((col("line_no") != 1) & (col(LINE) != ""))


def split_fields(lines_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add `columns` and `field_count` by splitting lines on every separator, even inside quotes.

    Quotes are preserved. Empty fields become empty strings, missing fields become null, and extra
    fields are dropped.
    """
    split_df = with_column_pushdown_barrier(lines_df, "_pieces", split(LINE, SEPARATOR))
    count_expr = f"size(_pieces) AS {FIELD_COUNT}"
    return split_df.selectExpr("*", *_positional_field_exprs(columns), count_expr).drop(
        "_pieces"
    )


def split_quoted_fields(lines_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Split lines like `split_fields`, but respect quoting and unquote the values.

    `field_count` is null if a quote is never closed, or is closed before its field ends.
    """
    terminated_line = concat(LINE, lit(SEPARATOR))
    split_df = with_column_pushdown_barrier(
        lines_df,
        "_pieces",
        regexp_extract_all(terminated_line, lit(QUOTED_FIELD_PATTERN)),
    )

    # Matching stops at the first field with malformed quoting, so the rejoined line is incomplete.
    count_expr = f"IF(array_join(_pieces, '{SEPARATOR}') = {LINE}, size(_pieces), NULL) AS {FIELD_COUNT}"
    fields_df = select_with_pushdown_barrier(
        split_df,
        *lines_df.columns,
        *map(expr, [*_positional_field_exprs(columns), count_expr]),
    )
    return fields_df.withColumns({name: _unquote(quoted(name)) for name in columns})


def _positional_field_exprs(columns: Sequence[str]) -> list[str]:
    return [
        f"get(_pieces, {index}) AS {quoted(name)}" for index, name in enumerate(columns)
    ]


def _unquote(field: str) -> Column:
    unquoted_expr = f"""replace(substr({field}, 2, length({field}) - 2), '""', '"')"""
    return expr(f"""IF(startswith({field}, '"'), {unquoted_expr}, {field})""")


def parse_quoted_field_arrays(export_lines_df: DataFrame) -> DataFrame:
    """Add a `fields` array with one unquoted value per source column, null if empty or missing.

    The array itself is null for lines with malformed quoting.
    """
    column_counts = {table.file_name: len(table.columns) for table in SOURCE_TABLES}
    when_clauses = " ".join(
        f"WHEN '{name}' THEN {count}" for name, count in column_counts.items()
    )
    field_names = [f"_field_{index}" for index in range(max(column_counts.values()))]
    fields_sql = ", ".join(f"nullif({name}, '')" for name in field_names)
    array_expr = f"slice(array({fields_sql}), 1, CASE file_name {when_clauses} END)"
    return split_quoted_fields(export_lines_df, field_names).selectExpr(
        *export_lines_df.columns,
        f"IF({FIELD_COUNT} IS NULL, NULL, {array_expr}) AS fields",
    )


def locate_files(spark: SparkSession, prefix: str) -> dict[SourceTable, str]:
    """Return the paths of the eight export files. `prefix` is a directory or a file name prefix."""
    if not prefix.endswith("/") and files.is_folder(spark, prefix):
        prefix += "/"
    locations = {table: prefix + table.file_name for table in SOURCE_TABLES}
    if missing := [
        path for path in locations.values() if not files.exists(spark, path)
    ]:
        raise FileNotFoundError(f"The export lacks {', '.join(missing)}")
    return locations


def read_export(
    spark: SparkSession,
    prefix: str,
    respect_quotes: bool = False,
    spread_over: int | None = None,
) -> Sources:
    """Read the eight files under `prefix` as string columns, plus `line` and `field_count`."""
    return {
        table: split_source_lines(
            read_lines(spark, location, spread_over), table, respect_quotes
        )
        for table, location in locate_files(spark, prefix).items()
    }


def split_export_lines(
    export_lines_df: DataFrame, respect_quotes: bool = False
) -> Sources:
    """Parse an export stored as a table of numbered lines, as `read_export` does for files."""
    return {
        table: split_source_lines(
            filter_data_lines(export_lines_df, table), table, respect_quotes
        )
        for table in SOURCE_TABLES
    }


def split_source_lines(
    lines_df: DataFrame, table: SourceTable, respect_quotes: bool
) -> DataFrame:
    """Split a source table's lines into its columns, in the formats that the load expects."""
    if not respect_quotes:
        return split_fields(lines_df, table.columns)
    # The load expects dates to be quoted, so restore their quotes.
    date_columns = [
        name for name, field_format in table.forms.items() if field_format is DATE
    ]
    quoted_dates = {name: concat(lit('"'), name, lit('"')) for name in date_columns}
    return split_quoted_fields(lines_df, table.columns).withColumns(quoted_dates)
