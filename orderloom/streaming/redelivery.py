"""Deduplicate redelivered rows in a stream, with no limit on the time between duplicates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import current_timestamp

from orderloom.functions.keys import row_digest
from orderloom.operators.rows import agg_exprs


def deduplicate_stream(stream_df: DataFrame, *columns: Column | str) -> DataFrame:
    """Emit `columns` once per distinct row, in the first batch containing it. Requires update mode.

    `dropDuplicates` would shuffle all duplicates of a row to one task. An aggregation combines them
    before the shuffle instead. It outputs the rows updated by each batch, and a row is new if its
    first and last batch timestamps are equal. The state stores a digest instead of the full row.
    """
    hashed_df = stream_df.select(
        row_digest(stream_df.columns).alias("_digest"), *columns
    )
    timestamped_df = hashed_df.withColumn("_batch_time", current_timestamp())
    aggregated_df = timestamped_df.groupBy(*hashed_df.columns).agg(
        *agg_exprs(_first="min(_batch_time)", _last="max(_batch_time)")
    )
    return aggregated_df.filter("_first = _last").drop("_digest", "_first", "_last")
