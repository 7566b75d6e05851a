"""Append incoming orders to a table and quarantine the rejected ones.

The table and the quarantine are two partitions of a single Spark file sink, so the input is read
once and the sink's metadata log commits each batch to both exactly once:

    <location>/rows/outcome=accepted/
    <location>/rows/outcome=quarantined/
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType

from orderloom.operators.conform import convert_fields
from orderloom.operators.grouping import first_per_key
from orderloom.operators.rows import select_columns
from orderloom.plans.projections import select_customer_fields
from orderloom.plans.screening import Screening, with_field_reject_reason
from orderloom.runtime.scratch import materialize
from orderloom.schemas.source import CUSTOMER, ORDER
from orderloom.schemas.warehouse import ORDER_FIELDS, subset_schema
from orderloom.sinks.quarantine import REASON, RECORD, as_json
from orderloom.sources.delimited import LINE, skip_headers, split_fields
from orderloom.streaming.running import StreamConfig, read_landing_stream, start

OUTCOME = "outcome"
ACCEPTED = "accepted"
QUARANTINED = "quarantined"

_ORDER_KEY = StructField("orderkey", LongType())
_ORDER_SOURCE_FIELDS = subset_schema(ORDER_FIELDS, ORDER.columns[1:])
INGESTED_ORDER = StructType(
    [_ORDER_KEY, StructField("custkey", StringType()), *_ORDER_SOURCE_FIELDS]
)
ENRICHED_ORDER = StructType([_ORDER_KEY, *ORDER_FIELDS[1:]])
_REJECT_SCHEMA = StructType().add(REASON, StringType()).add(RECORD, StringType())


def ingest_order_files(
    spark: SparkSession,
    landing_dir: str,
    location: str,
    config: StreamConfig = StreamConfig(),
) -> StreamingQuery:
    """Parse and validate incoming delimited order files, and append them as `INGESTED_ORDER`."""
    lines_df = skip_headers(
        read_landing_stream(spark, landing_dir, "value string", config, "text")
    )
    orders_df = split_fields(lines_df, ORDER.columns)
    return _start_append_stream(
        _judged(orders_df, col(LINE)), INGESTED_ORDER, location, config
    )


def customer_lookup(sources: Screening) -> DataFrame:
    """Build a lookup with one row per customer key, materialized to avoid per-batch recomputation."""
    customers_df = select_customer_fields(sources.accepted(CUSTOMER))
    return materialize(first_per_key(customers_df, CUSTOMER.key), "customer-lookup")


def enrich_arriving_orders(
    customers_df: DataFrame,
    landing_dir: str,
    location: str,
    config: StreamConfig = StreamConfig(),
) -> StreamingQuery:
    """Left join incoming orders to `customer_lookup` rows and append them as `ENRICHED_ORDER`."""
    orders_df = read_landing_stream(
        customers_df.sparkSession, landing_dir, ORDER.schema, config
    )
    enriched_df = _judged(orders_df, as_json(ORDER.columns)).join(
        customers_df, "custkey", "left"
    )
    return _start_append_stream(enriched_df, ENRICHED_ORDER, location, config)


def read_accepted_orders(
    spark: SparkSession, location: str, schema: StructType
) -> DataFrame:
    """Read the orders accepted so far by the ingest or enrichment job at `location`."""
    return _read_by_outcome(spark, location, schema, ACCEPTED)


def read_quarantined_orders(spark: SparkSession, location: str) -> DataFrame:
    """Read the reject reason and raw record of each order quarantined at `location`."""
    return _read_by_outcome(spark, location, _REJECT_SCHEMA, QUARANTINED)


def _judged(orders_df: DataFrame, raw_record: Column) -> DataFrame:
    validated_df = with_field_reject_reason(ORDER, orders_df)
    is_rejected = isnotnull(REASON)
    outcome = when(is_rejected, QUARANTINED).otherwise(ACCEPTED)
    return validated_df.withColumns(
        {RECORD: when(is_rejected, raw_record), OUTCOME: outcome}
    )


def _start_append_stream(
    validated_df: DataFrame, schema: StructType, location: str, config: StreamConfig
) -> StreamingQuery:
    output_df = select_columns(
        validated_df, [*schema.names, *_REJECT_SCHEMA.names, OUTCOME]
    )
    writer = convert_fields(output_df, schema, screened=True).writeStream.format(
        "parquet"
    )
    sink = writer.partitionBy(OUTCOME).option("path", f"{location}/rows")
    return start(validated_df.sparkSession, sink, location, config)


def _read_by_outcome(
    spark: SparkSession, location: str, schema: StructType, outcome: str
) -> DataFrame:
    read_schema = StructType([*schema, StructField(OUTCOME, StringType())])
    df = spark.read.schema(read_schema).parquet(f"{location}/rows")
    return df.filter(col(OUTCOME) == outcome).drop(OUTCOME)
