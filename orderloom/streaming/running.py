"""Read landing directories as streams and start streaming queries."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from orderloom.runtime.session import temporary_settings
from orderloom.sinks.table import Table

LAST_BATCH = "last_batch"

# State is never evicted, so it must be stored on disk rather than on the executor heap. Row count
# tracking is disabled because it only feeds a metric and costs an extra lookup per row.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamConfig:
    """Trigger, batch size and state partitioning settings for a streaming job.

    Without a trigger `interval`, such as "1 minute", the job processes available files and stops.
    `state_partitions` is fixed on the first run and defaults to the session's shuffle partitions.
    """

    interval: str | None = None
    files_per_batch: int = 10_000
    state_partitions: int | None = None


def read_landing_stream(
    spark: SparkSession,
    landing_dir: str,
    schema: StructType | str,
    config: StreamConfig,
    file_format="parquet",
) -> DataFrame:
    """Stream the files under `landing_dir`, recursively. Files must appear atomically."""
    options = {
        "recursiveFileLookup": "true",
        "maxFilesPerTrigger": str(config.files_per_batch),
    }
    return spark.readStream.load(landing_dir, file_format, schema, **options)


def start(
    spark: SparkSession, writer: DataStreamWriter, location: str, config: StreamConfig
) -> StreamingQuery:
    """Start the streaming query for the table at `location`, or resume it from its checkpoint."""
    trigger = (
        {"processingTime": config.interval}
        if config.interval
        else {"availableNow": True}
    )
    settings = dict(_ROCKSDB_STATE_SETTINGS)
    if config.state_partitions:
        settings["spark.sql.shuffle.partitions"] = str(config.state_partitions)
    # A streaming query copies the session settings on start, so they can be restored afterwards.
    with temporary_settings(spark, settings):
        return writer.trigger(**trigger).start(
            checkpointLocation=f"{location}/progress"
        )


def start_merge_stream(
    stream_df: DataFrame,
    table: Table,
    merge_batch: Callable[[DataFrame, Mapping[str, int]], None],
    config: StreamConfig,
) -> StreamingQuery:
    """Merge each micro-batch of `stream_df` into `table` exactly once.

    `merge_batch` receives the batch and commit metadata, which it must commit to `table` as its last
    step. Spark replays interrupted batches; the metadata shows whether one was already committed.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        last_batch_id = table.notes().get(LAST_BATCH, -1)
        if batch_id not in (last_batch_id, last_batch_id + 1):
            raise RuntimeError(
                f"The progress is at batch {batch_id}, but the table at {last_batch_id}"
            )
        if batch_id == last_batch_id:
            # Already committed, but the state store only advances if the batch is evaluated.
            batch_df.write.format("noop").mode("append").save()
            return
        batch_df.persist()
        try:
            merge_batch(batch_df, {LAST_BATCH: batch_id})
        finally:
            batch_df.unpersist()

    writer = stream_df.writeStream.outputMode("update").foreachBatch(process_batch)
    return start(stream_df.sparkSession, writer, table.location, config)
