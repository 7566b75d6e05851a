"""Shared Spark helpers for document deduplication, partition sizing and materialization."""

import math
import pickle
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    min_by,
    octet_length,
    pmod,
    struct,
    to_json,
    xxhash64,
)

from orderloom.runtime import files
from orderloom.runtime.scratch import create_scratch_folder
from orderloom.runtime.session import temporary_settings

Store = Callable[[DataFrame, str], DataFrame]

# Shuffle files are not reused once a table is written, so clean them up immediately. Keep Arrow
# batches small because several copies of each are held in memory during transfer to Python.
_STORE_SPARK_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "15m",
}
_BROADCAST_KEYS = 2_000_000
_SAMPLE_BUCKETS = 1 << 40


def text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit(""))


def deduplicate_by_key(
    rows: DataFrame, key: str = "doc_id", order_by: str = "text"
) -> DataFrame:
    """Drop null keys and keep the row with the lowest `order_by` value per key, nulls first.

    Uniqueness is first checked on the key alone, to avoid shuffling rows that are already unique.
    """
    rows = rows.filter(col(key).isNotNull())
    if rows.select(count(key) == count_distinct(key)).first()[0]:
        return rows
    full_row = struct("*")
    min_row = min_by(full_row, struct(order_by, to_json(full_row))).alias("row")
    return rows.groupBy(col(key).alias("key")).agg(min_row).select("row.*")


def exclude_keys(rows: DataFrame, key: Column, excluded: DataFrame) -> DataFrame:
    """Anti-join `rows` on `key` with `excluded`, which must have one column and be cheap to count.

    Up to two million keys are broadcast to avoid shuffling the texts. Larger sets are shuffled.
    """
    excluded = excluded.toDF(f"unwanted_{uuid.uuid4().hex}")
    if excluded.count() <= _BROADCAST_KEYS:
        excluded = F.broadcast(excluded)
    return rows.join(excluded, key == col(*excluded.columns), "left_anti")


def document_bytes(docs: DataFrame) -> DataFrame:
    """Return one row per `doc_id`, with its `text` as non-null UTF-8 bytes."""
    texts = deduplicate_by_key(docs.select(col("doc_id").cast("long"), "text"))
    return texts.select("doc_id", text_or_empty().cast("binary").alias("text"))


def total_bytes(texts: DataFrame) -> int:
    return texts.select(F.sum(octet_length("text"))).first()[0] or 0


def sample_documents(texts: DataFrame, fraction: float) -> DataFrame:
    """Return a deterministic sample of the documents, for use in execution planning."""
    bucket = pmod(xxhash64("doc_id"), lit(_SAMPLE_BUCKETS))
    return texts.filter(bucket < min(fraction, 1) * _SAMPLE_BUCKETS)


def bucket_count(spark: SparkSession, load: float, load_per_bucket: float) -> int:
    """Choose enough buckets for each to fit in a task and every shuffle partition to have work.

    Very small inputs get fewer buckets so that task startup overhead does not dominate.
    """
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    min_buckets = load / load_per_bucket
    return math.ceil(max(1, min_buckets, min(shuffle_partitions, 64 * min_buckets)))


def broadcast(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object of bounded size, using cloudpickle to include its class definition."""

    class CloudpickleWrapper:
        def __reduce__(self):
            return pickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def store(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize `rows` to shared storage for the application's lifetime and read them back."""
    return _materialize(
        rows, f"{create_scratch_folder(rows.sparkSession, purpose)}/rows"
    )


@contextmanager
def workspace(spark: SparkSession, purpose: str) -> Iterator[Store]:
    """Yield a function like `store` for intermediate tables, which are deleted on exit."""
    with files.passing_folder(spark, create_scratch_folder(spark, purpose)) as folder:
        yield lambda rows, name: _materialize(rows, f"{folder}/{name}")


def _materialize(rows: DataFrame, folder: str) -> DataFrame:
    spark = rows.sparkSession
    with temporary_settings(spark, _STORE_SPARK_CONF):
        rows.write.parquet(folder, compression="zstd")
    return spark.read.schema(rows.schema).parquet(folder)
