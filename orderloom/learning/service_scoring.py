"""Incrementally score comments with an external service, paying only once per distinct text."""

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64

from orderloom.learning import service_client
from orderloom.learning.service_client import (
    RateLimitedConnection,
    Service,
    ServiceLimits,
)
from orderloom.runtime.scratch import materialize
from orderloom.sinks.table import Table

STEP = "step"

# Pickle the client by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(service_client)


def score_store(spark: SparkSession, location: str) -> Table:
    """Return the table of cached results: each `comment` with its `score` or `refusal` reason."""
    return Table(spark, location, partition_by=STEP)


def score_new_comments(
    comments: DataFrame,
    store: Table,
    service: Service,
    limits: ServiceLimits = ServiceLimits(),
    texts_per_step: int = 1_000_000,
) -> int:
    """Score the distinct `comment` values not yet in `store` and return how many were sent.

    Scores are committed after each step, so a run that is interrupted or exhausts its retries
    loses at most one step, and the next run sends only the remainder. Texts are not truncated.
    """
    pending_df = comments.select("comment").dropna().distinct()
    if store.version():
        pending_df = pending_df.join(store.read(), "comment", "left_anti")
    pending_df = materialize(pending_df, "pending-texts")
    pending_count = pending_df.count()
    if not pending_count and store.version():
        return 0

    num_steps = max(math.ceil(pending_count / texts_per_step), 1)
    first_step = store.notes().get(STEP, 0) + 1
    queued_df = pending_df.withColumn(
        STEP, (first_step + pmod(xxhash64("comment"), num_steps)).cast("int")
    )
    if num_steps > 1:
        queued_df = materialize(queued_df.hint("rebalance", STEP), "queued-texts", STEP)
    for step in range(first_step, first_step + num_steps):
        scored_df = _score(
            queued_df.filter(col(STEP) == step).drop(STEP), service, limits
        )
        store.replace_partitions(
            scored_df.withColumn(STEP, lit(step)), [step], {STEP: step}
        )
    return pending_count


def with_scores(comments: DataFrame, store: Table) -> DataFrame:
    """Add the stored `score` and `refusal` of each row's `comment`."""
    scored_df = comments.join(store.read(), "comment", "left")
    return scored_df.select(*comments.columns, "score", "refusal")


def _score(texts: DataFrame, service: Service, limits: ServiceLimits) -> DataFrame:
    def call_service(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        connection = RateLimitedConnection(service, limits)
        for batch in batches:
            results = connection.score(batch["comment"].to_pylist())
            scores = pa.array([score for score, _ in results], pa.float64())
            errors = pa.array([error for _, error in results], pa.string())
            yield batch.append_column("score", scores).append_column("refusal", errors)

    # Use one partition per connection to keep the whole cluster within the rate limit.
    partitioned_df = texts.repartition(limits.connections, "comment")
    return partitioned_df.mapInArrow(
        call_service, "comment string, score double, refusal string"
    )
