"""Shuffle large numbers of small records as compressed Arrow IPC batches ("parcels").

With one Spark row per suffix or n-gram, the row overhead far exceeds the payload. Instead, each
task serializes all of its records for a bucket into one row. When there are too many buckets to
batch efficiently, parcels are first routed to a range of buckets and then repartitioned, as in a
radix sort. Two passes cover a million buckets.
"""

import math
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import lit, pmod, xxhash64

from orderloom.llm.arrays import changes

PARCEL_SCHEMA = "route int, parcel binary"
FAN_OUT = 1024

_MAX_TASKS = 200_000


def serialize_records(records: pa.Table, buckets: int) -> pa.RecordBatch:
    """Serialize `records` into parcels. Their `bucket` values must be less than `buckets`."""
    return _serialize_by_route(records, _strides(buckets)[0])


def deserialize_records(parcels: Iterable[pa.Scalar]) -> pa.Table:
    """Deserialize parcels into one table, first releasing unused memory from the Arrow pool."""
    pa.default_memory_pool().release_unused()
    readers = [
        pa.ipc.open_stream(parcel.as_buffer(), options=_ipc_read_options())
        for parcel in parcels
    ]
    return pa.concat_tables(reader.read_all() for reader in readers)


def shuffle_to_buckets(
    parcels: DataFrame,
    buckets: int,
    combiner: Callable[[pa.Table], pa.Table] | None = None,
) -> GroupedData:
    """Group parcels by bucket. The optional `combiner` pre-aggregates records between passes."""
    strides = _strides(buckets)
    for stride, next_stride in zip(strides, strides[1:]):
        # Salt each bucket range across as many tasks as it has buckets to balance the load.
        salted = parcels.withColumn("dealer", pmod(xxhash64("parcel"), lit(stride)))
        reroute = _make_rerouter(next_stride, combiner)
        parcels = salted.groupBy("route", "dealer").applyInArrow(reroute, PARCEL_SCHEMA)
    # Each bucket is sized for one task, so partition by id to avoid skew from hash collisions.
    return parcels.repartitionById(min(buckets, _MAX_TASKS), "route").groupBy("route")


def _strides(buckets: int) -> list[int]:
    """Return the number of buckets per route for each shuffle pass."""
    num_passes = max(1, math.ceil(math.log(buckets, FAN_OUT)))
    fan_out = math.ceil(buckets ** (1 / num_passes))
    return [
        fan_out**remaining_passes for remaining_passes in reversed(range(num_passes))
    ]


def _make_rerouter(stride: int, combiner) -> Callable[[pa.Table], pa.Table]:
    def reroute(table):
        # Parcels arrive in any order, so sort them to keep the output deterministic on retries.
        records = deserialize_records(table.sort_by("parcel")["parcel"])
        return pa.Table.from_batches(
            [_serialize_by_route(combiner(records) if combiner else records, stride)]
        )

    return reroute


def _serialize_by_route(records: pa.Table, stride: int) -> pa.RecordBatch:
    routes = records["bucket"].to_numpy() // stride
    order = np.argsort(routes, kind="stable")
    starts = np.flatnonzero(changes(routes[order]))
    records = records.combine_chunks()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    parcels = []
    for row_indices in np.split(order, starts)[1:]:
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, records.schema, options=options) as writer:
            writer.write_table(records.take(row_indices))
        parcels.append(sink.getvalue().to_pybytes())
    return pa.record_batch(
        {
            "route": routes[order[starts]].astype(np.int32),
            "parcel": pa.array(parcels, pa.binary()),
        }
    )


def _ipc_read_options() -> pa.ipc.IpcReadOptions:
    return pa.ipc.IpcReadOptions(use_threads=False)
