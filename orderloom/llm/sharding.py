"""Shard assignment using a lookup table (Maglev hashing; Eisenbud et al., NSDI 2016).

The table is filled round-robin, with each shard taking the next free slot in its preference list.
Slot counts therefore differ by at most one, and adding or removing a shard moves few rows between
the other shards.
"""

import hashlib
import math
from collections.abc import Sequence
from itertools import cycle, islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit, pmod, posexplode, split, xxhash64

from orderloom.functions.names import quoted

# The lookup table is broadcast, so its size is capped.
MAX_SLOTS = 1 << 22


def assign_shards(
    df: DataFrame, shards: int | Sequence[int], key: str = "doc_id", slots: int = 65537
) -> DataFrame:
    """Add `slot` and `shard` columns without a shuffle, overwriting them if they already exist.

    `shards` is a shard count or a sequence of shard ids. `slots` must be prime, ideally about 100
    times the shard count. Assignment depends only on the key cast to a string: duplicate rows are
    preserved and share a shard, as do all rows with a null key. Empty or long text does not affect
    the assignment.
    """
    slot = pmod(xxhash64(col(quoted(key)).cast("string")), lit(slots)).cast("int")
    with_slot_df = df.withColumn("slot", slot).drop("shard")
    lookup_df = broadcast(build_lookup_table(df.sparkSession, shards, slots))
    return with_slot_df.join(lookup_df, "slot").select(
        *map(quoted, with_slot_df.columns), "shard"
    )


def write_shards(sharded_df: DataFrame, path: str) -> DataFrame:
    """Write rows to a new path as Parquet partitioned by `shard`, and read them back.

    Spark splits a shard that is too large for one task into several files.
    """
    sharded_df.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
    return sharded_df.sparkSession.read.schema(sharded_df.schema).parquet(path)


def build_lookup_table(
    spark: SparkSession, shards: int | Sequence[int], slots: int
) -> DataFrame:
    """Build a DataFrame that maps each `slot` to its `shard`."""
    slot_to_shard = assign_slots(
        range(shards) if isinstance(shards, int) else shards, slots
    )
    shard_array = split(lit(",".join(map(str, slot_to_shard))), ",").cast("array<int>")
    return spark.range(1, numPartitions=1).select(
        posexplode(shard_array).alias("slot", "shard")
    )


def assign_slots(shards: Sequence[int], slots: int) -> list[int]:
    """Return the shard id assigned to each slot.

    A shard's preference list is defined by an offset and a step, both derived from a hash of its
    id. Because the table size is prime, the list covers every slot.
    """
    shards = sorted(set(shards))
    if not 2 <= slots <= MAX_SLOTS or any(
        slots % n == 0 for n in range(2, math.isqrt(slots) + 1)
    ):
        raise ValueError(
            f"The number of slots must be a prime of at most {MAX_SLOTS}: {slots}"
        )
    if not 0 < len(shards) <= slots:
        raise ValueError(f"Between 1 and {slots} shards fit the table: {len(shards)}")
    next_slot, steps = {}, {}
    for shard in shards:
        digest = hashlib.sha256(str(shard).encode()).digest()
        next_slot[shard] = int.from_bytes(digest[:8], "big") % slots
        steps[shard] = int.from_bytes(digest[8:16], "big") % (slots - 1) + 1
    slot_to_shard = [None] * slots
    for shard in islice(cycle(shards), slots):
        while slot_to_shard[next_slot[shard]] is not None:
            next_slot[shard] = (next_slot[shard] + steps[shard]) % slots
        slot_to_shard[next_slot[shard]] = shard
    return slot_to_shard
