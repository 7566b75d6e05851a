"""Pack documents into training sequences with little padding and no unnecessary splits.

Spark tokenizes the documents and builds a histogram of piece lengths, which is all the planner
needs. The packing plan assigns a slot to the n-th piece of each length, so Spark only has to rank
the pieces within each length.
"""

from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from orderloom.llm.arrays import (
    binary_array,
    sizes_to_offsets,
    concat_ranges,
    iter_text_blocks,
)
from orderloom.llm.corpus import broadcast, document_bytes, store
from orderloom.llm.patterns import PackingPlan, plan_sequences
from orderloom.llm.tokenizing import Vocabulary

_BLOCK_BYTES = 3 << 20
_SALTS = 256
_PIECE_COLUMNS = ("doc_id", "piece", "start", "length", "ids")
_SLOT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "first_sequence",
    "copies",
    "first_offset",
)


def pack_documents(
    docs: DataFrame, vocabulary: Vocabulary, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize documents and pack them into sequences, returning one row per piece.

    The columns are `doc_id`, `piece`, `start`, `length`, `ids`, `sequence_id` and `offset`.
    `end_id` is appended to each document's token ids, so a null or empty text yields only that id.
    Only documents longer than `capacity` are split: the first piece holds the remainder and the
    rest are full. `ids` holds little-endian 32-bit integers. Pieces in a sequence are contiguous
    from offset 0, and sequence ids are unique but not consecutive. Rows with a null id are dropped,
    and duplicate ids keep the text that sorts first.
    """
    if capacity < 1:
        raise ValueError("A sequence must hold at least one token")
    pieces = _tokenize_and_chunk(document_bytes(docs), vocabulary, capacity, end_id)
    pieces = store(pieces.withColumn("serial", monotonically_increasing_id()), "pieces")
    short_pieces = pieces.filter(col("length") < capacity).drop("serial")

    histogram = np.zeros(capacity, np.int64)
    for length, count in short_pieces.groupBy("length").count().collect():
        histogram[length] = count
    plan = plan_sequences(histogram, capacity)

    # Safe to broadcast: the plan has a few patterns per length, so only capacity affects its size.
    packed_pieces = (
        _rank_within_length(short_pieces)
        .join(F.broadcast(_plan_to_slots(docs.sparkSession, plan)), "length")
        .filter("rank >= first_rank AND rank < end_rank")
        .selectExpr(
            *_PIECE_COLUMNS,
            "first_sequence + (rank - first_rank) DIV copies AS sequence_id",
            "first_offset + (rank - first_rank) % copies * length AS offset",
        )
    )
    # Each full piece fills its own sequence, so it needs no shuffle.
    full_pieces = pieces.filter(col("length") == capacity)
    return packed_pieces.union(
        full_pieces.select(*_PIECE_COLUMNS, col("serial") + plan.total(), lit(0))
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed pieces into one row per `sequence_id`, with `ids`, `doc_ids` and `lengths`."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "length", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id",
            aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.length").alias("lengths"),
        )
    )


def _tokenize_and_chunk(
    texts: DataFrame, vocabulary: Vocabulary, capacity: int, end_id: int
) -> DataFrame:
    broadcast_vocabulary = broadcast(texts.sparkSession, vocabulary)

    def chunk_batches(batches):
        for doc_ids, block in iter_text_blocks(batches, _BLOCK_BYTES):
            token_ids, offsets = broadcast_vocabulary.value.encoder.encode(block)
            token_ids = np.insert(token_ids, offsets[1:], end_id).astype(
                "<u4", copy=False
            )
            doc_lengths = np.diff(offsets) + 1
            piece_counts = -(-doc_lengths // capacity)
            piece_idx = concat_ranges(0, piece_counts)
            end = (
                np.repeat(doc_lengths - (piece_counts - 1) * capacity, piece_counts)
                + piece_idx * capacity
            )
            start = np.maximum(end - capacity, 0)
            columns = (
                np.repeat(doc_ids, piece_counts),
                piece_idx.astype(np.int32),
                start,
                end - start,
            )
            yield pa.record_batch(
                [*columns, binary_array(token_ids, sizes_to_offsets(end - start))],
                _PIECE_COLUMNS,
            )

    return texts.mapInArrow(
        chunk_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


def _rank_within_length(pieces: DataFrame) -> DataFrame:
    """Rank the pieces of each length from 0, salting to avoid skew on frequent lengths."""
    salted = pieces.withColumn("salt", pmod(xxhash64("doc_id"), lit(_SALTS)))
    running_total = F.sum("count").over(Window.partitionBy("length").orderBy("salt"))
    counts = salted.groupBy("length", "salt").count()
    rank_offsets = counts.select(
        "length", "salt", (running_total - col("count")).alias("earlier")
    )
    rank_in_salt = row_number().over(
        Window.partitionBy("length", "salt").orderBy("doc_id")
    )
    with_offsets = salted.join(rank_offsets.hint("shuffle_hash"), ["length", "salt"])
    return with_offsets.withColumn("rank", col("earlier") + rank_in_salt - 1)


def _plan_to_slots(spark: SparkSession, plan: PackingPlan) -> DataFrame:
    """Return the range of piece ranks assigned to each length in each pattern."""
    slots, next_rank, first_sequence = [], {}, 0
    for pattern, num_sequences in sorted(plan.items()):
        offset = 0
        for length, run in groupby(pattern):
            copies = len(list(run))
            first_rank = next_rank.get(length, 0)
            next_rank[length] = first_rank + copies * num_sequences
            slots.append(
                (length, first_rank, next_rank[length], first_sequence, copies, offset)
            )
            offset += copies * length
        first_sequence += num_sequences
    columns = np.array(slots, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T
    return spark.createDataFrame(pa.table(list(columns), names=_SLOT_COLUMNS))
