"""Stupid-backoff language-model scoring (Brants et al., 2007) using joins with count tables.

For each n, document blocks are exploded into n-grams, which are hash-partitioned. Each partition
aggregates its part of the count table and joins it back to its n-grams. The joined counts are
shuffled back to their source blocks, where each word is scored by its longest known n-gram and the
scores are summed per document. Each block emits a distinct n-gram only once, so frequent n-grams do
not become hot keys.
"""

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import try_divide

from orderloom.llm.arrays import (
    changes,
    mix64,
    sizes_to_offsets,
    parent_indices,
    unique_counts,
    iter_text_blocks,
)
from orderloom.llm.corpus import (
    bucket_count,
    document_bytes,
    store,
    total_bytes,
    workspace,
)
from orderloom.llm.parcels import (
    PARCEL_SCHEMA,
    shuffle_to_buckets,
    serialize_records,
    deserialize_records,
)
from orderloom.llm.words import PUNCTUATION_TRANSLATION, ngram_hashes, split_words

_BLOCK_BYTES = 4 << 20
_PARTITION_WORDS = 1_000_000


def backoff_scores(
    docs: DataFrame,
    training: DataFrame | None = None,
    order: int = 3,
    penalty: float = 0.4,
) -> DataFrame:
    """Score documents with a stupid-backoff n-gram model.

    Returns one row per document: `doc_id`, `n_words`, `n_backoffs`, `log10_score` and `perplexity`.

    A word's score is count(n-gram) / count(context) for the longest observed n-gram up to `order`
    that ends with it, multiplied by `penalty` for each backoff step. Unigrams are scored by
    relative frequency, with unseen words given a count of 1. Texts are left-padded. Words are split
    on ASCII punctuation and whitespace, and A-Z is lowercased.

    Every n-gram in `training` is counted. Without `training`, scoring is leave-one-out: a document
    uses the counts of all *other* documents, as it would otherwise always match its own n-grams.

    Null or wordless text scores 0 and has null perplexity. Rows with a null id are dropped, and
    duplicate ids keep the text that sorts first.
    """
    if order < 1 or not 0 < penalty <= 1:
        raise ValueError(
            "The order must be positive, and the penalty above 0 and at most 1"
        )
    spark = docs.sparkSession
    texts = document_bytes(docs)
    n_buckets = bucket_count(spark, total_bytes(texts), _BLOCK_BYTES)
    with workspace(spark, "lm-scoring") as materialize:
        blocks = materialize(_build_document_blocks(texts, n_buckets), "blocks")
        train_blocks = blocks
        if training is not None:
            train_blocks = materialize(
                _build_document_blocks(document_bytes(training), n_buckets), "training"
            )
        totals = train_blocks.select(F.sum("n_words"), F.sum("n_texts")).first()
        total_words, total_texts = (total or 0 for total in totals)
        max_words = max(total_words, blocks.select(F.sum("n_words")).first()[0] or 0)
        n_partitions = bucket_count(spark, max_words, _PARTITION_WORDS)

        inputs = [blocks.select("route", "parcel")]
        for size in range(1, order + 1):
            ngrams = _explode_ngrams(
                blocks, size, n_partitions, counts=training is None, asks=True
            )
            if training is not None:
                ngrams = ngrams.union(
                    _explode_ngrams(
                        train_blocks, size, n_partitions, counts=True, asks=False
                    )
                )
            inputs.append(
                materialize(
                    _join_counts(ngrams, size, n_partitions, n_buckets),
                    f"counts-{size}",
                )
            )

        leave_one_out = training is None

        def score_bucket(rows):
            records = deserialize_records(rows["parcel"])
            return pa.concat_tables(
                _score_blocks(
                    records, order, penalty, total_words, total_texts, leave_one_out
                )
            )

        scores = shuffle_to_buckets(
            reduce(DataFrame.union, inputs), n_buckets
        ).applyInArrow(
            score_bucket,
            "doc_id long, n_words long, n_backoffs long, log10_score double",
        )
        perplexity = F.pow(10, -try_divide("log10_score", "n_words"))
        return store(scores.withColumn("perplexity", perplexity), "lm-scores")


def _to_scoring_records(
    block_ids: np.ndarray, n_buckets: int, size: int, partition: int, **payload
) -> pa.Table:
    """Build records that route a block's documents or n-gram counts to its scoring task."""
    types = {"doc_id": pa.int64(), "text": pa.binary(), "counts": pa.list_(pa.int64())}
    return pa.table(
        {
            "bucket": (mix64(block_ids.view(np.uint64)) % np.uint64(n_buckets)).astype(
                np.int64
            ),
            "block": block_ids,
            "size": np.full(len(block_ids), size),
            "partition": np.full(len(block_ids), partition),
            **{
                name: payload.get(name, pa.nulls(len(block_ids), types[name]))
                for name in types
            },
        }
    )


def _build_document_blocks(texts: DataFrame, n_buckets: int) -> DataFrame:
    """Serialize documents into blocks keyed by their first id, so all stages use the same ones."""

    def serialize_blocks(batches):
        for ids, block in iter_text_blocks(batches, _BLOCK_BYTES):
            doc_lengths = np.diff(split_words(block, PUNCTUATION_TRANSLATION).offsets)
            records = _to_scoring_records(
                np.full(len(ids), ids[0]), n_buckets, 0, 0, doc_id=ids, text=block
            )
            parcel = serialize_records(records, n_buckets).append_column(
                "n_words", [doc_lengths.sum()]
            )
            yield parcel.append_column("n_texts", [np.count_nonzero(doc_lengths)])

    return texts.mapInArrow(
        serialize_blocks, f"{PARCEL_SCHEMA}, n_words long, n_texts long"
    )


def _explode_ngrams(
    blocks: DataFrame, size: int, n_partitions: int, counts: bool, asks: bool
) -> DataFrame:
    """Emit each block's distinct n-grams and their frequencies, partitioned by hash range.

    `counts` adds their frequencies to the count table, and `asks` marks them for count lookup.
    """

    def explode(batches):
        for parcel in (parcel for batch in batches for parcel in batch["parcel"]):
            block = deserialize_records([parcel])
            words = split_words(block["text"].combine_chunks(), PUNCTUATION_TRANSLATION)
            keys, freqs = unique_counts(
                ngram_hashes(words.hashes(), words.offsets, size)
            )
            partition = (
                (keys >> np.uint64(32)) * np.uint64(n_partitions)
            ) >> np.uint64(32)
            offsets = np.append(np.flatnonzero(changes(partition)), len(keys))
            records = {
                "bucket": partition[offsets[:-1]].astype(np.int64),
                "block": np.full(len(offsets) - 1, block["block"][0].as_py()),
                "asks": np.full(len(offsets) - 1, asks),
                "keys": pa.ListArray.from_arrays(offsets, keys),
                "seen": pa.ListArray.from_arrays(
                    offsets, freqs.astype(np.int32) * counts
                ),
            }
            yield serialize_records(pa.table(records), n_partitions)

    return blocks.select("parcel").mapInArrow(explode, PARCEL_SCHEMA)


def _join_counts(
    ngrams: DataFrame, size: int, n_partitions: int, n_buckets: int
) -> DataFrame:
    """Build each partition of the count table and join it to the n-grams marked for lookup."""

    def join_partition(rows):
        records = deserialize_records(rows["parcel"])
        keys, freqs = (
            pc.list_flatten(records[name]).to_numpy() for name in ("keys", "seen")
        )
        ranks = _dense_ranks(keys)
        count_table = np.bincount(ranks, freqs).astype(np.int64)
        offsets = sizes_to_offsets(pc.list_value_length(records["keys"]).to_numpy())
        counts = pa.ListArray.from_arrays(offsets, count_table[ranks])
        partition = records["bucket"][0].as_py()
        joined = _to_scoring_records(
            records["block"].to_numpy(), n_buckets, size, partition, counts=counts
        )
        return pa.Table.from_batches(
            [serialize_records(joined.filter(records["asks"]), n_buckets)]
        )

    return shuffle_to_buckets(ngrams, n_partitions).applyInArrow(
        join_partition, PARCEL_SCHEMA
    )


def _dense_ranks(keys: np.ndarray) -> np.ndarray:
    """Return the zero-based dense rank of each key, in ascending key order."""
    order = np.argsort(keys)
    ranks = np.empty(len(keys), np.int64)
    ranks[order] = np.cumsum(changes(keys[order])) - 1
    return ranks


def _score_blocks(
    bucket: pa.Table,
    order: int,
    penalty: float,
    total_words: int,
    total_texts: int,
    leave_one_out: bool,
) -> Iterator[pa.Table]:
    for block_id in pc.unique(bucket["block"]):
        records = bucket.filter(pc.field("block") == block_id)
        docs = records.filter(pc.field("size") == 0)
        words = split_words(docs["text"].combine_chunks(), PUNCTUATION_TRANSLATION)
        hashes = words.hashes()
        doc_idx = parent_indices(words.offsets)
        doc_lengths = np.diff(words.offsets)

        context_counts = total_words - leave_one_out * doc_lengths[doc_idx]
        rel_freqs = 1 / np.maximum(context_counts, 1)
        backoffs = np.full(len(doc_idx), order - 1)
        for size in range(1, order + 1):
            ranks = _dense_ranks(ngram_hashes(hashes, words.offsets, size))
            joined = records.filter(pc.field("size") == size).sort_by("partition")
            counts = pc.list_flatten(joined["counts"]).to_numpy()[ranks]
            if leave_one_out:
                doc_ngram_ranks = _dense_ranks(doc_idx << 32 | ranks)
                counts -= np.bincount(doc_ngram_ranks)[doc_ngram_ranks]
            is_known = counts > 0
            np.divide(counts, context_counts, out=rel_freqs, where=is_known)
            backoffs[is_known] = order - size
            # The next order's context is the previous word's n-gram, or the start of the text.
            context_counts = np.where(
                changes(doc_idx), total_texts - leave_one_out, np.roll(counts, 1)
            )

        scores = np.log10(rel_freqs) + backoffs * math.log10(penalty)
        yield pa.table(
            {
                "doc_id": docs["doc_id"],
                "n_words": doc_lengths,
                "n_backoffs": np.diff(sizes_to_offsets(backoffs)[words.offsets]),
                "log10_score": np.bincount(doc_idx, scores, len(doc_lengths)).astype(
                    np.float64
                ),
            }
        )
