"""Per-document token counts, computed without materializing a document's token ids.

The token count of each distinct pre-token is computed once and joined to the per-document pre-token
frequencies. The most frequent pre-tokens would be hot keys in that join and account for nearly all
of its rows, so they are broadcast in a bounded lookup table and aggregated map-side. Only rare
pre-tokens are shuffled.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, length

from orderloom.llm.arrays import (
    flatten_to_bytes,
    sizes_to_offsets,
    parent_indices,
    unique_counts,
    iter_text_blocks,
)
from orderloom.llm.corpus import (
    broadcast,
    document_bytes,
    sample_documents,
    store,
    total_bytes,
    workspace,
)
from orderloom.llm.tokenizing import Vocabulary

_BLOCK_BYTES = 4 << 20
_SAMPLE_BYTES_PER_ENTRY = 256


def count_tokens(
    docs: DataFrame, vocabulary: Vocabulary, broadcast_limit: int = 1 << 18
) -> DataFrame:
    """Return one row per document with `doc_id`, `n_bytes` (UTF-8 size) and `n_tokens`.

    No special tokens are added, and null or empty text has zero tokens. Rows with a null id are
    dropped, and duplicate ids are deduplicated by keeping the minimum text. At most
    `broadcast_limit` pre-tokens are broadcast. They are selected from a sample, which affects the
    query plan but not the counts.
    """
    texts = document_bytes(docs)
    vocabulary_bc = broadcast(docs.sparkSession, vocabulary)
    frequent_table = _count_pieces(
        _most_frequent_pre_tokens(texts, vocabulary_bc, broadcast_limit), vocabulary_bc
    ).toArrow()
    with workspace(docs.sparkSession, "token-counts") as materialize:
        frequencies_df = materialize(
            _pre_token_frequencies(texts, vocabulary_bc, frequent_table), "frequencies"
        )
        rare_df = frequencies_df.filter("pre_token IS NOT NULL")
        piece_counts_df = materialize(
            _count_pieces(rare_df.select("pre_token").distinct(), vocabulary_bc),
            "pieces",
        )
        subtotals_df = frequencies_df.filter("pre_token IS NULL").select(
            "doc_id", "n_bytes", "n_tokens"
        )
        subtotals_df = subtotals_df.union(
            rare_df.join(piece_counts_df, "pre_token").selectExpr(
                "doc_id", "0", "frequency * pieces"
            )
        )
        totals_df = subtotals_df.groupBy("doc_id").agg(
            F.sum("n_bytes").alias("n_bytes"), F.sum("n_tokens").alias("n_tokens")
        )
        return store(totals_df, "token-counts")


def _most_frequent_pre_tokens(
    texts: DataFrame, vocabulary_bc: Broadcast, limit: int
) -> DataFrame:
    def count_occurrences(batches):
        for _, block in iter_text_blocks(batches, _BLOCK_BYTES):
            pre_tokens, _ = vocabulary_bc.value.encoder.pre_tokens(block)
            counts = np.bincount(pre_tokens.indices.to_numpy())
            yield pa.record_batch({"pre_token": pre_tokens.dictionary, "seen": counts})

    sample_df = sample_documents(
        texts, _SAMPLE_BYTES_PER_ENTRY * limit / max(total_bytes(texts), 1)
    )
    return (
        sample_df.mapInArrow(count_occurrences, "pre_token binary, seen long")
        .filter(length("pre_token") <= 64)
        .groupBy("pre_token")
        .agg(F.sum("seen").alias("seen"))
        .orderBy(desc("seen"))
        .limit(limit)
        .select("pre_token")
    )


def _count_pieces(pre_tokens_df: DataFrame, vocabulary_bc: Broadcast) -> DataFrame:
    def add_piece_counts(batches):
        for batch in batches:
            piece_counts = vocabulary_bc.value.encoder.count(batch["pre_token"])
            yield batch.append_column("pieces", pa.array(piece_counts))

    return pre_tokens_df.mapInArrow(add_piece_counts, "pre_token binary, pieces long")


def _pre_token_frequencies(
    texts: DataFrame, vocabulary_bc: Broadcast, frequent_table: pa.Table
) -> DataFrame:
    """Return one row per document and rare `pre_token`, plus one subtotal row per document.

    The subtotal row has a null `pre_token` and sums the token counts of the frequent pre-tokens.
    """
    frequent_bc = broadcast(texts.sparkSession, frequent_table.combine_chunks())

    def compute_frequencies(batches):
        for doc_ids, block in iter_text_blocks(batches, _BLOCK_BYTES):
            pre_tokens, offsets = vocabulary_bc.value.encoder.pre_tokens(block)
            dictionary_idx = pre_tokens.indices.to_numpy()
            frequent_idx = pc.index_in(
                pre_tokens.dictionary, value_set=frequent_bc.value["pre_token"]
            )
            piece_counts = (
                frequent_bc.value["pieces"]
                .take(frequent_idx)
                .fill_null(-1)
                .to_numpy()[dictionary_idx]
            )
            is_rare = piece_counts < 0
            packed_keys, counts = unique_counts(
                parent_indices(offsets)[is_rare] << 32 | dictionary_idx[is_rare]
            )
            subtotal_columns = {
                "doc_id": doc_ids,
                "n_bytes": np.diff(flatten_to_bytes(block)[1]),
                "n_tokens": np.diff(
                    sizes_to_offsets(np.maximum(piece_counts, 0))[offsets]
                ),
            }
            rare_columns = {
                "doc_id": doc_ids[packed_keys >> 32],
                "pre_token": pre_tokens.dictionary.take(packed_keys & 0xFFFFFFFF),
                "frequency": counts,
            }
            combined = pa.concat_tables(
                map(pa.table, (subtotal_columns, rare_columns)),
                promote_options="default",
            )
            yield from combined.to_batches()

    schema = (
        "doc_id long, n_bytes long, n_tokens long, pre_token binary, frequency long"
    )
    return texts.mapInArrow(compute_frequencies, schema)
