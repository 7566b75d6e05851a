"""Exact substring deduplication using a suffix array built one bucket at a time.

The corpus does not fit in a single task, so each bucket must include the text needed to compare
its suffixes. Suffixes are partitioned by *anchor* (minimizer): the minimum hash of the short
substrings in their first `length` bytes. Suffixes that share those bytes have the same anchor and
land in the same bucket. Adjacent suffixes usually share an anchor too and are shuffled as one
*fragment*, which costs a few bytes per suffix instead of `length`.

Each bucket is sorted in bounded-size blocks using a difference cover. In each group of suffixes
with a common prefix of `length` bytes, all but the first occurrence are repeats.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    count_distinct,
    desc,
    struct,
    xxhash64,
)

from orderloom.llm.arrays import (
    GOLDEN_RATIO_64,
    binary_array,
    changes,
    sliding_64bit_windows,
    flatten_to_bytes,
    hash_spans,
    mix64,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    slices,
    iter_text_blocks,
)
from orderloom.llm.corpus import (
    bucket_count,
    document_bytes,
    sample_documents,
    store,
    total_bytes,
)
from orderloom.llm.parcels import (
    PARCEL_SCHEMA,
    shuffle_to_buckets,
    serialize_records,
    deserialize_records,
)
from orderloom.llm.suffix_sort import shares_prefix, sort_suffixes

_BLOCK_BYTES = 2 << 20
_BUCKET_BYTES = 8 << 20
_SORT_BYTES = 1 << 18
_HASH_BYTES = 1 << 15
_SPLIT_SUFFIXES = 1 << 16
_SAMPLED_PER_BUCKET = 200
_MAX_HOT_ANCHORS = 1 << 20


def remove_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """Remove repeated substrings of at least `length` bytes, keeping the first occurrence.

    Returns one row per document with `doc_id`, `n_bytes`, the removed `spans` and the remaining
    bytes in `kept`. Spans are maximal, with an inclusive `start` and an exclusive `end`.

    A UTF-8 byte is removed if it is part of a `length`-byte substring that also starts earlier in
    the input: in a document with a smaller id, or at a lower offset in the same document. Null text
    is treated as empty. Rows with a null id are dropped, and duplicate ids are deduplicated by
    keeping the minimum text.
    """
    if length < 8:
        raise ValueError("A repeat must be at least 8 bytes long")
    texts = document_bytes(docs)
    corpus_bytes = total_bytes(texts)
    buckets = bucket_count(docs.sparkSession, corpus_bytes, _BUCKET_BYTES)
    hot_anchors_bc = docs.sparkSession.sparkContext.broadcast(
        _find_hot_anchors(texts, corpus_bytes, length, buckets)
    )
    combine = partial(_resolve_duplicate_fragments, buckets=buckets)

    def partition_fragments(batches):
        for fragments in _iter_fragments(batches, length, buckets):
            fragments = combine(fragments)
            is_hot = np.isin(
                fragments["anchor"].to_numpy(), hot_anchors_bc.value
            ) & _is_unresolved(fragments)
            yield serialize_records(
                fragments.filter(~is_hot) if is_hot.any() else fragments, buckets
            )
            for split_fragments in _split_hot_fragments(
                fragments.filter(is_hot), length, buckets
            ):
                yield serialize_records(combine(split_fragments), buckets)

    # Map-side deduplication depends on row order, so sort to keep task retries deterministic.
    serialized_df = texts.sortWithinPartitions("doc_id").mapInArrow(
        partition_fragments, PARCEL_SCHEMA
    )
    ranges_df = shuffle_to_buckets(serialized_df, buckets, combine).applyInArrow(
        lambda table: _repeats_in_bucket(deserialize_records(table["parcel"]), length),
        "doc_id long, start long, end long",
    )
    repeats_agg = collect_list(struct("start", "end")).alias("repeats")
    repeats_df = store(ranges_df, "repeats").groupBy("doc_id").agg(repeats_agg)
    return texts.join(repeats_df, "doc_id", "left").mapInArrow(
        _remove_repeated_spans,
        "doc_id long, n_bytes long, spans array<struct<start:long,end:long>>, kept binary",
    )


def _anchor_bytes(length: int) -> int:
    """Return an anchor size long enough to limit chance matches but short enough for long fragments."""
    return 8 * min(3, max(1, length // 32))


def _find_hot_anchors(
    texts: DataFrame, size: int, length: int, buckets: int
) -> np.ndarray:
    """Find skewed anchors, e.g. from boilerplate, whose distinct fragments would fill half a bucket.

    A sample-based estimate is sufficient because it only affects partitioning, not the result.
    """

    def extract_anchors(batches):
        for fragments in _iter_fragments(batches, length, buckets):
            yield from fragments.select(["anchor", "text"]).to_batches()

    estimated_fragments = 1 + 2 * size / (length - _anchor_bytes(length) + 2)
    sample_df = sample_documents(
        texts, _SAMPLED_PER_BUCKET * buckets / estimated_fragments
    )
    counts_df = (
        sample_df.mapInArrow(extract_anchors, "anchor int, text binary")
        .groupBy("anchor")
        .agg(count_distinct(xxhash64("text")).alias("fragments"))
        .filter(col("fragments") >= _SAMPLED_PER_BUCKET / 2)
    )
    top_anchors_df = counts_df.orderBy(desc("fragments")).limit(
        min(4 * buckets, _MAX_HOT_ANCHORS)
    )
    return top_anchors_df.toArrow()["anchor"].to_numpy()


def _iter_fragments(
    batches: Iterable[pa.RecordBatch], length: int, buckets: int
) -> Iterator[pa.Table]:
    """Yield fragments (runs of suffixes sharing an anchor) for all suffixes of `length` bytes or more."""
    for doc_ids, block in iter_text_blocks(batches, _BLOCK_BYTES):
        data, offsets = flatten_to_bytes(block)
        for first in range(0, len(data) - length + 1, _BLOCK_BYTES):
            stop = min(first + _BLOCK_BYTES, len(data) - length + 1)
            runs = [
                _find_anchor_runs(data, offsets, pos, length)
                for pos in range(first, stop, _HASH_BYTES)
            ]
            starts, keys = map(np.concatenate, zip(*runs))
            doc_idx = np.searchsorted(offsets, starts, "right") - 1
            counts = (
                np.minimum(
                    np.append(starts[1:], stop), offsets[doc_idx + 1] - length + 1
                )
                - starts
            )
            doc_idx, starts, keys, counts = (
                array[counts > 0] for array in (doc_idx, starts, keys, counts)
            )
            text = _substrings(data, starts, counts + length - 1)
            yield _build_fragment_table(
                keys, doc_ids[doc_idx], starts - offsets[doc_idx], counts, text, buckets
            )


def _find_anchor_runs(data: np.ndarray, offsets: np.ndarray, first: int, length: int):
    """Return the start position and anchor of each run of suffixes in the chunk starting at `first`.

    A new run starts when the anchor or document changes, or when the same anchor occurs again. A
    run therefore never contains two equal suffixes, and a fragment with a unique anchor has no
    repeats.
    """
    chunk = data[first : first + _HASH_BYTES + length - 1]
    anchor_size = _anchor_bytes(length)
    windows = sliding_64bit_windows(chunk).copy()
    num_hashes = len(chunk) - anchor_size + 1
    hashes = np.full(num_hashes, GOLDEN_RATIO_64)
    for byte_offset in range(0, anchor_size, 8):
        hashes ^= hashes >> np.uint64(32)
        hashes += windows[byte_offset : byte_offset + num_hashes]
        hashes *= GOLDEN_RATIO_64
    min_hashes = hashes
    width = 1
    target_width = length - anchor_size + 1
    while step := min(width, target_width - width):
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        width = width + step
    is_run_start = changes(min_hashes) | (hashes[target_width - 1 :] == min_hashes)
    is_run_start[
        offsets[slice(*np.searchsorted(offsets, [first, first + len(is_run_start)]))]
        - first
    ] = True
    starts = np.flatnonzero(is_run_start)
    return starts + first, min_hashes[starts]


def _substrings(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> pa.Array:
    spans = pa.LargeListViewArray.from_arrays(starts, sizes, pa.array(data))
    return binary_array(spans.flatten().to_numpy(), sizes_to_offsets(sizes))


def _build_fragment_table(
    keys, doc_ids, starts, counts, text: pa.Array, buckets: int
) -> pa.Table:
    keys = mix64(keys)
    return pa.table(
        {
            "bucket": (keys % np.uint64(buckets)).astype(np.int32),
            "anchor": (keys >> np.uint64(32)).astype(np.int32),
            "doc_id": doc_ids,
            "start": starts.astype(np.int32),
            "suffixes": counts.astype(np.int32),
            "text": text,
        }
    )


def _fragment_columns(fragments: pa.Table) -> list[np.ndarray]:
    return [
        fragments[name].to_numpy().astype(np.int64)
        for name in ("doc_id", "start", "suffixes")
    ]


def _is_unresolved(fragments: pa.Table) -> np.ndarray:
    return pc.is_valid(fragments["text"]).to_numpy()


def _resolve_duplicate_fragments(fragments: pa.Table, buckets: int) -> pa.Table:
    """Set the text of duplicate fragments to null and spread them across arbitrary buckets.

    Every suffix of a duplicate is a known repeat, so only the first occurrence needs sorting. This
    limits the data volume of frequently repeated passages.
    """
    doc_ids, starts, _ = _fragment_columns(fragments)
    text = fragments["text"].combine_chunks()
    order = np.lexsort((starts, doc_ids))
    text_codes = text.dictionary_encode().indices.fill_null(-1).to_numpy()[order]
    is_duplicate = np.ones(len(order), bool)
    is_duplicate[order[np.unique(text_codes, return_index=True)[1]]] = False
    rehashed_buckets = (
        mix64((doc_ids + starts).view(np.uint64)) % np.uint64(buckets)
    ).astype(np.int32)
    columns = dict(zip(fragments.column_names, fragments.columns))
    columns["bucket"] = np.where(
        is_duplicate, rehashed_buckets, fragments["bucket"].to_numpy()
    )
    columns["text"] = text.take(pa.array(np.arange(len(order)), mask=is_duplicate))
    return pa.table(columns)


def _split_hot_fragments(
    fragments: pa.Table, length: int, buckets: int
) -> Iterator[pa.Table]:
    """Split hot fragments into single suffixes, bucketed by a hash of their first `length` bytes."""
    for chunk in slices(fragments["suffixes"].to_numpy(), _SPLIT_SUFFIXES):
        doc_ids, starts, counts = _fragment_columns(fragments[chunk])
        data, offsets = flatten_to_bytes(fragments["text"][chunk].combine_chunks())
        positions = concat_ranges(offsets[:-1], counts)
        sizes = np.full(len(positions), length)
        suffix_columns = (
            np.repeat(doc_ids, counts),
            concat_ranges(starts, counts),
            np.ones(len(positions)),
        )
        text = _substrings(data, positions, sizes)
        yield _build_fragment_table(
            hash_spans(data, positions, sizes), *suffix_columns, text, buckets
        )


def _repeats_in_bucket(fragments: pa.Table, length: int) -> pa.Table:
    """Return the byte ranges covered by the repeated suffixes in a bucket."""
    is_unresolved = _is_unresolved(fragments)
    anchors = fragments["anchor"].to_numpy()
    repeat_runs = [_fragment_columns(fragments.filter(~is_unresolved))]
    row_idx = np.flatnonzero(is_unresolved)[np.argsort(anchors[is_unresolved])]
    is_group_start = changes(anchors[row_idx])
    row_idx = row_idx[~(is_group_start & np.roll(is_group_start, -1))]
    candidates = fragments.take(row_idx).combine_chunks()
    group_offsets = np.append(np.flatnonzero(changes(anchors[row_idx])), len(row_idx))
    group_bytes = np.diff(
        sizes_to_offsets(candidates["suffixes"].to_numpy() + length)[group_offsets]
    )
    for block in slices(group_bytes, _SORT_BYTES):
        repeat_runs.append(
            _repeats_in_block(
                candidates[group_offsets[block.start] : group_offsets[block.stop]],
                length,
            )
        )
    doc_ids, starts, counts = map(np.concatenate, zip(*repeat_runs))
    return pa.table(
        {"doc_id": doc_ids, "start": starts, "end": starts + counts + length - 1}
    )


def _repeats_in_block(fragments: pa.Table, length: int) -> list[np.ndarray]:
    """Return the document id, start offset and suffix count of each run of repeated suffixes."""
    fragments = fragments.sort_by([("doc_id", "ascending"), ("start", "ascending")])
    doc_ids, starts, counts = _fragment_columns(fragments)
    text, offsets = flatten_to_bytes(fragments["text"].combine_chunks())
    suffix_array = sort_suffixes(text, concat_ranges(offsets[:-1], counts))
    group_starts = np.flatnonzero(~shares_prefix(text, suffix_array, length))

    is_repeat = np.zeros(len(text) + 1, bool)
    is_repeat[suffix_array + 1] = True
    is_repeat[np.minimum.reduceat(suffix_array, group_starts) + 1] = False
    run_starts, run_ends = (
        np.flatnonzero(is_repeat[1:] != is_repeat[:-1]).reshape(-1, 2).T
    )
    fragment_idx = np.searchsorted(offsets, run_starts, "right") - 1
    return [
        doc_ids[fragment_idx],
        starts[fragment_idx] + run_starts - offsets[fragment_idx],
        run_ends - run_starts,
    ]


def _remove_repeated_spans(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Merge each document's repeated ranges into maximal spans and remove them from the text."""
    for input_batch in batches:
        for block in slices(
            np.diff(flatten_to_bytes(input_batch["text"])[1]), _BLOCK_BYTES
        ):
            batch = input_batch[block]
            data, offsets = flatten_to_bytes(batch["text"])
            counts = batch["repeats"].value_lengths().fill_null(0).to_numpy()
            doc_idx, repeats = (
                parent_indices(sizes_to_offsets(counts)),
                batch["repeats"].flatten(),
            )
            starts, ends = (
                np.sort(field.to_numpy() + offsets[doc_idx])
                for field in repeats.flatten()
            )
            is_span_start = changes(doc_idx) | (starts > np.roll(ends, 1))
            doc_idx, starts, ends = (
                doc_idx[is_span_start],
                starts[is_span_start],
                ends[np.roll(is_span_start, -1)],
            )

            boundaries = np.concatenate(
                [[0], np.stack([starts, ends], axis=1).ravel(), [len(data)]]
            )
            keep_mask = np.repeat(
                np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries)
            )
            span_offsets = np.searchsorted(doc_idx, np.arange(len(offsets)))
            spans = pa.StructArray.from_arrays(
                [starts - offsets[doc_idx], ends - offsets[doc_idx]], ["start", "end"]
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_bytes": np.diff(offsets),
                    "spans": pa.ListArray.from_arrays(span_offsets, spans),
                    "kept": binary_array(
                        data[keep_mask],
                        offsets - sizes_to_offsets(ends - starts)[span_offsets],
                    ),
                }
            )
