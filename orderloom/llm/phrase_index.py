"""Positional inverted index with phrase and proximity search.

The index is partitioned by document: each bounded *segment* stores the positions of every term in
its documents. Building it therefore needs no shuffle, and even the most frequent term's posting
lists are bounded by the segment size. A search reads only the posting lists of the query terms and
intersects them within each segment, rarest term first.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    explode,
    lit,
    min_by,
    octet_length,
    regexp_extract_all,
    struct,
    to_json,
    translate,
)

from orderloom.llm.arrays import (
    binary_array,
    flatten_to_bytes,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    slices,
    unique_counts,
    iter_text_blocks,
)
from orderloom.llm.corpus import Store, broadcast, document_bytes, store, workspace
from orderloom.llm.words import PUNCTUATION_TRANSLATION, split_words
from orderloom.operators.grouping import aggregate_by_key

_SEGMENT_BYTES = 4 << 20
_CANDIDATES_AT_ONCE = 1 << 19
_TERM_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_POSITION_MASK = 0xFFFFFFFF


def extract_terms(text: Column) -> Column:
    """Tokenize text into index terms: lowercase A-Z and split on non-alphanumeric ASCII."""
    return regexp_extract_all(
        translate(text, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower()),
        lit(_TERM_PATTERN),
        0,
    )


def build_index(docs: DataFrame) -> DataFrame:
    """Build the index as a single table that can be stored and searched repeatedly.

    A row with a `term` is a posting list of `count` positions in its `segment`, delta-encoded as
    32-bit `gaps`. A row with a `doc_id` gives the document's word `count` and `first` position. A
    null text has no words. Rows with a null id are dropped, and duplicate ids keep the text that
    sorts first.
    """

    def index_batches(batches):
        for doc_ids, block in iter_text_blocks(batches, _SEGMENT_BYTES):
            words = split_words(block, PUNCTUATION_TRANSLATION)
            terms = words.spelled().dictionary_encode()
            term_ids = terms.indices.to_numpy().astype(np.int64)
            positions = (
                np.sort(term_ids << 32 | np.arange(len(term_ids))) & _POSITION_MASK
            )
            counts = np.bincount(term_ids)
            offsets = sizes_to_offsets(counts)
            gaps = np.diff(positions, prepend=0)
            gaps[offsets[:-1]] = positions[offsets[:-1]]
            postings = {
                "segment": np.full(len(counts), doc_ids[0]),
                "term": terms.dictionary.cast(pa.string(), safe=False),
                "count": counts,
                "gaps": binary_array(gaps.astype("<u4"), offsets),
            }
            doc_ranges = {
                "segment": np.full(len(doc_ids), doc_ids[0]),
                "count": np.diff(words.offsets),
                "doc_id": doc_ids,
                "first": words.offsets[:-1],
            }
            segment = pa.concat_tables(
                map(pa.table, (postings, doc_ranges)), promote_options="default"
            )
            yield from segment.to_batches()

    schema = (
        "segment long, term string, count long, gaps binary, doc_id long, first long"
    )
    return document_bytes(docs).mapInArrow(index_batches, schema)


def indexed_documents(index: DataFrame) -> DataFrame:
    """Return the `doc_id` and `n_words` of every document in the index."""
    return index.filter("doc_id IS NOT NULL").selectExpr("doc_id", "count AS n_words")


def find_phrases(
    index: DataFrame, phrases: DataFrame, slop: int = 0, broadcast_bytes: int = 32 << 20
) -> DataFrame:
    """Return every phrase match as `phrase_id`, `doc_id`, and `start` and `end` word offsets.

    `phrases` has a unique `phrase_id` and a non-empty list of `terms`. The terms must occur in
    order in one document, with at most `slop` other words between them in total. `end` is exclusive
    and is the earliest possible for the given `start`.

    Phrases are broadcast if their total size is at most `broadcast_bytes`. Otherwise, each is
    joined to the segments that contain its rarest term. Both strategies return the same matches.
    """
    if slop < 0:
        raise ValueError("The slop may not be negative")
    id_type = phrases.schema["phrase_id"].dataType.simpleString()
    schema = f"phrase_id {id_type}, doc_id long, start long, end long"
    with workspace(index.sparkSession, "phrases") as materialize:
        phrases = materialize(phrases.select("phrase_id", "terms"), "phrases")
        size_bytes = (
            phrases.select(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
        )
        terms = phrases.select(explode("terms").alias("term")).distinct()
        postings = index.filter("term IS NOT NULL").join(
            (
                F.broadcast(terms)
                if size_bytes <= broadcast_bytes
                else materialize(terms, "terms")
            ),
            "term",
            "semi",
        )
        segments = postings.unionByName(index.filter("doc_id IS NOT NULL")).groupBy(
            "segment"
        )
        if size_bytes <= broadcast_bytes:
            broadcast_phrases = broadcast(index.sparkSession, phrases.toArrow())
            matches = segments.applyInArrow(
                lambda segment: _search_segment(segment, broadcast_phrases.value, slop),
                schema,
            )
        else:
            cogrouped = segments.cogroup(
                _candidate_segments(phrases, postings, materialize).groupBy("segment")
            )
            matches = cogrouped.applyInArrow(
                lambda segment, queries: _search_segment(segment, queries, slop), schema
            )
        return store(matches, "matches")


def _candidate_segments(
    phrases: DataFrame, postings: DataFrame, materialize: Store
) -> DataFrame:
    """Join each phrase to every `segment` that contains its rarest term."""
    frequencies = aggregate_by_key(postings, "term", F.sum("count").alias("frequency"))
    # A term missing from the corpus has a null frequency and sorts first, so its phrase is dropped.
    rarest = (
        phrases.select("phrase_id", explode("terms").alias("term"))
        .join(frequencies, "term", "left")
        .groupBy("phrase_id")
        .agg(min_by("term", struct("frequency", "term")).alias("term"))
    )
    rarest = materialize(rarest.join(phrases, "phrase_id"), "rarest")
    return materialize(
        rarest.join(postings.select("term", "segment"), "term").drop("term"), "visits"
    )


def _search_segment(segment: pa.Table, phrases: pa.Table, slop: int) -> pa.Table:
    posting_lists = segment.filter(pc.field("term").is_valid())
    docs = segment.filter(
        pc.field("doc_id").is_valid() & (pc.field("count") > 0)
    ).sort_by("first")
    match_batches = [np.empty((3, 0), np.int64)]
    if len(phrases):
        match_batches += _intersect_postings(
            posting_lists, phrases["terms"].combine_chunks(), slop
        )
    phrase_idx, start, end = np.concatenate(match_batches, axis=1)

    doc_starts = docs["first"].to_numpy()
    doc_idx = np.searchsorted(doc_starts, start, "right") - 1
    matches = {
        "phrase_id": phrases["phrase_id"].take(phrase_idx),
        "doc_id": docs["doc_id"].take(doc_idx),
        "start": start - doc_starts[doc_idx],
        "end": end - doc_starts[doc_idx],
    }
    return pa.table(matches).filter(matches["end"] <= docs["count"].to_numpy()[doc_idx])


def _intersect_postings(
    posting_lists: pa.Table, phrases: pa.ListArray, slop: int
) -> Iterator[np.ndarray]:
    """Yield the phrase index, start and end of each match in a segment, in batches."""
    # Encode all postings in one sorted array as term_id << 32 | position.
    # Missing terms map to an empty posting list.
    counts = np.append(posting_lists["count"].to_numpy(), 0)
    posting_offsets = sizes_to_offsets(counts)
    gap_sums = sizes_to_offsets(
        flatten_to_bytes(posting_lists["gaps"].combine_chunks())[0].view("<u4")
    )
    postings = parent_indices(posting_offsets) << 32 | gap_sums[1:] - np.repeat(
        gap_sums[posting_offsets[:-1]], counts
    )
    postings = np.append(postings, np.iinfo(np.int64).max)

    def distance_to_next(term_ids, positions):
        search_keys = term_ids << 32 | positions
        return postings[np.searchsorted(postings, search_keys)] - search_keys

    term_ids = pc.index_in(
        phrases.flatten(), value_set=posting_lists["term"]
    ).fill_null(len(posting_lists))
    term_ids = term_ids.to_numpy().astype(np.int64)
    phrase_lengths = phrases.value_lengths().to_numpy()
    phrase_offsets = sizes_to_offsets(phrase_lengths)
    frequency_order = np.lexsort((counts[term_ids], parent_indices(phrase_offsets)))
    rarest = frequency_order[phrase_offsets[:-1]]

    for batch in slices(counts[term_ids[rarest]] * (slop + 1), _CANDIDATES_AT_ONCE):
        rarest_counts = counts[term_ids[rarest[batch]]]
        phrase_idx = np.repeat(np.arange(batch.start, batch.stop), rarest_counts)
        positions = (
            postings[
                concat_ranges(posting_offsets[term_ids[rarest[batch]]], rarest_counts)
            ]
            & _POSITION_MASK
        )
        start = (positions - (rarest - phrase_offsets[:-1])[phrase_idx])[
            :, None
        ] - np.arange(slop + 1)
        candidates, _ = unique_counts((phrase_idx[:, None] << 32 | start)[start >= 0])
        phrase_idx = candidates >> 32
        start = candidates & _POSITION_MASK

        # Each remaining term must occur at most `slop` words after its expected position.
        for step in range(1, phrase_lengths[batch].max()):
            word_idx = frequency_order[
                phrase_offsets[phrase_idx]
                + np.minimum(step, phrase_lengths[phrase_idx] - 1)
            ]
            within_slop = (
                distance_to_next(
                    term_ids[word_idx], start + word_idx - phrase_offsets[phrase_idx]
                )
                <= slop
            )
            phrase_idx = phrase_idx[within_slop]
            start = start[within_slop]

        end = start if slop else start + phrase_lengths[phrase_idx]
        for step in range(phrase_lengths[batch].max() if slop else 0):
            has_term = step < phrase_lengths[phrase_idx]
            skipped = has_term * distance_to_next(
                term_ids[phrase_offsets[phrase_idx] + step * has_term], end
            )
            is_match = skipped <= (slop - (end - start - step) if step else 0)
            phrase_idx = phrase_idx[is_match]
            start = start[is_match]
            end = (end + has_term)[is_match] + skipped[is_match]
        yield np.stack([phrase_idx, start, end])
