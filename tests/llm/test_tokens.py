"""Test pre-tokenization, token counting and sequence packing against the reference tokenizers."""

import os
import random
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from orderloom.llm import tokenizing
from orderloom.llm.packing import pack_documents, assemble_sequences
from orderloom.llm.patterns import (
    best_fit_decreasing,
    exact_patterns,
    fit_pattern_counts,
    plan_sequences,
)
from orderloom.llm.token_counts import count_tokens
from orderloom.llm.tokenizing import Vocabulary
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    random_words,
    with_edge_case_rows,
)

BYTES = "byte_bpe_50k.json"
PIECES = "piece_bpe_32k.model"
WORDS = "word_bpe_49k.json"
FRAGMENTS = [
    *" \n\t\r.,;'\"()_-<|>aZ7éèàßº²×▁ \u0085  　́語😀\x00\x01\x1c",
    *[
        "  ",
        "\n\n",
        "'s",
        "'ll",
        "the",
        "...",
        ");\r",
        "<|endoftext|>",
        "<s>",
        "<0x0A>",
    ],
]
vocabulary = cache(Vocabulary.read)


@cache
def library(name):
    path = f"{os.environ['TOKENIZER_DIR']}/{name}"
    if name.endswith(".model"):
        return sentencepiece.SentencePieceProcessor(model_file=path).encode
    tokenizer = tokenizers.Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


def encode_to_lists(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [ids[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])]


def corpus():
    rng = random.Random(2)
    texts = [" ".join(random_words(rng, rng.randrange(40))) for _ in range(300)]
    return with_edge_case_rows(
        [*texts, *["the" + " the" * 62] * 5, ". ".join(random_words(rng, 30_000))]
    )


@pytest.mark.parametrize("name", [BYTES, PIECES, WORDS])
@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join) | st.text())
)
def test_pre_tokenization_preserves_token_ids(name, texts):
    assert encode_to_lists(vocabulary(name).encoder, texts) == [
        library(name)(text) for text in texts
    ]


@pytest.mark.parametrize("name, first", [(BYTES, b"Two"), (PIECES, b" Two")])
def test_pre_tokenization_splits_words_and_punctuation(name, first):
    pre_tokens, _ = vocabulary(name).encoder.pre_tokens(
        pa.array(["Two words, one line.\nNext"])
    )
    assert pre_tokens.to_pylist() == [
        first,
        b" words",
        b",",
        b" one",
        b" line",
        b".",
        b"\nNext",
    ]


def test_encoding_is_correct_after_cache_eviction(monkeypatch):
    monkeypatch.setattr(tokenizing, "_CACHE_SIZE", 3)
    encoder = tokenizing.Encoder(vocabulary(BYTES))
    for text in EDGE_CASE_TEXTS[1:]:
        assert encode_to_lists(encoder, [text]) == [library(BYTES)(text)]


@pytest.mark.parametrize(
    "name, frequent", [(PIECES, 1 << 18), (PIECES, 20), (BYTES, 0)]
)
def test_token_counts_match_reference_for_any_broadcast_size(spark, name, frequent):
    rows, texts = corpus()
    counts_df = count_tokens(documents(spark, rows), vocabulary(name), frequent)
    assert collect_by_doc_id(counts_df) == {
        doc_id: (doc_id, len(text.encode()), len(library(name)(text)))
        for doc_id, text in texts.items()
    }


def test_packed_sequences_contain_every_document_exactly_once(spark):
    rows, texts = corpus()
    packed_df = pack_documents(
        documents(spark, rows), vocabulary(BYTES), capacity=64, end_id=2
    )
    sequences = {
        seq_id: np.frombuffer(ids, "<u4")
        for seq_id, ids, *_ in assemble_sequences(packed_df).collect()
    }
    unpacked = defaultdict(list)
    sequence_lengths = Counter()
    for piece in packed_df.orderBy("doc_id", "piece").collect():
        assert piece.start == len(unpacked[piece.doc_id])
        assert piece.length == 64 or piece.piece == 0
        unpacked[piece.doc_id].extend(
            sequences[piece.sequence_id][piece.offset :][: piece.length]
        )
        sequence_lengths[piece.sequence_id] += piece.length
    assert unpacked == {
        doc_id: [*library(BYTES)(text), 2] for doc_id, text in texts.items()
    }
    assert all(
        len(ids) == sequence_lengths[seq_id] <= 64 for seq_id, ids in sequences.items()
    )
    assert len(sequences) <= sequence_lengths.total() / 64 + 6


def test_empty_input_produces_no_counts_or_pieces(spark):
    assert count_tokens(documents(spark, []), vocabulary(PIECES)).collect() == []
    assert (
        pack_documents(documents(spark, []), vocabulary(BYTES), 64, 2).collect() == []
    )


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.sampled_from([0, 0, 1, 2, 7, 100, 10**10]), min_size=1, max_size=40))
def test_packing_plan_assigns_every_piece_within_capacity(counts):
    packed_counts = Counter()
    for pattern, pattern_count in plan_sequences(
        np.array([0, *counts]), len(counts)
    ).items():
        assert 0 < sum(pattern) <= len(counts) and pattern_count > 0
        for length in pattern:
            packed_counts[length] += pattern_count
    assert packed_counts == Counter(dict(enumerate(counts, start=1)))


def test_fitted_pattern_counts_satisfy_kkt_conditions():
    histogram = np.append(0, np.random.default_rng(1).integers(1, 500, 60))
    patterns = exact_patterns(histogram > 0, 60)
    pattern_counts = fit_pattern_counts(patterns, histogram, tolerance=1e-6)
    pattern_matrix = np.array(
        [np.bincount(pattern, minlength=61) for pattern in patterns]
    )
    gradient = pattern_matrix @ (
        np.arange(61) / 61 * (histogram - pattern_counts @ pattern_matrix)
    )
    assert (
        pattern_counts.min() >= 0
        and gradient.max() < 1e-4
        and abs(gradient[pattern_counts > 0]).max() < 1e-4
    )


def test_patterns_find_a_perfect_packing_that_best_fit_misses():
    histogram = np.bincount([400, 312, 312]) * 1000
    assert plan_sequences(histogram, 1024) == {(400, 312, 312): 1000}
    assert best_fit_decreasing(histogram, 1024).total() == 1167
