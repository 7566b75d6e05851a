import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orderloom.llm import parcels, repeats
from orderloom.llm.corpus import document_bytes, total_bytes
from orderloom.llm.repeats import remove_repeats
from orderloom.llm.suffix_sort import COVER, PERIOD, sort_suffixes
from tests.llm.corpora import (
    collect_by_doc_id,
    documents,
    random_words,
    with_edge_case_rows,
)


@pytest.fixture(autouse=True)
def several_buckets(monkeypatch):
    monkeypatch.setattr(repeats, "_BUCKET_BYTES", 40_000)


def brute_force(texts, length):
    seen, result = set(), {}
    for doc_id in sorted(texts):
        data = texts[doc_id].encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                removal_mask[start : start + length] = b"x" * length
            seen.add(data[start : start + length])
        retained_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        spans = [run.span() for run in re.finditer(b"x+", removal_mask)]
        result[doc_id] = (doc_id, len(data), spans, retained_bytes)
    return result


def corpus(seed):
    rng = random.Random(seed)

    def random_text(num_words):
        return " ".join(random_words(rng, num_words))

    passage = "é" + random_text(80)
    line = random_text(18)
    long_text = random_text(20_000)
    texts = [
        random_text(20) + passage[rng.randrange(90) :][:size] + random_text(9)
        for size in range(90, 200)
    ]
    texts += [random_text(25) + line + random_text(25) for _ in range(300)]
    texts += [
        passage[:99],
        passage[:60],
        passage[60:120],
        passage * 3,
        "\x00" * 500,
        "語" * 200,
    ]
    texts += [
        long_text,
        long_text[500:40_000] + "!" + long_text[40_000:],
        *texts[-8:-6] * 30,
    ]
    texts += ["".join(rng.choices(["a" * 30, "b"], k=40)) for _ in range(5)]
    rng.shuffle(texts)
    return with_edge_case_rows(texts)


@pytest.mark.parametrize("length", [100, 13])
def test_remove_repeats_matches_brute_force(spark, length):
    rows, texts = corpus(length)
    assert collect_by_doc_id(
        remove_repeats(documents(spark, rows), length)
    ) == brute_force(texts, length)


def test_multi_pass_shuffle_with_small_blocks_removes_same_bytes(spark, monkeypatch):
    for name, size in (
        ("_HASH_BYTES", 512),
        ("_BLOCK_BYTES", 4096),
        ("_SORT_BYTES", 9000),
    ):
        monkeypatch.setattr(repeats, name, size)
    monkeypatch.setattr(parcels, "FAN_OUT", 3)
    rows, texts = corpus(1)
    assert collect_by_doc_id(remove_repeats(documents(spark, rows))) == brute_force(
        texts, 100
    )


def test_frequently_repeated_line_is_detected_as_hot_anchor(spark):
    texts_df = document_bytes(documents(spark, corpus(100)[0]))
    assert (
        len(repeats._find_hot_anchors(texts_df, total_bytes(texts_df), 100, buckets=50))
        > 0
    )


@pytest.mark.parametrize("texts", [{}, {1: ""}])
def test_handles_empty_corpus_and_empty_document(spark, texts):
    assert collect_by_doc_id(remove_repeats(documents(spark, texts))) == brute_force(
        texts, 100
    )


def test_difference_cover_generates_all_residues():
    assert {(a - b) % PERIOD for a in COVER for b in COVER} == set(range(PERIOD))


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from([b"\x00", b"\xff", b"a", b"ab" * 40, b"\x00" * 70]), min_size=1
    ),
    st.integers(1, 3),
)
def test_sorts_suffixes_with_long_common_prefixes(parts, step):
    text = b"".join(parts)
    suffix_array = sort_suffixes(
        np.frombuffer(text, np.uint8), np.arange(0, len(text), step)
    )
    assert suffix_array.tolist() == sorted(
        range(0, len(text), step), key=lambda start: text[start:]
    )
