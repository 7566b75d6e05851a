import random
import re

import pytest

from orderloom.llm import phrase_index
from orderloom.llm.corpus import store
from orderloom.llm.decontamination import contamination
from orderloom.llm.phrase_index import build_index, find_phrases
from tests.comparing import rows_of
from tests.llm.corpora import (
    collect_by_doc_id,
    documents,
    lower_ascii,
    random_words,
    with_edge_case_rows,
)


def split_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text or ""))


def occurrences(words, phrase, slop=0):
    for start in (position for position, word in enumerate(words) if word == phrase[0]):
        matched = 0
        for end, word in enumerate(
            words[start : start + len(phrase) + slop], start + 1
        ):
            matched += word == phrase[matched]
            if matched == len(phrase):
                yield start, end
                break


def brute_force(texts, items):
    result = {}
    for doc_id, text in texts.items():
        words, matched_item_ids = split_words(text), set()
        match_mask = bytearray(len(words))
        for item_id, item_words in (
            (item_id, split_words(text)) for item_id, text in items
        ):
            for offset in range(max(len(item_words) - 12, 1) if item_words else 0):
                for start, end in occurrences(words, item_words[offset : offset + 13]):
                    match_mask[start:end] = b"x" * (end - start)
                    matched_item_ids.add(item_id)
        spans = [run.span() for run in re.finditer(b"x+", match_mask)]
        count = match_mask.count(b"x")
        is_contaminated = count > 0 and 20 * count >= len(words)
        result[doc_id] = (
            doc_id,
            len(words),
            spans,
            count,
            sorted(matched_item_ids - {None}),
            is_contaminated,
        )
    return result


def benchmark(spark, items):
    return spark.createDataFrame(items, "item_id long, text string").selectExpr(
        "*", "1 AS terms"
    )


def test_contamination_matches_brute_force(spark):
    rng = random.Random(9)
    first = random_words(rng, 40)
    second = random_words(rng, 13)
    third = random_words(rng, 20)
    items = [
        (10, first),
        (9, first[20:]),
        (2, second),
        (2, second),
        (2, ["unseen"]),
        (None, third),
    ]
    items = [(item_id, ", ".join(words)) for item_id, words in items]
    items += [(3, "One-two"), (4, None), (5, "?!"), (6, "x " * 15), (7, "École")]
    texts = [
        first,
        first[:12],
        first[12:24],
        first[:15] + ["changed"] + first[16:],
        second + second + third,
        second + random_words(rng, 247),
        second + random_words(rng, 248),
        random_words(rng, 30_000) + first[-13:],
    ]
    rows, texts = with_edge_case_rows(["\n".join(words).upper() for words in texts])
    result_df = contamination(documents(spark, rows), benchmark(spark, items))
    assert collect_by_doc_id(result_df) == brute_force(texts, items)


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
@pytest.mark.parametrize("slop", [0, 2])
def test_stored_index_finds_all_phrases_within_document_boundaries(
    spark, monkeypatch, slop, broadcast_bytes
):
    monkeypatch.setattr(phrase_index, "_SEGMENT_BYTES", 500)
    monkeypatch.setattr(phrase_index, "_CANDIDATES_AT_ONCE", 100)
    rng = random.Random(slop)
    texts = {
        doc_id: random_words(rng, rng.randrange(30), vocabulary=4)
        for doc_id in range(60)
    }
    phrases = [
        (phrase_id, random_words(rng, rng.randint(1, 6), vocabulary=5))
        for phrase_id in range(40)
    ]
    index = build_index(
        documents(spark, {doc_id: " ".join(texts[doc_id]) for doc_id in texts})
    )
    phrases_df = spark.createDataFrame(phrases, "phrase_id int, terms array<string>")
    expected = [
        (phrase_id, doc_id, *span)
        for phrase_id, phrase in phrases
        for doc_id, words in texts.items()
        for span in occurrences(words, phrase, slop)
    ]
    matches_df = find_phrases(store(index, "index"), phrases_df, slop, broadcast_bytes)
    assert rows_of(matches_df) == sorted(expected, key=repr)


@pytest.mark.parametrize("texts, items", [({}, [(1, "a")]), ({1: "a", 2: ""}, [])])
def test_empty_inputs_have_no_matches(spark, texts, items):
    result_df = contamination(documents(spark, texts), benchmark(spark, items))
    assert collect_by_doc_id(result_df) == brute_force(texts, items)
