import math
import random
import re
from collections import Counter

import pytest

from orderloom.llm import lm_scoring, parcels
from orderloom.llm.lm_scoring import backoff_scores
from tests.llm.corpora import (
    collect_by_doc_id,
    documents,
    lower_ascii,
    random_words,
    with_edge_case_rows,
)


def ngrams(text, order):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))
    padded = [None] * (order - 1) + words
    return [tuple(padded[i : i + order]) for i in range(len(words))]


def count_ngrams(text, order):
    grams = ngrams(text, order)
    counts = Counter(gram[start:] for gram in grams for start in range(order + 1))
    return counts + Counter((None,) * size for size in range(1, order) if grams)


def assert_scores(result_df, texts, order, training_texts=None):
    total_counts = Counter()
    for text in (training_texts or texts).values():
        total_counts.update(count_ngrams(text, order))
    actual = collect_by_doc_id(result_df)
    assert actual.keys() == texts.keys()
    for doc_id, text in texts.items():
        held_out_counts, score, backoffs = (
            Counter() if training_texts else count_ngrams(text, order),
            0,
            0,
        )
        for gram in ngrams(text, order):
            while len(gram) > 1 and total_counts[gram] == held_out_counts[gram]:
                gram, score, backoffs = gram[1:], score + math.log10(0.4), backoffs + 1
            gram_count, context_count = (
                max(total_counts[key] - held_out_counts[key], 1)
                for key in (gram, gram[:-1])
            )
            score += math.log10(gram_count / context_count)
        word_count = len(ngrams(text, order))
        perplexity = 10 ** (-score / word_count) if word_count else None
        assert tuple(actual[doc_id]) == pytest.approx(
            (doc_id, word_count, backoffs, score, perplexity)
        )


def corpus(seed):
    rng = random.Random(seed)
    sizes = [rng.randrange(60) for _ in range(80)] + [20_000]
    texts = [
        " ".join(random_words(rng, size, rng.choice([5, 40, 900]))) for size in sizes
    ]
    return with_edge_case_rows(texts + texts[:1] * 40)


def test_scores_use_leave_one_out_counts(spark):
    rows, texts = corpus(1)
    assert_scores(backoff_scores(documents(spark, rows)), texts, 3)


def test_multi_pass_shuffle_with_small_blocks_gives_same_scores(spark, monkeypatch):
    monkeypatch.setattr(lm_scoring, "_BLOCK_BYTES", 3000)
    monkeypatch.setattr(lm_scoring, "_PARTITION_WORDS", 2000)
    monkeypatch.setattr(parcels, "FAN_OUT", 4)
    rows, texts = corpus(2)
    assert_scores(backoff_scores(documents(spark, rows), order=2), texts, 2)


def test_scores_with_separate_training_corpus(spark):
    (rows, texts), (training_rows, training_texts) = corpus(3), corpus(4)
    result_df = backoff_scores(
        documents(spark, rows), documents(spark, training_rows), order=4
    )
    assert_scores(result_df, texts, 4, training_texts)


@pytest.mark.parametrize("texts", [{}, {1: ""}, {1: "all alone"}])
def test_scores_empty_and_single_document_corpora(spark, texts):
    assert_scores(backoff_scores(documents(spark, texts), order=2), texts, 2)
