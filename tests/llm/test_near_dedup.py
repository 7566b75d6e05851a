import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from orderloom.llm.near_dedup import near_duplicates
from orderloom.llm.sketches import SimilarityRule, merge_linked
from tests.llm.corpora import (
    collect_by_doc_id,
    documents,
    lower_ascii,
    random_words,
    with_edge_case_rows,
)


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", lower_ascii(text))
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)) if words}


def brute_force(texts):
    shingle_sets = {doc_id: shingles(text) for doc_id, text in texts.items()}
    component = {doc_id: doc_id for doc_id in texts}
    for left_id, right_id in combinations(texts, 2):
        intersection_size = len(shingle_sets[left_id] & shingle_sets[right_id])
        if intersection_size and 100 * intersection_size >= 75 * len(
            shingle_sets[left_id] | shingle_sets[right_id]
        ):
            low, high = sorted((component[left_id], component[right_id]))
            component = {
                doc_id: low if label == high else label
                for doc_id, label in component.items()
            }
    return {
        d: (d, len(shingle_sets[d]), component[d], d == component[d]) for d in texts
    }


def apply_random_edits(rng, words, num_edits):
    words = list(words)
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{rng.random()}"
    return words


def make_near_duplicate_corpus(rng):
    base = random_words(rng, 150)
    chain_words = random_words(rng, 600)
    passage = random_words(rng, 80)
    long_doc = random_words(rng, 30_000)
    variants = [apply_random_edits(rng, base, rng.randrange(7)) for _ in range(70)]
    edited_variants = [
        apply_random_edits(rng, rng.choice(variants), 3) for _ in range(30)
    ]
    chain = [chain_words[start : start + 100] for start in range(0, 500, 12)]
    boilerplate = [passage + random_words(rng, rng.randrange(5, 60)) for _ in range(50)]
    unrelated = [random_words(rng, rng.randrange(1, 90)) for _ in range(30)]
    texts = [
        *variants,
        *edited_variants,
        *chain,
        *boilerplate,
        *unrelated,
        long_doc,
        apply_random_edits(rng, long_doc, 500),
    ]
    texts += [unrelated[0]] * 40
    rng.shuffle(texts)
    return [" ".join(words) for words in texts]


@pytest.mark.parametrize("slice_documents", [512, 7])
def test_components_match_brute_force(spark, slice_documents):
    rows, texts = with_edge_case_rows(
        make_near_duplicate_corpus(random.Random(slice_documents))
    )
    result_df = near_duplicates(documents(spark, rows), slice_documents=slice_documents)
    assert collect_by_doc_id(result_df) == brute_force(texts)


@pytest.mark.parametrize("size", [4, 40, 64, 88, 400, 4000])
def test_links_pairs_at_jaccard_threshold_but_not_below(size):
    for trial in range(40):
        words = [f"{trial}-{position}" for position in range(size + 4)]
        for shared_shingles, expected_labels in (
            (size * 3 // 4, [0, 0]),
            (size * 3 // 4 - 1, [0, 1]),
        ):
            texts = pa.array([" ".join(words), " ".join(words[: shared_shingles + 4])])
            assert (
                merge_linked(texts, np.arange(2), SimilarityRule()).tolist()
                == expected_labels
            )


def test_empty_input_has_no_components(spark):
    assert near_duplicates(documents(spark, [])).collect() == []
