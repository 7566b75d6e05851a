import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, when

from orderloom.llm.convnet import Architecture, ConvNet
from orderloom.llm.toxicity import (
    apply_thresholds,
    calibrate_thresholds,
    drop_toxic,
    score_toxicity,
    train_classifier,
)
from tests.comparing import rows_of
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, random_words

# These insults are made up for the test.
INSULTS = ["blargh", "snorkwit", "GRUMBO", "flöz"]
FAST_ARCHITECTURE = Architecture(steps=200)


def make_comment(rng, is_toxic, num_words=40):
    words = random_words(rng, num_words, vocabulary=500)
    if is_toxic:
        words.insert(rng.randrange(num_words), rng.choice(INSULTS) + "!")
    return " ".join(words)


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def classifier(spark):
    rng = random.Random(5)
    docs = documents(
        spark, [(n, make_comment(rng, n % 8 == 0)) for n in range(400)] + [(400, None)]
    )
    labels = [(n, int(n % 8 == 0)) for n in range(400)]
    edge_case_labels = [
        (0, 1),
        (8, 0),
        (1, None),
        (2, 7),
        (None, 1),
        (400, 0),
        (9999, 1),
    ]
    return train_classifier(
        docs, make_labels_df(spark, labels + edge_case_labels), shape=FAST_ARCHITECTURE
    )


def test_classifies_unseen_and_edge_case_rows_on_full_text(spark, classifier):
    rng = random.Random(6)
    clean = [make_comment(rng, False) for _ in range(100)] + [
        make_comment(rng, False, 50_000),
        *EDGE_CASE_TEXTS,
    ]
    toxic = [make_comment(rng, True) for _ in range(50)] + [
        make_comment(rng, False, 50_000) + " grumbo"
    ]
    clean_rows = [*enumerate(clean), (0, clean[0]), (None, clean[1])]
    docs = documents(spark, [*clean_rows, *enumerate(toxic), (None, toxic[0])])
    docs = docs.withColumn("lang", when(col("doc_id") % 2 == 0, "en"))

    assert all(
        0 <= score <= 1 for score, in rows_of(score_toxicity(docs, classifier), "score")
    )
    filtered_df = drop_toxic(docs, make_labels_df(spark, []), classifier)
    assert filtered_df.dtypes == docs.dtypes
    assert rows_of(filtered_df, "doc_id", "text") == sorted(clean_rows, key=repr)


def test_batch_scores_match_individual_scores(classifier):
    texts = ["", "blargh", "w1 w2", "", "w3 snorkwit", "w4"]
    individual_scores = [classifier.score(pa.array([text]))[0] for text in texts]
    assert classifier.score(pa.array(texts)) == pytest.approx(
        individual_scores, abs=1e-6
    )


def test_wide_filters_learn_word_order():
    rng = random.Random(7)
    labels = np.arange(900) % 2
    texts = pa.array(
        " ".join(
            [
                *random_words(rng, 4, 30),
                *["get", "lost"][:: 1 if label else -1],
                *random_words(rng, 4, 30),
            ]
        )
        for label in labels
    )
    model = ConvNet(Architecture()).fit(texts[:700], labels[:700])
    assert ((model.score(texts[700:]) > 0.5) == labels[700:]).mean() > 0.97


def test_training_sample_respects_example_and_byte_limits(spark, monkeypatch):
    monkeypatch.setattr(ConvNet, "fit", lambda self, texts, labels: labels.tolist())
    docs = documents(spark, [(n, f"{n:010}") for n in range(100)])
    labels_df = make_labels_df(spark, [(n, int(n < 10)) for n in range(100)])
    assert train_classifier(docs, labels_df, max_examples=6) == [1, 1, 1, 0, 0, 0]
    assert train_classifier(docs, labels_df, max_bytes=45) == [1, 1, 0, 0]


def test_calibrates_thresholds_per_language(spark):
    scores_by_lang = {
        "low": (0.1, 0.305),
        "high": (0.805, 0.95),
        None: (0.1, 0.505),
        "rare": (0.0, 0.1),
    }
    rows = [
        (lang, scores[toxic], toxic)
        for lang, scores in scores_by_lang.items()
        for toxic in [0, 1] * (3 if lang == "rare" else 20)
    ]
    rows_with_ids = [(doc_id, *row) for doc_id, row in enumerate(rows)]
    scored_df = spark.createDataFrame(
        rows_with_ids, "doc_id long, lang string, score double, toxic int"
    )
    classified_df = apply_thresholds(
        scored_df, calibrate_thresholds(scored_df, scored_df)
    )
    thresholds = dict(rows_of(classified_df, "lang", "threshold"))
    assert thresholds == {"low": 0.3, "high": 0.81, None: 0.5, "rare": 0.7}
    assert (
        rows_of(classified_df.filter("rejected != (toxic = 1)"), "lang")
        == [("rare",)] * 3
    )


@pytest.mark.parametrize("rows", [[], [(1, "some words")], [(2, None), (3, "?")]])
def test_keeps_all_rows_without_usable_training_data(spark, rows):
    docs = documents(spark, rows).withColumn("lang", lit("en"))
    assert drop_toxic(docs, make_labels_df(spark, [(2, 0), (3, 1)])).count() == len(
        rows
    )
