"""End-to-end tests for the predefined queries and the corpus pipeline."""

import hashlib
import random
import zlib

import numpy as np
import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from orderloom.catalog import sql_definition
from orderloom.llm import queries
from orderloom.llm.corpus import store
from orderloom.sources.parquet import read_table
from tests.comparing import assert_matches_sql, rows_of
from tests.llm import test_repeats
from tests.llm.corpora import (
    collect_by_doc_id,
    documents,
    random_words,
    with_edge_case_rows,
)
from tests.llm.test_tokens import BYTES, PIECES, library
from tests.llm.test_toxicity import make_labels_df, make_comment


def sha256(content):
    return hashlib.sha256(
        content if isinstance(content, bytes) else content.encode()
    ).hexdigest()


@pytest.fixture(scope="module")
def texts(spark, small_dir):
    return dict(rows_of(read_table(spark, small_dir, "documents"), "doc_id", "text"))


@pytest.mark.parametrize(
    "query",
    [
        queries.near_duplicate_components,
        queries.nearest_vectors,
        queries.language_model_scores,
        queries.benchmark_contamination,
    ],
)
def test_query_matches_sql_definition(spark, medium_dir, query):
    assert_matches_sql(query(spark, medium_dir), sql_definition(query), medium_dir)


def test_packed_piece_checksums_match_token_ids(spark, small_dir, texts):
    token_ids = {
        doc_id: np.array([*library(BYTES)(text), 2], "<u4")
        for doc_id, text in texts.items()
    }
    pieces = queries.packed_sequences(spark, small_dir).collect()
    assert sum(piece.length for piece in pieces) == sum(map(len, token_ids.values()))
    for piece in pieces:
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.doc_id][piece.start :][: piece.length]
        )
    assert (
        len({piece.sequence_id for piece in pieces})
        < sum(map(len, token_ids.values())) / 1024 + 3
    )


def test_shards_contain_every_document(spark, small_dir, texts):
    actual = collect_by_doc_id(queries.document_shards(spark, small_dir))
    assert {n: row.text_sha256 for n, row in actual.items()} == {
        n: sha256(texts[n]) for n in texts
    }


def test_token_counts_flag_long_documents(spark, small_dir, texts):
    counts = {doc_id: len(library(PIECES)(text)) for doc_id, text in texts.items()}
    assert collect_by_doc_id(queries.token_counts(spark, small_dir)) == {
        doc_id: (doc_id, len(texts[doc_id].encode()), count, count > 4096)
        for doc_id, count in counts.items()
    }


def test_repeated_passages_summary_matches_brute_force(spark, small_dir, texts):
    assert collect_by_doc_id(queries.repeated_passages(spark, small_dir)) == {
        doc_id: (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            sha256(retained_bytes),
        )
        for doc_id, size, spans, retained_bytes in test_repeats.brute_force(
            texts, 100
        ).values()
    }


def test_predicts_held_out_labels_without_leakage(spark, medium_dir, tmp_path):
    scores_df = queries.toxicity_scores(spark, medium_dir)
    labelled_df = scores_df.join(read_table(spark, medium_dir, "labels"), "doc_id")
    predictions = rows_of(labelled_df.filter("held_out"), "toxic", "predicted")
    assert np.mean([predicted for toxic, predicted in predictions if toxic]) > 0.8
    assert np.mean([predicted for toxic, predicted in predictions if not toxic]) < 0.03

    flipped_labels_df = labelled_df.selectExpr(
        "doc_id", "IF(held_out, 1 - toxic, toxic) AS toxic"
    )
    flipped_labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    read_table(spark, medium_dir, "documents").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert rows_of(queries.toxicity_scores(spark, str(tmp_path))) == rows_of(scores_df)


def test_each_stage_removes_only_its_target_content(spark, tmp_path):
    rng = random.Random(12)
    question = " ".join(random_words(rng, 30, 500))
    original = make_comment(rng, False, 200)
    # The password is made up for the test.
    injected_texts = [
        original,
        original + " w1",
        f"w1 {question}",
        "w1 password=correct-horse-1 w2",
    ]
    rows, texts = with_edge_case_rows(
        injected_texts + [make_comment(rng, n % 5 == 0) for n in range(1, 300)]
    )
    labels = [(n, int(n % 5 == 0)) for n in range(1, 300)]
    make_labels_df(spark, labels).write.parquet(f"{tmp_path}/labels.parquet")
    benchmark_df = spark.createDataFrame([(1, question)], "item_id long, text string")
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = input_df = documents(spark, rows).withColumn(
        "lang", lit(None).cast("string")
    )

    id_by_text = {text: doc_id for doc_id, text in texts.items()}
    dropped_ids = {
        "toxicity": {n for n, toxic in labels if toxic},
        "near_dedup": {None, -2, id_by_text["ONE"], id_by_text["one two three "]},
        "decontamination": {-1},
        "secrets": set(),
    }
    remaining_ids = {doc_id for doc_id, _ in rows}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs, remaining_ids = (
            store(stage(spark, docs, str(tmp_path)), name),
            remaining_ids - dropped_ids[name],
        )
        assert docs.dtypes == input_df.dtypes
        assert {doc_id for doc_id, in rows_of(docs, "doc_id")} == remaining_ids, name
    assert collect_by_doc_id(docs)[0].text == "w1 <secret> w2"
    packed_df = corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path))
    assert collect_by_doc_id(packed_df.filter("piece = 0")).keys() == remaining_ids


def test_pipeline_handles_empty_tables(spark, small_dir, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        read_table(spark, small_dir, name).limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
