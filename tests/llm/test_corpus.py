from pathlib import Path

import pytest
from pyspark.sql.functions import col, create_map, lit

from orderloom.llm import corpus
from tests.comparing import final_plan, rows_of
from tests.llm.corpora import documents


def test_deduplicate_keeps_row_with_min_text_per_id(spark):
    rows = [(1, "b"), (1, "a"), (1, "a"), (2, "c"), (2, None), (None, "d")]
    docs = documents(spark, rows).withColumn("tags", create_map(lit("was"), "text"))
    deduplicated_df = corpus.deduplicate_by_key(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert rows_of(deduplicated_df, "doc_id", "text", "tags.was") == [
        (1, "a", "a"),
        (2, None, None),
    ]


@pytest.mark.parametrize("limit", [1, 2])
def test_excluded_keys_are_broadcast_only_within_limit(
    spark, settings, monkeypatch, limit
):
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    monkeypatch.setattr(corpus, "_BROADCAST_KEYS", limit)
    filtered_df = corpus.exclude_keys(spark.range(4), col("id"), spark.range(1, 3))
    assert rows_of(filtered_df) == [(0,), (3,)]
    assert ("Broadcast" in final_plan(filtered_df)) == (limit == 2)


def test_workspace_deletes_temp_tables_and_preserves_session_config(spark):
    original_conf = spark.conf.getAll
    with corpus.workspace(spark, "test") as materialize:
        intermediate_df = materialize(spark.range(3), "step")
        result_df = corpus.store(intermediate_df, "test")
    assert not any(
        Path(file.removeprefix("file:")).exists()
        for file in intermediate_df.inputFiles()
    )
    assert result_df.count() == 3 and spark.conf.getAll == original_conf
