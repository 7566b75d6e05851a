"""Small test corpora. All text is synthetic."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\v\f ",
    "?!",
    "one",
    "ONE",
    "One  two\tthree",
    "one two three ",
    "École ÉCOLE école İ ß",
    "a\x00b \x00",
    "😀 𝒳y 日本語のテキスト    x  y﻿",
    "it's   we'll\n\n\nGo <|endoftext|> on\n <|endoftext|><s> ▁ ▁a▁ </s>",
    "ab" * 400,
    "x " * 400,
]
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "bucket count digest home key kept label length parcel piece rank rejected row score secrets "
    "segment shard slot spans start term threshold value whole"
).split()


def random_words(rng: random.Random, count: int, vocabulary: int = 2000) -> list[str]:
    return [f"w{rng.randrange(vocabulary):x}" for _ in range(count)]


def documents(spark: SparkSession, rows, num_partitions: int = 3) -> DataFrame:
    """Build a DataFrame from (ID, text) pairs or a dict, adding dummy columns with conflicting names."""
    rows = list(rows.items() if isinstance(rows, dict) else rows)
    table = pa.table(
        {
            "doc_id": pa.array([row[0] for row in rows], pa.int64()),
            "text": pa.array([row[1] for row in rows], pa.string()),
        }
    )
    dummy_columns = {name: lit("useless") for name in CONFLICTING_COLUMNS}
    return (
        spark.createDataFrame(table)
        .repartition(num_partitions)
        .withColumns(dummy_columns)
    )


def with_edge_case_rows(texts: list[str]) -> tuple[list[tuple], dict[int, str]]:
    """Return rows with edge-case texts, duplicate IDs and a null ID, plus the expected documents."""
    texts_by_id = dict(enumerate([*texts, *EDGE_CASE_TEXTS, "a lower text"], start=-3))
    last_id = max(texts_by_id)
    rows = [
        *texts_by_id.items(),
        (-3, texts_by_id[-3]),
        (last_id, "the higher text"),
        (None, "nameless"),
    ]
    return rows[::-1], {doc_id: text or "" for doc_id, text in texts_by_id.items()}


def lower_ascii(text: str) -> str:
    return text.encode().lower().decode()


def collect_by_doc_id(df: DataFrame) -> dict:
    rows = df.collect()
    assert len({row["doc_id"] for row in rows}) == len(rows)
    return {row["doc_id"]: row for row in rows}
