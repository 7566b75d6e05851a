import dataclasses
import datetime as dt
import hashlib
from decimal import Decimal

import pytest

from orderloom.functions.dates import (
    raw_item_delay,
    timestamp_ntz_literal,
    format_timestamp_micros,
)
from orderloom.functions.forms import DATE, EXACT, INT, NUMBER
from orderloom.functions.keys import combined_key, hash_bucket, row_digest

BAD_NUMBERS = [
    "12,50",
    "n/a",
    "1.",
    ".5",
    "1.234",
    "1e3",
    "NaN",
    "+1",
    " 1",
    "1\n",
    "1" * 13,
    "١",
]
BAD_DATES = [
    "2024-01-02",
    '"2023-02-29"',
    '"2024-13-01"',
    '"0000-01-01"',
    '"2024-01"',
    '"2024-01-02 00:00:00"',
    '"2024-01-02"\n',
]


@pytest.mark.parametrize(
    "form, readable, malformed",
    [
        (INT, {"7": 7, "-007": -7, "9" * 12: 10**12 - 1}, ["7.5", *BAD_NUMBERS]),
        (NUMBER, {"7": 7.0, "-0.5": -0.5, "12.25": 12.25}, BAD_NUMBERS),
        (EXACT, {"999999999999.99": Decimal("999999999999.99")}, BAD_NUMBERS),
        (
            DATE,
            {'"2024-02-29"': dt.date(2024, 2, 29), '"0987-2-9"': dt.date(987, 2, 9)},
            BAD_DATES,
        ),
    ],
    ids=["int", "number", "exact", "date"],
)
def test_parsing_requires_full_format_match(spark, form, readable, malformed):
    texts = [*readable, *malformed, "", None]
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    parsed = df.withColumn("value", form.read("text")).selectExpr(
        "*", form.faulty_sql("text")
    )
    invalid = malformed + (["", None] if form is DATE else [])
    assert parsed.collect() == [
        (text, readable.get(text), text in invalid) for text in texts
    ]


def test_delay_is_negative_when_late(spark):
    dates = [
        ('"1996-02-27"', '"1996-03-01"'),
        ('"1996-1-20"', '"1996-1-15"'),
        ("", '"1996-1-1"'),
    ]
    items = spark.createDataFrame(dates, "l_commitdate string, l_receiptdate string")
    assert items.select(raw_item_delay()).collect() == [(-3,), (5,), (None,)]


@pytest.mark.parametrize(
    "text",
    [
        "2024-03-10 02:30:00.000000",
        "2024-11-03 01:30:00.120000",
        "0987-01-02 23:04:05.000006",
    ],
)
def test_timestamp_ntz_round_trips_across_dst_transitions(spark, text):
    assert (
        spark.range(1)
        .select(format_timestamp_micros(timestamp_ntz_literal(text)))
        .first()[0]
        == text
    )


def test_combined_key_is_null_if_any_component_is_null(spark):
    pairs = spark.createDataFrame([(1, 23), (12, 3), (1, None)], "a long, b long")
    assert pairs.select(combined_key("a", "b")).collect() == [
        ("1|23",),
        ("12|3",),
        (None,),
    ]


def test_row_digest_distinguishes_nulls_empty_strings_and_column_boundaries(spark):
    texts = [None, "", ":", "1", "-1", "1:1", "0:"]
    df = spark.createDataFrame(
        [(a, b) for a in texts for b in texts] * 2, "a string, b string"
    )
    assert df.select(row_digest(["a", "b"])).distinct().count() == len(texts) ** 2


def test_hash_bucket_is_first_byte_of_md5_digest(spark):
    for key, bucket in spark.range(-5, 50).select("id", hash_bucket("id")).collect():
        assert bucket == hashlib.md5(str(key).encode()).digest()[0]


def test_date_fast_path_matches_regex_parsing(spark):
    alphabet = "10-+ T\\t"
    char_exprs = [
        f"substr('{alphabet}', int(id DIV {7**pos} % 7) + 1, 1)" for pos in range(6)
    ]
    df = spark.range(7**6).selectExpr(
        f"""format_string('"2%s2%s-%s%s-%s%s"', {", ".join(char_exprs)}) AS text"""
    )
    regex_date = dataclasses.replace(DATE, shortcut="false").read("text")
    assert df.filter(~DATE.read("text").eqNullSafe(regex_date)).isEmpty()
    assert df.filter(regex_date.isNotNull()).count() == 2 * 2 * 3 * 3
