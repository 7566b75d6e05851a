import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.types import ArrayType, DateType, DoubleType, LongType, StructType

from orderloom.operators.conform import (
    cast_float_fields,
    conform_to_schema,
    convert_fields,
)
from orderloom.plans import queries
from tests.comparing import rows_of

SCHEMA = (
    StructType()
    .add("key", DoubleType(), nullable=False, metadata={"comment": "The key"})
    .add("price", DoubleType())
    .add("lines", ArrayType(StructType().add("n", LongType()).add("day", DateType())))
)
STRING_SCHEMA = "lines array<struct<day: string, n: string>>, price string, key string"


def test_converts_top_level_and_nested_string_fields(spark):
    df = spark.createDataFrame(
        [([('"2024-2-9"', "007"), None], "", "5")], STRING_SCHEMA
    )
    conformed_df = conform_to_schema(df, SCHEMA)
    assert conformed_df.schema.simpleString() == SCHEMA.simpleString()
    assert conformed_df.schema["key"].metadata == {"comment": "The key"}
    assert rows_of(conformed_df) == [(5.0, None, [(7, dt.date(2024, 2, 9)), None])]


@pytest.mark.parametrize(
    "row, complaint",
    [
        (([], "1", None), "required field key"),
        (([], "abc", "1"), "Cannot convert price"),
        (([('"2024-2-9"', "1.5")], "1", "1"), "Cannot convert lines"),
    ],
)
def test_invalid_row_raises_even_on_count(spark, row, complaint):
    with pytest.raises(PySparkException, match=complaint):
        conform_to_schema(spark.createDataFrame([row], STRING_SCHEMA), SCHEMA).count()


def test_rows_dropped_by_join_are_not_validated(spark):
    left_schema = "lines array<struct<n: long, day: date>>, key string"
    left_df = spark.createDataFrame([([], "1")], left_schema)
    right_df = spark.createDataFrame(
        [("1", "2"), ("no number", "2")], "key string, price string"
    )
    assert rows_of(
        conform_to_schema(left_df.join(right_df, "key", "left"), SCHEMA)
    ) == [(1.0, 2.0, [])]


def test_missing_field_raises_before_execution(spark):
    with pytest.raises(ValueError, match="price"):
        conform_to_schema(spark.range(1).toDF("key"), SCHEMA)


def test_lenient_conversion_nulls_invalid_values_and_preserves_other_columns(spark):
    df = spark.createDataFrame([("1e3", "1e3")], "price string, other string")
    assert rows_of(convert_fields(df, SCHEMA)) == [(None, "1e3")]


def test_float_cast_applies_only_to_top_level_fields(spark):
    df = spark.createDataFrame([([("x", "1")], "n/a", "5")], STRING_SCHEMA)
    assert rows_of(cast_float_fields(df, SCHEMA)) == [([("x", "1")], None, 5.0)]
    with pytest.raises(PySparkException, match="Cannot convert price"):
        cast_float_fields(df, SCHEMA, strict=True).collect()


@pytest.mark.parametrize(
    "query, complaint",
    [
        (queries.conform_to_schema, "Cannot convert"),
        (queries.project_nation_region, "regionkey"),
    ],
)
def test_strict_queries_raise_on_invalid_data(spark, medium_dir, query, complaint):
    with pytest.raises(PySparkException, match=complaint):
        query(spark, medium_dir, strict=True).count()
