"""Schema enforcement: column types, required fields and descriptions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    format_string,
    isnotnull,
    lit,
    size,
    to_json,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from orderloom.functions.dates import format_timestamp_micros
from orderloom.functions.forms import DATE, INT, NUMBER, TextFormat
from orderloom.functions.names import quoted
from orderloom.operators.rows import select_columns, require, struct_of

_TEXT_FORMATS = {
    LongType: INT,
    IntegerType: INT,
    DoubleType: NUMBER,
    FloatType: NUMBER,
    DateType: DATE,
}


def _get_text_format(source: DataType, target: DataType) -> TextFormat | None:
    """Return the text format for parsing `target` values, if any, when `source` is a string."""
    return _TEXT_FORMATS.get(type(target)) if isinstance(source, StringType) else None


def _conversion_sql(
    expr: str, source: DataType, target: DataType, screened: bool
) -> str:
    if source.simpleString() == target.simpleString():
        return expr
    if isinstance(target, ArrayType):
        element = _conversion_sql(
            "_element", source.elementType, target.elementType, screened
        )
        return f"transform({expr}, _element -> {element})"
    if isinstance(target, StructType):
        fields = []
        for field in target:
            name = quoted(field.name)
            source_type = source[field.name].dataType
            converted = _conversion_sql(
                f"{expr}.{name}", source_type, field.dataType, screened
            )
            fields.append(f"{converted} AS {name}")
        return f"IF({expr} IS NULL, NULL, struct({', '.join(fields)}))"
    if text_format := _get_text_format(source, target):
        expr = text_format.convert_sql(expr) if screened else text_format.read_sql(expr)
    return f"CAST({expr} AS {target.simpleString()})"


def _declared_columns(
    df: DataFrame, schema: StructType
) -> list[tuple[StructField, StructField]]:
    """Return (source, target) fields for the columns in both `df` and `schema`, in schema order."""
    return [
        (df.schema[field.name], field) for field in schema if field.name in df.columns
    ]


def _is_invalid_sql(expr: str, source: DataType, target: DataType) -> str | None:
    """Build a SQL predicate for invalid strings in `expr`, or None if nothing needs validating."""
    if source.simpleString() == target.simpleString():
        return None
    if isinstance(target, ArrayType):
        condition = _is_invalid_sql("_element", source.elementType, target.elementType)
        return condition and f"exists({expr}, _element -> {condition})"
    if isinstance(target, StructType):
        conditions = [
            _is_invalid_sql(
                f"{expr}.{quoted(name)}", source[name].dataType, target[name].dataType
            )
            for name in target.names
        ]
        any_invalid = " OR ".join(filter(None, conditions))
        return f"({expr} IS NOT NULL AND ({any_invalid}))" if any_invalid else None
    text_format = _get_text_format(source, target)
    return text_format and text_format.faulty_sql(expr)


def _invalid_field_conditions(df: DataFrame, schema: StructType) -> dict[str, str]:
    return {
        source.name: condition
        for source, target in _declared_columns(df, schema)
        if (
            condition := _is_invalid_sql(
                quoted(source.name), source.dataType, target.dataType
            )
        )
    }


def invalid_field_names(df: DataFrame, schema: StructType) -> Column:
    """Return an array column naming the fields with unparseable strings, in schema order."""
    conditions = _invalid_field_conditions(df, schema).items()
    names = [
        when(F.expr(is_invalid), name).otherwise("") for name, is_invalid in conditions
    ]
    # Nulls with `array_compact` would also work, but that disables whole-stage codegen.
    return array_remove(array(lit(""), *names), "")


def convert_fields(
    df: DataFrame, schema: StructType, strict: bool = False, screened: bool = False
) -> DataFrame:
    """Apply the types and descriptions in `schema`, leaving undeclared columns unchanged.

    Unparseable strings become null at any depth. With `strict`, invalid strings fail the job.
    Set `screened` if invalid rows have already been removed, to skip revalidating their format.
    """
    if strict and _invalid_field_conditions(df, schema):
        invalid = invalid_field_names(df, schema)
        record = to_json(struct_of(df.columns))
        message = format_string(
            "Cannot convert %s in %s", array_join(invalid, ", "), record
        )
        df = require(df, size(invalid) == 0, message)
    updates = {}
    for source, target in _declared_columns(df, schema):
        name = quoted(source.name)
        expr = _conversion_sql(
            name, source.dataType, target.dataType, screened or strict
        )
        if expr != name or source.metadata != target.metadata:
            updates[source.name] = F.expr(expr).alias(
                source.name, metadata=target.metadata
            )
    return df.withColumns(updates)


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Validate and cast `df` to `schema`, placing the declared columns first and in order.

    A missing column raises immediately. An invalid value or a null required field fails the job.
    """
    if missing := [name for name in schema.names if name not in df.columns]:
        raise ValueError(f"The rows lack the declared fields {missing}")
    converted = convert_fields(df, schema, strict=True)
    for field in schema:
        if not field.nullable:
            message = lit(f"The required field {field.name} is null")
            converted = require(converted, isnotnull(field.name), message)
    return select_columns(converted, [*schema.names, *df.columns])


def cast_float_fields(
    df: DataFrame, schema: StructType, strict: bool = False
) -> DataFrame:
    """Cast only the top-level fields that `schema` declares as floating point."""
    float_fields = [
        field for field in schema if isinstance(field.dataType, (DoubleType, FloatType))
    ]
    return convert_fields(df, StructType(float_fields), strict)


def format_datetime_fields(
    df: DataFrame, schema: StructType | None = None
) -> DataFrame:
    """Format top-level timestamp fields as strings with microsecond precision.

    Field types come from `schema`, which defaults to `df.schema`.
    """
    return df.withColumns(
        {
            field.name: format_timestamp_micros(field.name)
            for field in (df.schema if schema is None else schema)
            if isinstance(field.dataType, (TimestampNTZType, TimestampType))
        }
    )
