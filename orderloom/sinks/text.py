"""JSON Lines exports for systems that can't read columnar formats."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from orderloom.operators.conform import conform_to_schema
from orderloom.sinks.plain_files import export_files

# Spark's default formats would truncate timestamps to milliseconds.
_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "compression": "none",
    "mode": "FAILFAST",
}


def export_json_lines(
    df: DataFrame, folder: str, schema: StructType | None = None
) -> None:
    """Write `df` as uncompressed UTF-8 JSON Lines files, replacing the previous export.

    Null fields are written explicitly and arrays stay nested.
    """
    export_files(
        df if schema is None else conform_to_schema(df, schema),
        folder,
        "json",
        _JSON_OPTIONS,
    )


def read_json_lines(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read a JSON Lines export with the given schema. A malformed record fails the job."""
    return spark.read.schema(schema).options(**_JSON_OPTIONS).json(folder)
