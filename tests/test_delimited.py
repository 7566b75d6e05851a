import gzip
import os

import pytest
from pyspark.sql.functions import spark_partition_id

from orderloom.schemas.source import ORDER, REGION
from orderloom.sources import delimited
from tests.comparing import rows_of
from tests.tiny_export import write_export


def test_skips_only_headers_and_empty_lines(spark, tmp_path):
    (tmp_path / "a").write_text("head\n1\n\n  \nhead\n")
    (tmp_path / "b").write_text("\n2\r\n3")
    (tmp_path / "c").write_text("head only\n")
    (tmp_path / "d").write_text("")
    (tmp_path / "e.gz").write_bytes(gzip.compress("1\né\n".encode()))
    lines_df = delimited.read_lines(spark, str(tmp_path))
    assert sorted(line for (line,) in lines_df.collect()) == [
        "  ",
        "1",
        "2",
        "3",
        "head",
        "é",
    ]


@pytest.mark.parametrize(
    "task_bytes", [300, 10**6], ids=["split files", "packed files"]
)
def test_skips_headers_regardless_of_input_partitioning(
    spark, settings, tmp_path, task_bytes
):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": task_bytes,
            "spark.sql.files.openCostInBytes": 0,
            "spark.sql.execution.arrow.maxRecordsPerBatch": 7,
        }
    )
    for shard in range(20):
        (tmp_path / f"{shard}.csv").write_text(
            "".join(f"line {n}\n" for n in range(70))
        )
    counts_df = delimited.read_lines(spark, str(tmp_path)).groupBy("line").count()
    assert dict(counts_df.collect()) == {f"line {n}": 20 for n in range(1, 70)}


def test_repartitioning_preserves_rows(spark, tmp_path):
    (tmp_path / "a").write_text("head\n" + "same\n" * 40)
    lines_df = delimited.read_lines(spark, str(tmp_path), spread_over=4)
    partition_counts_df = lines_df.groupBy(spark_partition_id(), "line").count()
    assert rows_of(partition_counts_df, "line", "count") == [("same", 10)] * 4


def test_split_fields_treats_quotes_as_literals(spark):
    cases = {
        '1;"A;B";x': ("1", '"A', 'B"', 4),
        "2;;": ("2", "", "", 3),
        "3;short": ("3", "short", None, 2),
    }
    lines_df = spark.createDataFrame([(line,) for line in cases], "line string")
    parsed_df = delimited.split_fields(lines_df, ["a", "b", "c"])
    assert {row[0]: row[1:] for row in parsed_df.collect()} == cases


def test_parses_quoted_fields(spark):
    long_field = 'a"";' * 20_000
    cases = {
        '1;"A;B";x;surplus': ["1", "A;B", "x"],
        '"";;" "': [None, None, " "],
        'a"b;"c""d";\\': ['a"b', 'c"d', "\\"],
        'a""b;""""': ['a""b', '"', None],
        f'"{long_field}"': [long_field.replace('""', '"'), None, None],
        '1;"never closed': None,
        '"closed"early;2': None,
        '1;2;3;"surplus and open': None,
    }
    rows = [(REGION.file_name, line) for line in cases]
    parsed_df = delimited.parse_quoted_field_arrays(
        spark.createDataFrame(rows, "file_name string, line string")
    )
    assert {row.line: row.fields for row in parsed_df.collect()} == cases


def test_locate_files_accepts_directory_or_filename_prefix(spark, tmp_path):
    export_dir = write_export(tmp_path / "export")
    assert delimited.locate_files(spark, export_dir) == delimited.locate_files(
        spark, f"{export_dir}/"
    )
    for name in os.listdir(export_dir):
        if name != ORDER.file_name:
            (tmp_path / f"may_{name}").write_text("")
    with pytest.raises(FileNotFoundError, match=r"lacks \S*may_dss_order.csv$"):
        delimited.locate_files(spark, f"{tmp_path}/may_")
