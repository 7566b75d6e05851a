import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from orderloom.cli import main
from orderloom.sinks import views
from orderloom.sinks.keyed_table import KeyedTable
from orderloom.sinks.table import Table
from orderloom.sinks.text import export_json_lines
from tests.comparing import rows_of


@pytest.fixture
def rows(spark):
    return lambda *pairs: spark.createDataFrame(list(pairs), "part long, name string")


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path), partition_by="part")


def test_failed_write_leaves_table_unchanged(table, rows):
    table.replace(rows((1, "old")))
    with pytest.raises(PySparkException, match="boom"):
        table.replace(
            rows((2, "x")).selectExpr("part", "string(raise_error('boom')) AS name")
        )
    assert rows_of(table.read()) == [(1, "old")]


def test_replace_overwrites_all_partitions_with_snapshot_isolation(table, rows):
    table.replace(rows((1, "old"), (2, "old")))
    snapshot_df = table.read()
    old_folders = table.folders()
    table.replace(rows((2, "new"), (None, "new")))
    assert rows_of(table.read()) == [(2, "new"), (None, "new")]
    assert rows_of(snapshot_df) == [(1, "old"), (2, "old")]
    assert table.obsolete_folders() == [str(Path(old_folders[0]).parent)]


def test_replace_partitions_overwrites_or_clears_only_target_partitions(
    spark, table, rows
):
    table.replace(rows((1, "old"), (2, "old"), (3, "old"), (None, "old")), {"first": 1})
    table.replace_partitions(
        rows((1, "new")).selectExpr("*", "7 AS more"), [1, 2], {"second": 2}
    )

    expected = [(1, "new", 7), (3, "old", None), (None, "old", None)]
    assert rows_of(table.read()) == expected
    assert (
        rows_of(spark.sql(f"SELECT * FROM {views.table_as_relation(table)}"))
        == expected
    )
    assert table.notes() == {"first": 1, "second": 2}
    assert [Path(file).parent.name for file in table.read([3, 9]).inputFiles()] == [
        "part=3"
    ]


def test_rejects_rows_outside_target_partitions(table, rows):
    with pytest.raises(ValueError, match="part=2"):
        table.replace_partitions(rows((1, "a"), (2, "b")), [1])


def test_rejects_commit_based_on_stale_version(table, rows):
    table.replace(rows((1, "first")))
    table.replace(rows((1, "second")))
    with pytest.raises(FileExistsError):
        table.replace_partitions(rows((1, "stale")), [1], based_on=1)
    assert rows_of(table.read()) == [(1, "second")]


def test_version_starts_at_zero_and_increments_per_commit(spark, table, rows):
    with pytest.raises(FileNotFoundError):
        table.read()
    staged_empty = table.stage(rows())
    for version in range(10):
        assert table.version() == version
        table.publish(staged_empty)
    for empty_df in (
        table.read(),
        spark.sql(f"SELECT * FROM {views.table_as_relation(table)}"),
    ):
        assert empty_df.columns == ["part", "name"] and empty_df.count() == 0


def test_merge_compacts_small_layers_without_rewriting_large_layer(
    spark, tmp_path, rows
):
    table = KeyedTable(
        spark, str(tmp_path), rows().schema, lambda df: df.distinct(), fan_in=3
    )
    assert table.current().count() == 0
    table.merge(
        spark.range(20_000).selectExpr("id AS part", "md5(string(id)) AS name"),
        {"a": 1},
    )
    (large_layer,) = table.folders()

    for layer_count, name in zip([2, 3, 2], "bcb"):
        table.merge(rows((-1, name), (-1, name)), {name: 2})
        assert len(table.folders()) == layer_count and large_layer in table.folders()
    assert rows_of(table.current().filter("part < 0")) == [(-1, "b"), (-1, "c")]

    table.compact()
    assert len(table.folders()) == 1 and table.read().count() == 20_002
    assert table.notes() == {"a": 1, "b": 2, "c": 2}


def test_json_lines_export_replaces_previous_export(spark, tmp_path, rows):
    def read_records():
        lines = spark.read.option("recursiveFileLookup", "true").text(str(tmp_path))
        return [json.loads(line) for (line,) in rows_of(lines)]

    export_json_lines(
        rows(*[(n, "earlier") for n in range(9)]).repartition(5), str(tmp_path)
    )
    export_json_lines(rows((1, "é\n"), (None, "")).repartition(2), str(tmp_path))
    assert read_records() == [{"part": 1, "name": "é\n"}, {"part": None, "name": ""}]

    with pytest.raises(PySparkException, match="boom"):
        export_json_lines(
            rows((2, "x")).selectExpr("string(raise_error('boom'))"), str(tmp_path)
        )
    assert len(read_records()) == 2

    (tmp_path / "notes.json").write_text('"not ours"')
    export_json_lines(rows(), str(tmp_path))
    assert read_records() == ["not ours"]


def test_parquet_export_folder_is_readable_by_external_tools(tmp_path, table, rows):
    command = ["export", "--input", table.location, "--output", f"{tmp_path}/plain"]
    for data in ([(part, "old") for part in range(9)], [(1, "new")]):
        table.replace(rows(*data))
        assert main([*command, "--format", "parquet"]) == 0
    assert pq.read_table(tmp_path / "plain").to_pylist() == [{"part": 1, "name": "new"}]
    with pytest.raises(ValueError, match="another format"):
        main(command)


def test_registered_name_tracks_commits_until_reassigned(spark, tmp_path, table, rows):
    table.replace(rows((1, "first")))
    table.register("followed")
    Table(spark, table.location, partition_by="part").replace_partitions(
        rows((2, "second")), [2]
    )
    assert rows_of(spark.table("followed")) == [(1, "first"), (2, "second")]

    other_table = Table(spark, str(tmp_path / "other"))
    other_table.replace(rows((9, "other")))
    other_table.register("followed")
    table.replace(rows((3, "third")))
    assert rows_of(spark.table("followed")) == [(9, "other")]
