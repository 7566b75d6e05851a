"""Test the JDBC reader against an embedded Derby database in the test JVM."""

import datetime as dt

import pytest

from orderloom.cli import main
from orderloom.schemas.source import SOURCE_TABLES
from orderloom.sinks.table import Table
from orderloom.sources.parquet import read_table
from tests.comparing import rows_of


@pytest.fixture(scope="module")
def url(spark, tmp_path_factory):
    log_path = tmp_path_factory.mktemp("derby") / "derby.log"
    spark._jvm.java.lang.System.setProperty("derby.stream.error.file", str(log_path))
    return "jdbc:derby:memory:orders;create=true"


def test_extract_command_copies_every_row(spark, url, awkward_dir, tmp_path):
    for table in SOURCE_TABLES:
        read_table(spark, awkward_dir, table).write.jdbc(url, table.name)
    assert main(["extract", "--input", url, "--output", str(tmp_path)]) == 0
    for table in SOURCE_TABLES:
        extracted_df, source_df = (
            read_table(spark, str(path), table) for path in (tmp_path, awkward_dir)
        )
        assert rows_of(extracted_df) == rows_of(source_df)
