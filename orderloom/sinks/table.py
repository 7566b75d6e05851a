"""Versioned tables with atomic commits.

Spark's overwrite mode deletes the old files before it writes the new ones, so a failed job loses
the data. Here each write goes to a new folder, and a small commit file then lists the folders that
make up the table:

    <location>/data/table_write=<id>/[<partition column>=<value>/]part-...
    <location>/commits/00000007.json
    <location>/names/<name of a catalog view that is refreshed on every commit>

Files are never deleted, so concurrent readers are safe; `obsolete_folders` lists unreferenced
folders for a retention policy to clean up. Only one job should write to a table at a time.
"""

import json
import threading
import uuid
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field, replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType, IntegralType, StructType

from orderloom.operators.conform import conform_to_schema
from orderloom.operators.rows import select_columns
from orderloom.runtime import files
from orderloom.sinks import views

WRITE_ID_COLUMN = "table_write"
_UNPARTITIONED = ""
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Writing up to this many small files per task is cheaper than shuffling to consolidate them.
_FILES_PER_TASK = 4


@dataclass(frozen=True)
class Snapshot:
    """A table's state: `writes` maps partitions to write folders and `notes` holds job metadata."""

    schema: StructType
    partition_by: str | None
    writes: Mapping[str, str]
    notes: Mapping[str, Any] = field(default_factory=dict)
    version: int = 0
    file_format: str = "parquet"

    def partition_name(self, value: Any) -> str:
        return f"{self.partition_by}={_NULL_PARTITION if value is None else value}"

    def partitions_of(self, write_dir: str) -> list[str | None]:
        """Return the partition values, as strings, that this snapshot reads from `write_dir`."""
        values = [
            name.partition("=")[2]
            for name, folder in self.writes.items()
            if folder == write_dir
        ]
        return [None if value == _NULL_PARTITION else value for value in values]


class Table:
    """A versioned table stored at `location`. Reading requires no other configuration.

    Writes are conformed to `schema` if one is declared, and partitioned by the date or integer
    column `partition_by` if it is set. `file_format` and `options` are passed to Spark's writer.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType | None = None,
        partition_by: str | None = None,
        file_format: str = "parquet",
        options: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.location = location.rstrip("/")
        self.schema = schema
        self.partition_by = partition_by
        self.file_format = file_format
        self.options = dict(options or {})
        self._committing = threading.Lock()

    def version(self) -> int:
        """Return the latest committed version, or 0 if the table doesn't exist yet."""
        # Versions are contiguous, so a streaming job's long commit history can be binary searched.
        low, high = 0, 1
        while files.exists(self.spark, self._commit_file(high)):
            low, high = high, high * 2
        while high - low > 1:
            mid = (low + high) // 2
            if files.exists(self.spark, self._commit_file(mid)):
                low = mid
            else:
                high = mid
        return low

    def snapshot(self, version: int | None = None) -> Snapshot | None:
        """Return the snapshot at `version` (latest by default), or None before the first commit."""
        version = self.version() if version is None else version
        if not version:
            return None
        commit = json.loads(files.read_text(self.spark, self._commit_file(version)))
        return Snapshot(**{**commit, "schema": StructType.fromJson(commit["schema"])})

    def notes(self) -> Mapping[str, Any]:
        """Return the job metadata stored in the latest commit, such as processing progress."""
        snapshot = self.snapshot()
        return snapshot.notes if snapshot else {}

    def read(
        self, partitions: Iterable[Any] | None = None, version: int | None = None
    ) -> DataFrame:
        """Read one version of the table with snapshot isolation, optionally only `partitions`.

        Before the first commit, return an empty DataFrame if a schema is declared, and otherwise
        raise `FileNotFoundError`.
        """
        return self.rows_of(self._published(version), partitions)

    def rows_of(
        self, snapshot: Snapshot, partitions: Iterable[Any] | None = None
    ) -> DataFrame:
        """Read the rows of a committed or staged snapshot."""
        folders = self._folders(snapshot, partitions)
        if not folders:
            return self.spark.createDataFrame([], snapshot.schema).limit(0)
        reader = self.spark.read.format(snapshot.file_format).schema(snapshot.schema)
        df = reader.options(basePath=f"{self.location}/data").load(folders)
        return select_columns(df, snapshot.schema.names)

    def folders(self) -> list[str]:
        """List the data folders of the current snapshot, for readers outside Spark."""
        return self._folders(self._published())

    def obsolete_folders(self) -> list[str]:
        """List folders the current commit doesn't reference: replaced, failed or running writes."""
        referenced = set(self._published().writes.values())
        data_dir = f"{self.location}/data"
        return [
            f"{data_dir}/{name}"
            for name in files.list_names(self.spark, data_dir)
            if name not in referenced
        ]

    def register(self, name: str) -> str:
        """Register a catalog view that tracks the latest commit; return its quoted identifier."""
        if name not in self._names():
            files.create_text_file_atomically(
                self.spark, f"{self.location}/names/{name}", ""
            )
        views.publish_table_view(name, self)
        return views.quote_table_identifier(name)

    def stage(self, rows: DataFrame, cluster: bool = True) -> Snapshot:
        """Write rows to a new folder that is not visible to readers until it is committed.

        `cluster` rebalances by the partition column first, to avoid writing one file per task per
        partition. Adaptive query execution splits partitions that are too large for one task.
        """
        schema = rows.schema
        if self.schema is not None:
            rows = conform_to_schema(rows, self.schema)
            schema = StructType([*self.schema, *rows.schema[len(self.schema) :]])
        partition_col = self.partition_by
        if partition_col and not isinstance(
            schema[partition_col].dataType, (DateType, IntegralType)
        ):
            raise ValueError(
                f"The partition column {partition_col} must be a date or an integer"
            )
        if partition_col and cluster:
            rows = rows.hint("rebalance", partition_col)

        write_dir = f"{WRITE_ID_COLUMN}=w{uuid.uuid4().hex}"
        folder = f"{self.location}/data/{write_dir}"
        rows.write.options(**self.options).save(
            folder, self.file_format, partitionBy=partition_col
        )
        partitions = [_UNPARTITIONED]
        if partition_col:
            names = files.list_names(self.spark, folder)
            partitions = [
                name for name in names if name.startswith(f"{partition_col}=")
            ]
        writes = dict.fromkeys(partitions, write_dir)
        return Snapshot(schema, partition_col, writes, file_format=self.file_format)

    def publish(self, staged: Snapshot, notes: Mapping[str, Any] | None = None) -> None:
        """Commit a staged snapshot, replacing the entire table."""
        self._commit(replace(staged, notes=notes or {}, version=self.version() + 1))

    def replace(self, rows: DataFrame, notes: Mapping[str, Any] | None = None) -> None:
        """Create or fully overwrite the table."""
        self.publish(self.stage(rows), notes)

    def replace_partitions(
        self,
        rows: DataFrame,
        partitions: Iterable[Any],
        notes: Mapping[str, Any] | None = None,
        based_on: int | None = None,
        cluster: bool = True,
    ) -> None:
        """Overwrite only `partitions` with `rows` and merge in `notes`, in a single commit.

        Threads may replace different partitions concurrently. If the rows were derived from version
        `based_on` and a newer version exists, the commit fails to prevent a lost update.
        """
        partitions = list(partitions)
        staged = self.stage(rows, cluster and len(partitions) > _FILES_PER_TASK)
        target_partitions = {staged.partition_name(value) for value in partitions}
        if unexpected_partitions := sorted(set(staged.writes) - target_partitions):
            raise ValueError(
                f"The rows reach outside the partitions to replace: {unexpected_partitions}"
            )
        with self._committing:
            base = self.snapshot(based_on) or replace(staged, writes={})
            if base.partition_by != staged.partition_by:
                raise ValueError(
                    f"{self.location} is not partitioned by {staged.partition_by}"
                )
            if base.file_format != staged.file_format:
                raise ValueError(
                    f"{self.location} is not stored as {staged.file_format}"
                )
            retained_writes = {
                name: folder
                for name, folder in base.writes.items()
                if name not in target_partitions
            }
            new_fields = [f for f in staged.schema if f.name not in base.schema.names]
            self._commit(
                Snapshot(
                    StructType([*base.schema, *new_fields]),
                    staged.partition_by,
                    {**retained_writes, **staged.writes},
                    {**base.notes, **(notes or {})},
                    base.version + 1,
                    base.file_format,
                )
            )

    def _published(self, version: int | None = None) -> Snapshot:
        if snapshot := self.snapshot(version):
            return snapshot
        if self.schema is None:
            raise FileNotFoundError(f"No table has been published at {self.location}")
        return Snapshot(self.schema, self.partition_by, {})

    def _folders(
        self, snapshot: Snapshot, partitions: Iterable[Any] | None = None
    ) -> list[str]:
        names = set(snapshot.writes)
        if partitions is not None:
            if not snapshot.partition_by:
                raise ValueError(f"{self.location} is not partitioned")
            names &= {snapshot.partition_name(value) for value in partitions}
        return [
            f"{self.location}/data/{snapshot.writes[n]}/{n}".rstrip("/")
            for n in sorted(names)
        ]

    def _commit(self, snapshot: Snapshot) -> None:
        commit = {**vars(snapshot), "schema": snapshot.schema.jsonValue()}
        files.create_text_file_atomically(
            self.spark, self._commit_file(snapshot.version), json.dumps(commit)
        )
        for name in self._names():
            if views.is_view_of_table(name, self):
                views.publish_table_view(name, self)

    def _names(self) -> list[str]:
        file_names = files.list_names(self.spark, f"{self.location}/names")
        return [
            name for name in file_names if not name.endswith(files.TEMP_FILE_MARKER)
        ]

    def _commit_file(self, version: int) -> str:
        return f"{self.location}/commits/{version:08d}.json"
