"""Metadata and small-file operations on any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Suffix for temporary files that are still being written.
TEMP_FILE_MARKER = ".draft~"


def _resolve(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    fs, path = _resolve(spark, location)
    return fs.exists(path)


def is_folder(spark: SparkSession, location: str) -> bool:
    fs, path = _resolve(spark, location)
    return fs.isDirectory(path)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified URI of a location, valid from any working directory."""
    fs, path = _resolve(spark, location)
    return fs.makeQualified(path).toString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's direct children, or [] if it does not exist."""
    fs, path = _resolve(spark, folder)
    if not fs.exists(path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(path))


def read_text(spark: SparkSession, location: str) -> str:
    fs, path = _resolve(spark, location)
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text_file_atomically(spark: SparkSession, location: str, text: str) -> None:
    """Create a small text file atomically. Raise `FileExistsError` if it already exists."""
    fs, path = _resolve(spark, location)
    temp_path = path.suffix(f".{uuid.uuid4().hex}{TEMP_FILE_MARKER}")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(path) or not fs.rename(temp_path, path):
        fs.delete(temp_path, False)
        raise FileExistsError(location)


def move_and_overwrite(spark: SparkSession, source: str, target: str) -> None:
    """Atomically rename the file `source` to `target`, overwriting any existing file."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    source, target = (
        hadoop.Path(qualify_path(spark, location)) for location in (source, target)
    )
    options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = hadoop.Options.Rename.OVERWRITE
    context = hadoop.FileContext.getFileContext(
        target.toUri(), spark._jsc.hadoopConfiguration()
    )
    context.rename(source, target, options)


def copy_and_overwrite(spark: SparkSession, source: str, target: str) -> None:
    """Copy the small file `source` to `target`, overwriting any existing file."""
    copy = spark._jvm.org.apache.hadoop.fs.FileUtil.copy
    copy_args = *_resolve(spark, source), *_resolve(spark, target)
    copy(*copy_args, False, True, spark._jsc.hadoopConfiguration())


def get_size_bytes(spark: SparkSession, location: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    fs, path = _resolve(spark, location)
    return fs.getContentSummary(path).getLength()


def make_session_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a uniquely named folder under `parent` that is deleted when the application exits."""
    folder = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
    fs, path = _resolve(spark, folder)
    fs.mkdirs(path)
    fs.deleteOnExit(path)
    return folder


@contextmanager
def passing_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a unique temporary folder under `parent` and delete it when the context exits."""
    folder = f"{parent.rstrip('/')}/_{uuid.uuid4().hex}"
    fs, path = _resolve(spark, folder)
    fs.mkdirs(path)
    try:
        yield folder
    finally:
        fs.delete(path, True)
