"""Export a DataFrame to a plain folder of files that any tool can read by path."""

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame

from orderloom.runtime import files

_PART_FILE_PATTERN = re.compile(r"export-\d{5,}\.\w+")


def export_files(
    df: DataFrame,
    folder: str,
    file_format: str,
    options: Mapping[str, str] | None = None,
) -> None:
    """Write `df` as numbered files (`export-00000.<format>`, ...), replacing the previous export.

    All files are staged before they overwrite the previous export, and any leftover export files
    are replaced with zero-row files. Unlike Spark's overwrite mode, a failure during staging leaves
    the previous export intact, and passing the wrong `folder` never deletes unrelated files.
    """
    spark = df.sparkSession
    extension = f".{file_format}"
    existing_names = set(
        filter(_PART_FILE_PATTERN.fullmatch, files.list_names(spark, folder))
    )
    if not all(name.endswith(extension) for name in existing_names):
        raise ValueError(
            f"{folder} holds an export in another format than {file_format}"
        )

    def write_part_files(output_df: DataFrame, path: str) -> list[str]:
        output_df.write.options(**(options or {})).save(path, file_format)
        return [
            f"{path}/{name}"
            for name in files.list_names(spark, path)
            if name.startswith("part-")
        ]

    with files.passing_folder(spark, folder) as staging_dir:
        staged_paths = write_part_files(df, f"{staging_dir}/rows")
        staged_by_name = {
            f"export-{index:05d}{extension}": path
            for index, path in enumerate(staged_paths)
        }
        if stale_names := existing_names - set(staged_by_name):
            (empty_file,) = write_part_files(df.limit(0), f"{staging_dir}/none")
            for name in stale_names:
                files.copy_and_overwrite(spark, empty_file, f"{folder}/{name}")
        for name, path in staged_by_name.items():
            files.move_and_overwrite(spark, path, f"{folder}/{name}")
