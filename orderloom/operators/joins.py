"""Enrichment joins that add columns while preserving the row count.

No broadcast hints are used. Spark broadcasts the right side if it is below the session's size
threshold; otherwise it uses a shuffle join and AQE splits the left side's skewed partitions.
"""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, format_string, isnotnull, lit, when

from orderloom.operators.grouping import Key, first_per_key, key_columns, other_columns
from orderloom.operators.rows import select_columns, require


def enrich(
    left: DataFrame,
    right: DataFrame,
    on: Key,
    order_by: Sequence[str] = (),
    keep_key: bool = False,
    found_as: str | None = None,
) -> DataFrame:
    """Left join each `left` row to at most one `right` row.

    `right` is deduplicated with `first_per_key`. Null keys never match. For columns on both sides,
    matched rows take the right value, even if null, and unmatched rows keep the left value. The
    join key is dropped unless `keep_key` is set. `found_as` names an optional match flag column.
    """
    join_keys = key_columns(on)
    renames = {
        name: f"_right_{name}"
        for name in other_columns(left, on)
        if name in right.columns
    }
    deduped_right = first_per_key(right, join_keys, order_by).withColumnsRenamed(
        renames
    )
    joined = left.join(
        deduped_right.selectExpr("*", "true AS _matched"), join_keys, "left"
    )

    is_matched = isnotnull("_matched")
    updates = {
        name: when(is_matched, col(right_name)).otherwise(col(name))
        for name, right_name in renames.items()
    }
    if found_as:
        updates[found_as] = is_matched
    names = [*left.columns, *right.columns, *updates]
    return select_columns(
        joined.withColumns(updates),
        [name for name in names if keep_key or name not in join_keys],
    )


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str,
    output_col: str,
    on_missing: Literal["fail", "null"] = "fail",
    found_as: str | None = None,
) -> DataFrame:
    """Look up key `on` in the two-column `lookup_df` and write its value to `output_col`.

    Duplicate keys resolve to their lowest value. A null or unmatched key fails the job with an
    error naming the key, unless `on_missing` is "null". A key that maps to null counts as a match.
    """
    if on_missing not in ("fail", "null"):
        raise ValueError(f"on_missing must be 'fail' or 'null', not {on_missing!r}")
    if len(lookup_df.columns) != 2:
        raise ValueError(
            f"A lookup has a key and a value column, not {lookup_df.columns}"
        )
    joined = enrich(
        df, lookup_df.toDF(on, "_value"), on, keep_key=True, found_as="_found"
    )
    if on_missing == "fail":
        message = format_string("The lookup has no entry for %s = %s", lit(on), col(on))
        joined = require(joined, col("_found"), message)
    match_flag = {found_as: col("_found")} if found_as else {}
    return joined.withColumns({output_col: col("_value"), **match_flag}).drop(
        "_value", "_found"
    )
