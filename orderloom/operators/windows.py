"""Window functions over groups that are too large for one task."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
)

from orderloom.runtime.scratch import materialize

SLICE = "_slice"


@dataclass(frozen=True)
class SlicedWindow:
    """A window that distributes skewed or global groups across multiple tasks.

    `slice` range-partitions the rows into evenly sized slices in window order. `compute` then runs
    a regular window within each slice and adjusts it with values carried over from other slices.
    `order_by` sorts ascending, nulls first. Tied rows share a slice and their order is undefined.
    """

    partition_by: Sequence[str]
    order_by: Sequence[str]

    def slice(self, df: DataFrame) -> DataFrame:
        """Assign each row a slice ID. The result can be filtered and reused across `compute` calls.

        Range boundaries come from sampling, so the result is materialized: task retries and later
        reads must see the same boundaries.
        """
        partitioned = df.repartitionByRange(*self.partition_by, *self.order_by)
        return materialize(
            partitioned.withColumn(SLICE, spark_partition_id()), "slices"
        )

    def compute(
        self,
        sliced: DataFrame,
        totals: Mapping[str, Column] | None = None,
        previous: Mapping[str, Column] | None = None,
        following: Mapping[str, Column] | None = None,
    ) -> DataFrame:
        """Add columns for inclusive running `totals`, lag (`previous`) and lead (`following`).

        The values to sum must not be null. Lag and lead values are null at group boundaries.
        """
        totals = totals or {}
        previous = previous or {}
        following = following or {}
        df = sliced.withColumns({**totals, **previous, **following})
        carryover = self._carried(df, list(totals), list(previous), list(following))
        join_key = struct(SLICE, *self.partition_by)
        slice_window = Window.partitionBy(SLICE, *self.partition_by).orderBy(
            *self.order_by
        )
        running_window = slice_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )

        result_cols = {}
        for name in totals:
            offset = coalesce(col(f"_carried.{name}"), lit(0))
            result_cols[name] = offset + F.sum(name).over(running_window)
        for shift_fn, names in ((lag, previous), (lead, following)):
            for name in names:
                has_adjacent_row = shift_fn(SLICE).over(slice_window).isNotNull()
                adjacent_value = when(
                    has_adjacent_row, shift_fn(name).over(slice_window)
                )
                result_cols[name] = adjacent_value.otherwise(col(f"_carried.{name}"))

        # At most two rows per slice are broadcast: only its first and last groups can span slices.
        joined = df.join(broadcast(carryover), join_key == col("_place"), "left")
        return joined.withColumns(result_cols).drop("_place", "_carried")

    def _carried(
        self,
        df: DataFrame,
        totals: list[str],
        previous: list[str],
        following: list[str],
    ) -> DataFrame:
        """Compute the values carried into each slice of a group that spans multiple slices."""
        sort_key = struct(*self.order_by)
        slice_aggs = df.groupBy(SLICE, *self.partition_by).agg(
            *[F.sum(name).alias(name) for name in totals],
            *[max_by(name, sort_key).alias(name) for name in previous],
            *[min_by(name, sort_key).alias(name) for name in following],
        )
        group_window = Window.partitionBy(*self.partition_by).orderBy(SLICE)
        preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
        adjacent_slice = coalesce(
            lag(SLICE).over(group_window), lead(SLICE).over(group_window)
        )
        carryover = slice_aggs.select(
            struct(SLICE, *self.partition_by).alias("_place"),
            struct(
                *[F.sum(name).over(preceding_window).alias(name) for name in totals],
                *[lag(name).over(group_window).alias(name) for name in previous],
                *[lead(name).over(group_window).alias(name) for name in following],
            ).alias("_carried"),
            adjacent_slice.isNotNull().alias("_crosses"),
        )
        return carryover.filter("_crosses").drop("_crosses")

    def running_totals(self, df: DataFrame, **totals: Column) -> DataFrame:
        """Slice the rows and add running totals. Summing `F.lit(1)` gives the row number."""
        return self.compute(self.slice(df), totals).drop(SLICE)
