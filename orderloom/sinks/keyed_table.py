"""Keyed tables whose upsert cost scales with the size of the changes rather than of the table."""

import math
from collections import defaultdict
from collections.abc import Callable, Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from orderloom.runtime import files
from orderloom.sinks.table import Table

LAYER = "layer"

# Smaller layers are rounded up to this size when assigning compaction tiers.
_SMALL_LAYER_BYTES = 16 << 10


class KeyedTable(Table):
    """A merge-on-read table that appends each batch of changes as a partition, called a *layer*.

    `combine` reduces rows of `schema` to one per key and must be commutative and associative.
    Compaction is size-tiered: once `fan_in` layers have a similar size, they are merged into one.
    This keeps write amplification logarithmic and the number of layers to read small.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType,
        combine: Callable[[DataFrame], DataFrame],
        fan_in: int = 10,
    ):
        super().__init__(spark, location, schema, partition_by=LAYER)
        self.combine = combine
        self.fan_in = fan_in

    def changes(self) -> DataFrame:
        """Return the rows of all layers, which may contain duplicate keys."""
        return self.read().drop(LAYER)

    def current(self) -> DataFrame:
        """Return the current state, with one row per key."""
        return self.combine(self.changes())

    def merge(
        self, changes_df: DataFrame, notes: Mapping[str, Any] | None = None
    ) -> None:
        """Combine `changes_df` by key, commit it as a layer with `notes`, then compact if needed.

        Only compaction reads existing rows.
        """
        self._add_layer(changes_df, [], self.version(), notes)
        while layers_to_compact := self._crowded_layers():
            self.compact(layers_to_compact)

    def compact(self, layers: list[int] | None = None) -> None:
        """Compact the given layers (all by default) into one without changing the current state."""
        version = self.version()
        layers = list(self._layer_sizes()) if layers is None else layers
        self._add_layer(self.read(layers, version).drop(LAYER), layers, version)

    def _add_layer(
        self,
        df: DataFrame,
        replaced_layers: list[int],
        version: int,
        notes: Mapping | None = None,
    ) -> None:
        layer_df = self.combine(df).withColumn(LAYER, lit(version + 1))
        self.replace_partitions(
            layer_df, [*replaced_layers, version + 1], notes, version, cluster=False
        )

    def _layer_sizes(self) -> dict[int, int]:
        return {
            int(path.rpartition("=")[2]): files.get_size_bytes(self.spark, path)
            for path in self.folders()
        }

    def _crowded_layers(self) -> list[int]:
        tiers = defaultdict(list)
        for layer, size in self._layer_sizes().items():
            tiers[int(math.log(max(size / _SMALL_LAYER_BYTES, 1), self.fan_in))].append(
                layer
            )
        return next(
            (layers for layers in tiers.values() if len(layers) >= self.fan_in), []
        )
