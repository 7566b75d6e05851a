"""Shared helpers for reports on the nested table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import inline

from orderloom.operators.nesting import project_array_fields
from orderloom.schemas.warehouse import ITEMS

REVENUE = "extendedprice * (1 - discount)"


def explode_items(
    nested: DataFrame, order_fields: Sequence[str], item_fields: Sequence[str]
) -> DataFrame:
    """Return one row per item. Unlike a plain `explode`, this reads only the requested fields."""
    return nested.select(
        *order_fields, inline(project_array_fields(ITEMS, *item_fields))
    )
