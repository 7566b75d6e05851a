"""Load the nested table from already typed sources with standard TPC-H column names.

These sources have no offers, addresses or delivery dates, so the table uses a subset of the declared
schema. As in the source database, every table except the items must have unique keys.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from orderloom.operators.conform import convert_fields
from orderloom.operators.nesting import nest_owned
from orderloom.operators.rows import select_columns, union_all
from orderloom.runtime.scratch import materialize
from orderloom.schemas.warehouse import (
    ITEM_FIELDS,
    ITEMS,
    ORDER_FIELDS,
    subset_schema,
    nested_schema,
)
from orderloom.sinks.quarantine import (
    REASON,
    as_json,
    to_quarantine_rows,
    replace_with_quarantine,
)
from orderloom.sinks.table import Table

TYPED_TABLES = (
    "region",
    "nation",
    "customer",
    "supplier",
    "part",
    "orders",
    "lineitem",
)

# Output names for columns that need more than their table prefix stripped.
_COLUMN_RENAMES = {
    "r_name": "region_name",
    "n_name": "nation_name",
    "c_name": "customer_name",
    "s_name": "supplier_name",
    "p_name": "product_name",
    "p_brand": "product_brand",
    "p_type": "product_type",
    "p_size": "product_size",
}
_USED_COLUMNS = {*ORDER_FIELDS.names, *ITEM_FIELDS.names, *_COLUMN_RENAMES.values()}


def load_typed_orders(tables: Mapping[str, DataFrame], location: str) -> Table:
    """Create or replace the nested table, quarantining customers and suppliers with unknown nations."""
    nested, rejects = build_typed_orders(tables)
    item_fields = subset_schema(
        ITEM_FIELDS, nested.schema[ITEMS].dataType.elementType.names
    )
    schema = nested_schema(subset_schema(ORDER_FIELDS, nested.columns), item_fields)
    table = Table(nested.sparkSession, location, schema)
    replace_with_quarantine(table, lambda: nested, rejects)
    return table


def build_typed_orders(tables: Mapping[str, DataFrame]) -> tuple[DataFrame, DataFrame]:
    """Return the nested orders and the rejected customers and suppliers."""
    regions, nations, products, orders, items = (
        _select_output_columns(tables[name])
        for name in ("region", "nation", "part", "orders", "lineitem")
    )
    nations = materialize(_join_dimension(nations, regions, "regionkey"), "geography")
    customers, rejected_customers = _join_geography(
        "customer", tables["customer"], "c_nationkey", nations
    )
    suppliers, rejected_suppliers = _join_geography(
        "supplier", tables["supplier"], "s_nationkey", nations
    )

    items = _join_dimension(
        _join_dimension(items, suppliers, "suppkey"), products, "partkey"
    )
    item_fields = subset_schema(ITEM_FIELDS, items.columns)
    items = convert_fields(
        select_columns(items, ["orderkey", *item_fields.names]), item_fields
    )
    nested = nest_owned(
        _join_dimension(orders, customers, "custkey"), items, "orderkey", ITEMS
    )
    return nested, union_all([rejected_customers, rejected_suppliers])


def _join_dimension(df: DataFrame, dimension: DataFrame, key: str) -> DataFrame:
    return df.join(dimension, key, "left").drop(key)


def _select_output_columns(df: DataFrame) -> DataFrame:
    """Select the keys and the columns the target table needs, aliased to their output names."""
    output_names = {
        column: _COLUMN_RENAMES.get(column, column.partition("_")[2])
        for column in df.columns
    }
    return df.selectExpr(
        *[
            f"{old} AS {new}"
            for old, new in output_names.items()
            if new in _USED_COLUMNS or new.endswith("key")
        ]
    )


def _join_geography(
    table_name: str, df: DataFrame, nation_key: str, nations: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return customers or suppliers enriched with geography, and the rejects with an unknown nation."""
    geography = nations.withColumnsRenamed(
        {"nation_name": f"{table_name}_nation", "region_name": f"{table_name}_region"}
    )
    enriched = _select_output_columns(df).join(geography, "nationkey").drop("nationkey")
    unmatched = df.join(nations, col(nation_key) == col("nationkey"), "left_anti")
    rejects = unmatched.withColumn(REASON, lit("unknown_nation"))
    return enriched, to_quarantine_rows(rejects, table_name, as_json(df.columns))
