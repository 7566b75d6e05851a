"""Schema of the nested warehouse table: one row per order, with an array of enriched items.

Dashboards depend on the field names, types and order, so the misspellings
(`customer_addres`, `product_manufacture`) and the floating-point `orderkey` must be preserved.
"""

from collections.abc import Iterable

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

ITEMS = "items"
ITEM_POSITION = "item_position"


def _field(
    name: str, data_type: DataType, description: str, required: bool = False
) -> StructField:
    return StructField(name, data_type, not required, {"comment": description})


ORDER_FIELDS = StructType(
    [
        _field("orderkey", DoubleType(), "Order number", required=True),
        _field(
            "orderstatus", StringType(), "O open, P partly shipped, F fully shipped"
        ),
        _field("totalprice", DoubleType(), "Total stated on the order"),
        _field("orderdate", DateType(), "Day the order was placed"),
        _field("orderpriority", StringType(), "Urgency code"),
        _field("shippriority", LongType(), "Shipping priority"),
        _field("customer_name", StringType(), "Name of the customer"),
        _field("customer_addres", StringType(), "Address of the customer"),
        _field("mktsegment", StringType(), "Market segment of the customer"),
        _field("customer_nation", StringType(), "Nation of the customer"),
        _field("customer_region", StringType(), "Region of the customer"),
    ]
)

ITEM_FIELDS = StructType(
    [
        _field("linenumber", LongType(), "Line number within the order"),
        _field("quantity", DoubleType(), "Units ordered"),
        _field(
            "extendedprice",
            DoubleType(),
            "Price of the whole quantity, before discount",
        ),
        _field("discount", DoubleType(), "Discount, as a fraction"),
        _field("tax", DoubleType(), "Tax, as a fraction"),
        _field(
            "returnflag", StringType(), "R returned, A accepted, N not yet received"
        ),
        _field("linestatus", StringType(), "O open, F shipped"),
        _field("shipdate", DateType(), "Day the item was shipped"),
        _field("commitdate", DateType(), "Day the item was promised to arrive"),
        _field("receiptdate", DateType(), "Day the item arrived"),
        _field(
            "delay", LongType(), "Promised day minus day of arrival; negative is late"
        ),
        _field("shipinstruct", StringType(), "Delivery instruction"),
        _field("shipmode", StringType(), "Means of transport"),
        _field("product_name", StringType(), "Name of the product"),
        _field("product_manufacture", StringType(), "Maker of the product"),
        _field("product_brand", StringType(), "Brand of the product"),
        _field("product_type", StringType(), "Type of the product"),
        _field("product_size", LongType(), "Size of the product"),
        _field("product_container", StringType(), "Packaging of the product"),
        _field("retailprice", DoubleType(), "List price per unit"),
        _field("supplier_name", StringType(), "Name of the supplier"),
        _field("supplier_address", StringType(), "Address of the supplier"),
        _field("supplier_nation", StringType(), "Nation of the supplier"),
        _field("supplier_region", StringType(), "Region of the supplier"),
        _field("availqty", DoubleType(), "The supplier's stock of the product"),
        _field("supplycost", DoubleType(), "The supplier's cost per unit"),
    ]
)


def subset_schema(schema: StructType, names: Iterable[str]) -> StructType:
    """Return a schema with only the fields in `names`, preserving their order in `schema`."""
    selected_names = set(names)
    return StructType([field for field in schema if field.name in selected_names])


def nested_schema(order_fields: StructType, item_fields: StructType) -> StructType:
    array_field = _field(
        ITEMS, ArrayType(item_fields), "Items of the order; empty if it has none"
    )
    return StructType([*order_fields, array_field])


NESTED_ORDER = nested_schema(ORDER_FIELDS, ITEM_FIELDS)
