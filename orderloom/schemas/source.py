"""Schemas and foreign keys for the eight source tables, plus schemas for the other inputs."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql.types import (
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from orderloom.functions.forms import DATE, INT, NUMBER, TextFormat


@dataclass(frozen=True, eq=False)
class SourceTable:
    """A source table definition. Fields in its file map to `columns` by position.

    `key` is the primary key, which the load assumes is unique. `last_loaded` is the last column the
    load reads, and `forms` maps the loaded numeric and date columns to their text formats.
    """

    name: str
    columns: tuple[str, ...]
    key: tuple[str, ...]
    last_loaded: str
    forms: Mapping[str, TextFormat] = field(default_factory=dict)

    @property
    def file_name(self) -> str:
        return f"{self.name}.csv"

    @property
    def loaded_columns(self) -> tuple[str, ...]:
        return self.columns[: self.columns.index(self.last_loaded) + 1]

    @property
    def schema(self) -> StructType:
        """The schema in a database or columnar file: long keys, raw strings for other columns."""
        return StructType(
            [
                StructField(name, LongType() if name.endswith("key") else StringType())
                for name in self.columns
            ]
        )


# File names, column names and column order must match the export, including its misspellings.
REGION = SourceTable(
    "dss_region",
    ("r_regionkey", "r_name", "r_comment"),
    key=("r_regionkey",),
    last_loaded="r_name",
)
NATION = SourceTable(
    "dss_nation",
    ("nationkey", "nation_name", "regionkey", "n_comment"),
    key=("nationkey",),
    last_loaded="regionkey",
)
CUSTOMER = SourceTable(
    "dss_customer",
    (
        "custkey",
        "customer_name",
        "customer_addres",
        "nationkey",
        "phone",
        "acctbal",
        "mktsegment",
        "comment",
    ),
    key=("custkey",),
    last_loaded="mktsegment",
)
SUPPLIER = SourceTable(
    "dss_supplier",
    (
        "suppkey",
        "supplier_name",
        "supplier_address",
        "nationkey",
        "phone",
        "acctbal",
        "s_comment",
    ),
    key=("suppkey",),
    last_loaded="nationkey",
)
PRODUCT = SourceTable(
    "dss_part",
    (
        "partkey",
        "product_name",
        "product_manufacture",
        "product_brand",
        "product_type",
        "product_size",
        "product_container",
        "retailprice",
        "product_comment",
    ),
    key=("partkey",),
    last_loaded="retailprice",
    forms={"product_size": INT, "retailprice": NUMBER},
)
OFFER = SourceTable(
    "dss_partsupp",
    ("partkey", "suppkey", "availqty", "supplycost", "ps_comment"),
    key=("partkey", "suppkey"),
    last_loaded="supplycost",
    forms={"availqty": NUMBER, "supplycost": NUMBER},
)
ORDER = SourceTable(
    "dss_order",
    (
        "orderkey",
        "custkey",
        "orderstatus",
        "totalprice",
        "orderdate",
        "orderpriority",
        "clerk",
        "shippriority",
        "comment",
    ),
    key=("orderkey",),
    last_loaded="shippriority",
    forms={"totalprice": NUMBER, "orderdate": DATE, "shippriority": INT},
)
ITEM = SourceTable(
    "dss_lineitem",
    (
        "orderkey",
        "partkey",
        "suppkey",
        "l_linenumber",
        "l_quantity",
        "l_extendedprice",
        "l_discount",
        "l_tax",
        "l_returnflag",
        "l_linestatus",
        "l_shipdate",
        "l_commitdate",
        "l_receiptdate",
        "l_shipinstruct",
        "l_shipmode",
        "l_comment",
    ),
    key=("orderkey", "l_linenumber"),
    last_loaded="l_shipmode",
    forms={
        "l_linenumber": INT,
        "l_quantity": NUMBER,
        "l_extendedprice": NUMBER,
        "l_discount": NUMBER,
        "l_tax": NUMBER,
        "l_shipdate": DATE,
        "l_commitdate": DATE,
        "l_receiptdate": DATE,
    },
)

SOURCE_TABLES = (REGION, NATION, CUSTOMER, SUPPLIER, PRODUCT, OFFER, ORDER, ITEM)


@dataclass(frozen=True)
class ForeignKey:
    """A foreign key: `columns` in `child` reference the primary key of `parent`."""

    child: SourceTable
    columns: tuple[str, ...]
    parent: SourceTable


FOREIGN_KEYS = (
    ForeignKey(NATION, ("regionkey",), REGION),
    ForeignKey(CUSTOMER, ("nationkey",), NATION),
    ForeignKey(SUPPLIER, ("nationkey",), NATION),
    ForeignKey(ORDER, ("custkey",), CUSTOMER),
    ForeignKey(OFFER, ("partkey",), PRODUCT),
    ForeignKey(OFFER, ("suppkey",), SUPPLIER),
    ForeignKey(ITEM, ("orderkey",), ORDER),
    ForeignKey(ITEM, ("partkey",), PRODUCT),
    ForeignKey(ITEM, ("suppkey",), SUPPLIER),
    ForeignKey(ITEM, ("partkey", "suppkey"), OFFER),
)

# Raw export lines stored as a table. Line 1 of each shard is its header.
EXPORT_LINE = (
    StructType()
    .add("file_name", StringType())
    .add("shard", LongType())
    .add("line_no", LongType())
    .add("line", StringType())
)

# One saved version of an order in the operational database.
ORDER_VERSION = (
    StructType()
    .add("change_id", LongType())
    .add("po", LongType())
    .add("customer_id", LongType())
    .add("status", StringType())
    .add("total", DecimalType(14, 2))
    .add("discount_percent", DecimalType(5, 2))
    .add("discount_value", DecimalType(14, 2))
    .add("created_date", TimestampNTZType())
    .add("modification_date", TimestampNTZType())
    .add("due_date", TimestampNTZType())
    .add("arrived_at", TimestampNTZType())
)

# An annotator's sentiment label for the buyer's comment on an order.
COMMENT_LABEL = StructType().add("orderkey", LongType()).add("sentiment", StringType())
