"""Generate small test tables with a high rate of edge cases.

Keys have low cardinality to produce duplicates, conflicts and orphaned references. Other columns
often hold null, empty, malformed or boundary values. All data is synthetic.
"""

import datetime as dt
import random
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DateType, DoubleType, LongType, StructType

from orderloom.functions.forms import DATE, INT, NUMBER
from orderloom.schemas.source import (
    COMMENT_LABEL,
    EXPORT_LINE,
    ITEM,
    NATION,
    OFFER,
    ORDER,
    ORDER_VERSION,
    REGION,
    SOURCE_TABLES,
    SourceTable,
)
from orderloom.schemas.warehouse import ITEM_FIELDS, NESTED_ORDER, ORDER_FIELDS

# The last two sort in opposite orders by code point and by UTF-16 code unit.
EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    "a",
    "A",
    "a ",
    '"b;c"',
    '"d""e"',
    '"open',
    'f"g',
    "\\",
    "é",
    "～",
    "📦",
]
VALID_VALUES = {
    INT: ["1", "2", "10", "007", "-3", "999999999999", "", None],
    NUMBER: [
        "0",
        "0.05",
        "0.1",
        "1",
        "2.50",
        "9",
        "10",
        "-4.25",
        "-0",
        "9" * 12,
        "",
        None,
    ],
    DATE: [
        '"2023-12-31"',
        '"2024-1-1"',
        '"2024-01-01"',
        '"2024-01-02"',
        '"2024-02-29"',
        '"2024-3-30"',
        '"2024-03-31"',
        '"2024-07-01"',
    ],
}
INVALID_VALUES = {
    INT: ["7.5", " 1", "+1", "1000000000000", "١"],
    NUMBER: ["12,50", "1e3", "NaN", "1.", ".5", "1.234", "1 ", "1d"],
    DATE: [
        None,
        "",
        "2024-01-01",
        '"2023-02-30"',
        '"2024-01"',
        '"2024-01-01 "',
        '"24-1-1"',
    ],
}
CODES = {
    "l_linestatus": ["O", "O", "O", "F", "o", None],
    "l_shipmode": ["AIR", "AIR", "air", "", None],
    "returnflag": ["R", "A", "A", "N", "r", None],
    "customer_region": ["EAST", "EAST", "east", None],
    "supplier_region": ["EAST", "WEST", None],
}
KEY_COUNTS = {
    "regionkey": 4,
    "nationkey": 7,
    "custkey": 12,
    "suppkey": 9,
    "partkey": 12,
    "orderkey": 60,
}
# The last two are equal when cast to double.
EXTREME_KEYS = {-1: -(2**63), 6: 2**63 - 2, 7: 2**63 - 1}
ROW_COUNTS = {REGION: 3, NATION: 6, OFFER: 60, ORDER: 90, ITEM: 260}

# The first falls into a daylight-saving gap in New York, and the second into an overlap.
EDGE_CASE_TIMESTAMPS = [
    dt.datetime(2024, 3, 10, 2, 30, 0, 500000),
    dt.datetime(2024, 11, 3, 1, 30, 0, 1),
    dt.datetime(2024, 6, 30, 23, 59, 59, 999999),
    dt.datetime(2024, 7, 1),
]


def write_edge_case_tables(output_dir: Path, seed: int) -> None:
    rng = random.Random(seed)

    def write_table(
        name: str, schema: StructType | pa.Schema, rows: list[dict]
    ) -> None:
        schema = to_arrow_schema(schema) if isinstance(schema, StructType) else schema
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )

    for table in SOURCE_TABLES:
        write_table(table.name, table.schema, _source_rows(table, rng))
    lines = [line for table in SOURCE_TABLES for line in _export_lines(table, rng)]
    write_table("export_lines", EXPORT_LINE, lines)
    write_table(
        "warehouse_orders", NESTED_ORDER, _with_duplicates(_nested_rows(rng), rng)
    )
    write_table(
        "purchase_orders", ORDER_VERSION, _with_duplicates(_order_versions(rng), rng)
    )
    sentiments = ["negative", "neutral", "positive"]
    labels = [
        {"orderkey": key, "sentiment": rng.choice(sentiments)}
        for key in range(0, 70, 2)
    ]
    write_table("comment_labels", COMMENT_LABEL, labels)
    for name, rows in _typed_tables(rng).items():
        write_table(name, None, rows)


def _with_duplicates(rows: list[dict], rng: random.Random) -> list[dict]:
    all_rows = rows + rng.choices(rows, k=len(rows) // 5)
    rng.shuffle(all_rows)
    return all_rows


def _source_rows(table: SourceTable, rng: random.Random) -> list[dict]:
    def generate_value(name: str):
        if name in KEY_COUNTS:
            is_null = name != table.columns[0] and rng.random() < 0.08
            key = rng.randrange(KEY_COUNTS[name]) - 1
            return None if is_null else EXTREME_KEYS.get(key, key)
        if field_format := table.forms.get(name):
            return rng.choice(
                (INVALID_VALUES if rng.random() < 0.04 else VALID_VALUES)[field_format]
            )
        return rng.choice(CODES.get(name, EDGE_CASE_STRINGS))

    rows = [
        {name: generate_value(name) for name in table.columns}
        for _ in range(ROW_COUNTS.get(table, 20))
    ]
    if table not in (REGION, NATION):
        return _with_duplicates(rows, rng)
    key, name = table.columns[:2]
    return [
        row | {key: index, name: f"{name} {index}"} for index, row in enumerate(rows)
    ]


def _export_lines(table: SourceTable, rng: random.Random) -> list[dict]:
    header = ";".join(table.columns)
    intact_lines = [
        ";".join("" if value is None else str(value) for value in row.values())
        for row in _source_rows(table, rng) + _source_rows(table, rng)
    ]
    corrupted_lines = [
        variant
        for line in rng.sample(intact_lines, 4)
        for variant in (
            line[: rng.randrange(len(line))],
            f"{line};more",
            f"0{line}",
            line[1:],
        )
    ]
    lines = [
        *intact_lines,
        *corrupted_lines,
        "",
        "  ",
        ";" * len(table.columns),
        header,
    ]
    rng.shuffle(lines)
    first_lines = [header, "", rng.choice(intact_lines)]
    return [
        {"file_name": table.file_name, "shard": shard, "line_no": line_no, "line": line}
        for shard, first_line in enumerate(first_lines)
        for line_no, line in enumerate([first_line, *lines[shard::3]], start=1)
    ]


def _nested_rows(rng: random.Random) -> list[dict]:
    values_by_type = {
        DoubleType(): [None, 0.0, 0.25, 1.0, 2.5, 9.0, -4.25],
        LongType(): [None, 0, 0, 1, 3, 20, -1, -7, -8],
        DateType(): [
            None,
            dt.date(2023, 12, 31),
            dt.date(2024, 1, 1),
            dt.date(2024, 3, 31),
        ],
    }

    def generate_record(schema: StructType) -> dict:
        strings = [*EDGE_CASE_STRINGS, "two\nlines\r "]
        return {
            field.name: rng.choice(
                values_by_type.get(field.dataType) or CODES.get(field.name, strings)
            )
            for field in schema
        }

    return [
        generate_record(ORDER_FIELDS)
        | {
            "orderkey": float(rng.randrange(30, 100)),
            "items": [
                generate_record(ITEM_FIELDS) for _ in range(rng.choice([0, 1, 1, 2, 9]))
            ],
        }
        for _ in range(70)
    ]


def _order_versions(rng: random.Random) -> list[dict]:
    amounts = [None, Decimal("0.10"), Decimal("-5.00"), Decimal("999.99")]
    statuses = [None, "draft", "draft", "shipped", "closed", "deleted", "Deleted"]
    return [
        {
            "change_id": change_id,
            "po": rng.choice([7, rng.randrange(25), rng.randrange(-3, 3) * 10**7]),
            "customer_id": rng.choice([None, 3, 3, 4, 5, 10**8]),
            "status": rng.choice(statuses),
            "total": rng.choice(amounts),
            "discount_percent": rng.choice(amounts),
            "discount_value": rng.choice(amounts),
            "created_date": rng.choice([None, *EDGE_CASE_TIMESTAMPS]),
            "modification_date": rng.choice(EDGE_CASE_TIMESTAMPS),
            "due_date": rng.choice([None, *EDGE_CASE_TIMESTAMPS]),
            "arrived_at": rng.choice(EDGE_CASE_TIMESTAMPS),
        }
        for change_id in range(150)
    ]


def _typed_tables(rng: random.Random) -> dict[str, list[dict]]:
    keys = [None, *range(9)]
    numbers = [None, 0.0, 2.5, -1.0]
    timestamps = [None, *EDGE_CASE_TIMESTAMPS]

    def generate_rows(key_column: str, key_values, **choices) -> list[dict]:
        return [
            {key_column: v} | {name: rng.choice(c) for name, c in choices.items()}
            for v in key_values
        ]

    return {
        "region": generate_rows("r_regionkey", range(5), r_name=EDGE_CASE_STRINGS[1:]),
        "nation": generate_rows(
            "n_nationkey", range(7), n_name=EDGE_CASE_STRINGS[1:], n_regionkey=keys[1:]
        ),
        "customer": generate_rows(
            "c_custkey",
            range(8),
            c_name=EDGE_CASE_STRINGS,
            c_nationkey=keys,
            c_mktsegment=EDGE_CASE_STRINGS,
        ),
        "supplier": generate_rows(
            "s_suppkey", range(8), s_name=EDGE_CASE_STRINGS, s_nationkey=keys
        ),
        "part": generate_rows(
            "p_partkey",
            range(8),
            p_name=EDGE_CASE_STRINGS,
            p_brand=EDGE_CASE_STRINGS,
            p_type=EDGE_CASE_STRINGS,
            p_size=keys,
            p_retailprice=numbers,
        ),
        "orders": generate_rows(
            "o_orderkey",
            range(25),
            o_custkey=keys,
            o_orderstatus=EDGE_CASE_STRINGS,
            o_totalprice=numbers,
            o_orderdate=timestamps,
            o_orderpriority=EDGE_CASE_STRINGS,
        ),
        "lineitem": generate_rows(
            "l_orderkey",
            rng.choices(range(5, 30), k=90),
            l_partkey=keys,
            l_suppkey=keys,
            l_linenumber=[None, 2, 10],
            l_quantity=numbers,
            l_extendedprice=numbers,
            l_discount=numbers,
            l_tax=numbers,
            l_returnflag=EDGE_CASE_STRINGS,
            l_linestatus=EDGE_CASE_STRINGS,
            l_shipdate=timestamps,
        ),
    }
