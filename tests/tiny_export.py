"""Synthetic export data, small enough to verify by hand."""

from pathlib import Path

from orderloom.schemas.source import (
    CUSTOMER,
    ITEM,
    NATION,
    OFFER,
    ORDER,
    PRODUCT,
    REGION,
    SUPPLIER,
)


def order_line(
    key, order_date: str = "1996-01-02", total: str = "1.00", customer=1
) -> str:
    return f'{key};{customer};O;{total};"{order_date}";1-URGENT;Clerk1;0;remark'


def item_line(
    order_key, line_no, product=5, supplier=7, due="1996-01-10", came="1996-01-10"
) -> str:
    dates = f'"1996-01-05";"{due}";"{came}"'
    return f"{order_key};{product};{supplier};{line_no};2;20.00;0.05;;N;O;{dates};NONE;AIR;remark"


LINES = {
    REGION: ["0;NORTH;x", "1;SOUTH;x"],
    NATION: ["10;ALPHA;0;x", "11;BETA;1;x"],
    CUSTOMER: [
        "1;Cust1;1 Main St;10;555;10.00;BUILDING;note; with a separator",
        "2;Cust2;2 Side St;11;555;not a number;MACHINERY;has no orders",
    ],
    SUPPLIER: ["7;Supp7;7 Dock Rd;11;555;5.00;x"],
    PRODUCT: ['5;"red bolt";Mfr1;Brand1;STEEL;3;SM BOX;9.99;quoted name'],
    OFFER: ["5;7;40;4.25;x"],
    ORDER: [
        order_line(100, "1996-01-02", "300.50"),
        order_line(101, "1996-2-3", ""),
        order_line(102, "1996-03-04", "50", customer=9),
    ],
    ITEM: [
        item_line(100, 10),
        item_line(100, 1, due="1996-02-27", came="1996-03-01"),
        item_line(100, 2, product=6, due="1996-01-20", came="1996-01-15"),
        item_line(102, 1, supplier=8, came="1996-01-11"),
        item_line(999, 1),
    ],
}


def write_export(output_dir: Path, overrides: dict | None = None) -> str:
    """Write the eight source files, applying per-table `overrides`, and return the path prefix."""
    output_dir.mkdir(parents=True)
    for table, lines in (LINES | (overrides or {})).items():
        (output_dir / table.file_name).write_text(
            "\n".join([";".join(table.columns), *lines, ""])
        )
    return str(output_dir)
