"""Date and time expressions that don't depend on the session's time zone."""

import datetime as dt

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    datediff,
    lit,
    rpad,
    split_part,
    substring_index,
)

from orderloom.functions.forms import DATE
from orderloom.functions.names import as_column


def delivery_delay(commit_date: Column | str, receipt_date: Column | str) -> Column:
    """Return the commit date minus the receipt date in days, so **negative means late**."""
    return datediff(commit_date, receipt_date).cast("bigint")


def raw_item_delay() -> Column:
    """Return the delivery delay of a raw item row, or null if either date cannot be parsed."""
    return delivery_delay(DATE.read("l_commitdate"), DATE.read("l_receiptdate"))


def date_literal(value: dt.date) -> Column:
    """Build a date literal. Unlike `lit`, this supports years before 1000, e.g. from typos."""
    return lit(str(value)).cast("date")


def timestamp_ntz_literal(value: dt.date | str) -> Column:
    """Build a timestamp literal without a time zone. A date maps to 00:00:00 on that day."""
    return lit(str(value)).cast("timestamp_ntz")


def format_timestamp_micros(timestamp: Column | str) -> Column:
    """Format a timestamp with microsecond precision, e.g. `2024-03-09 17:00:00.000000`.

    `date_format` converts through the session time zone, which shifts times that fall in a
    daylight-saving gap. Casting to string avoids this but trims trailing zeros from the fractional
    seconds, so they are padded back to six digits.
    """
    timestamp_str = as_column(timestamp).cast("string")
    fraction = rpad(split_part(timestamp_str, lit("."), lit(2)), 6, "0")
    return concat(substring_index(timestamp_str, ".", 1), lit("."), fraction)
