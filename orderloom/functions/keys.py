"""Column expressions for building and hashing keys."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, conv, lit, md5, substring

from orderloom.functions.names import as_column, quoted

KEY_SEPARATOR = "|"


def combined_key(*parts: Column | str) -> Column:
    """Concatenate the parts into a composite key such as `12|3`, or null if any part is null."""
    strings = [as_column(part).cast("string") for part in parts]
    return reduce(lambda acc, part: concat(acc, lit(KEY_SEPARATOR), part), strings)


def row_digest(columns: Iterable[str]) -> Column:
    """Return a SHA-256 row hash over the given string and integer columns.

    Values are length-prefixed to distinguish nulls, empty strings and shifted column boundaries.
    """
    casts = [f"CAST({quoted(name)} AS STRING)" for name in columns]
    prefixed = ", ".join(
        f"string(coalesce(octet_length({expr}), -1)), {expr}" for expr in casts
    )
    return F.expr(f"unhex(sha2(concat_ws(':', {prefixed}), 256))")


def hash_bucket(key: Column | str) -> Column:
    """Return a deterministic bucket from 0 to 255: the first byte of the key string's MD5 hash."""
    return conv(substring(md5(as_column(key).cast("string")), 1, 2), 16, 10).cast("int")
