"""Number and date formats used in the source files.

A value is *valid* if the entire string matches its column's format. Spark's casts are more lenient
(they accept ` 7`, `1e3` and `NaN`), so the format is validated before casting.
"""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import expr

from orderloom.functions.names import quoted

# Integers, numbers with up to two decimal places, and dates wrapped in literal double quotes.
INT_PATTERN = r"\A-?[0-9]{1,12}\z"
NUMBER_PATTERN = r"\A-?[0-9]{1,12}(?:\.[0-9]{1,2})?\z"
DATE_PATTERN = r'\A"(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}"\z'

# Fast path: nearly all dates are zero-padded, and checking a few bytes is ten times faster than the
# regex. With this layout, the cast only accepts digits in the remaining positions.
_IS_PADDED_DATE_SQL = """
    octet_length({text}) = 12 AND {text} >= '"1' AND {text} < '":'
    AND substr(binary({text}), 6, 1) = binary('-') AND substr(binary({text}), 9, 1) = binary('-')
    AND substr(binary({text}), 11, 1) >= binary('0') AND substr(binary({text}), 11, 1) < binary(':')
    AND endswith({text}, '"')
"""
_UNQUOTE_SQL = "string(substr(binary({text}), 2, octet_length({text}) - 2))"


@dataclass(frozen=True)
class TextFormat:
    """The string format of a value, and whether blank values are allowed.

    `conversion` is the cast, and `shortcut` is a fast-path predicate that skips the regex.
    The `_sql` methods take and return SQL expressions, so they also work on array elements.
    """

    pattern: str
    conversion: str
    may_be_blank: bool
    shortcut: str = "false"

    def convert_sql(self, text: str) -> str:
        """Return SQL that casts already validated text to the target type."""
        return self.conversion.format(text=text)

    def read_sql(self, text: str) -> str:
        is_match = (
            f"({self.shortcut.format(text=text)}) OR {text} RLIKE r'{self.pattern}'"
        )
        return f"IF({is_match}, {self.convert_sql(text)}, NULL)"

    def faulty_sql(self, text: str) -> str:
        """Return a SQL predicate that is true if a load must reject the text. It is never null."""
        if self.may_be_blank:
            return f"({text} IS NOT NULL AND {text} != '' AND {text} NOT RLIKE r'{self.pattern}')"
        return f"({self.read_sql(text)} IS NULL)"

    def read(self, column: str) -> Column:
        """Parse a string column, returning null for invalid values."""
        return expr(self.read_sql(quoted(column)))


INT = TextFormat(INT_PATTERN, "try_cast({text} AS BIGINT)", may_be_blank=True)
NUMBER = TextFormat(NUMBER_PATTERN, "try_cast({text} AS DOUBLE)", may_be_blank=True)
EXACT = TextFormat(
    NUMBER_PATTERN, "try_cast({text} AS DECIMAL(14, 2))", may_be_blank=True
)
DATE = TextFormat(
    DATE_PATTERN,
    f"try_cast({_UNQUOTE_SQL} AS DATE)",
    False,
    shortcut=_IS_PADDED_DATE_SQL,
)
