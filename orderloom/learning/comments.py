"""Comment extraction and tokenization."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, lower, regexp_extract_all

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}']+"


def has_text(column: str = "comment") -> Column:
    return col(column) != ""


def all_comments(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Union the non-empty order and item comments. `l_linenumber` is null for order comments."""
    order_comments = orders.selectExpr(
        "'order' AS origin",
        "orderkey",
        "CAST(NULL AS STRING) AS l_linenumber",
        "comment",
    )
    item_comments = items.selectExpr(
        "'item' AS origin", "orderkey", "l_linenumber", "l_comment AS comment"
    )
    return order_comments.unionByName(item_comments).filter(has_text())


def words(text: Column | str) -> Column:
    """Tokenize text into lowercase words, preserving their order."""
    return regexp_extract_all(lower(text), lit(_WORD_PATTERN), lit(0))
