"""Column expressions that test whether a token is a random string in a given encoding.

Each test returns a z-score that is close to 0 for a random token of any length.
"""

import math
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    cbrt,
    coalesce,
    create_map,
    greatest,
    length,
    lit,
    log2,
    position,
    regexp_count,
    size,
    split,
    sqrt,
    transform,
    when,
    zip_with,
)

from orderloom.llm.expressions import let

# Alphabets used to encode secret keys, ordered from smallest to largest.
ENCODINGS = {
    "base16": digits + "abcdef",
    "base16upper": digits + "ABCDEF",
    "base32": "234567" + ascii_uppercase,
    "base36": digits + ascii_lowercase,
    "base36upper": digits + ascii_uppercase,
    "base62": digits + ascii_uppercase + ascii_lowercase,
    "base64": "+/" + digits + ascii_uppercase + ascii_lowercase,
    "base64url": "-_" + digits + ascii_uppercase + ascii_lowercase,
}
_CHARACTER_CLASSES = (digits, ascii_uppercase, ascii_lowercase, "-_+/")


def infer_encoding(token: Column) -> Column:
    """Return the encoding with the smallest alphabet that matches the token, or null if none does.

    Also returns null unless the token has both letters and digits: words and plain numbers are not
    secret keys, and a random token almost always contains both.
    """
    candidates = [
        when(token.rlike(f"^[{alphabet}]+$"), name)
        for name, alphabet in ENCODINGS.items()
    ]
    return when(token.rlike("[0-9]") & token.rlike("[A-Za-z]"), coalesce(*candidates))


def surprisal(token: Column, encoding: Column) -> Column:
    """Return -log2 of the smallest Bonferroni-corrected p-value of the three randomness tests."""

    def combine_tests(symbols: Column) -> Column:
        alphabet_size = length(_lookup_by_encoding(encoding, str)).cast("double")
        max_bits = greatest(
            _tail_bits(uniformity_score(symbols, alphabet_size)),
            _tail_bits(F.abs(runs_score(token, encoding))) - 1,
            _tail_bits(F.abs(serial_score(symbols, alphabet_size))) - 1,
        )
        return greatest(max_bits - math.log2(3), lit(0.0))

    def to_symbol_indices(alphabet: Column) -> Column:
        return transform(
            split(token, ""), lambda symbol: position(symbol, alphabet) - 1
        )

    return let(
        let(_lookup_by_encoding(encoding, str), to_symbol_indices), combine_tests
    )


def uniformity_score(symbols: Column, alphabet_size: Column) -> Column:
    """Return the z-score of Pearson's chi-squared test for uniform symbol frequencies.

    Expected cell counts are small for a single token, so the degrees of freedom are matched to the
    statistic's exact skewness before applying the Wilson-Hilferty cube-root transformation.
    """
    n = size(symbols).cast("double")
    sum_squared_counts = aggregate(
        array_distinct(symbols),
        lit(0.0),
        lambda acc, symbol: acc
        + F.pow(size(F.filter(symbols, lambda x: x == symbol)), 2),
    )
    variance = 2 * (alphabet_size - 1) * (n - 1) / n
    third_moment = 2 * variance * (alphabet_size + 2 * n - 6) / n
    standardized = (
        alphabet_size / n * sum_squared_counts - n - (alphabet_size - 1)
    ) / sqrt(variance)
    return let(
        8 * F.pow(variance, 3) / F.pow(third_moment, 2),
        lambda dof: (cbrt(1 + standardized * sqrt(2 / dof)) - 1 + 2 / (9 * dof))
        / sqrt(2 / (9 * dof)),
    )


def runs_score(token: Column, encoding: Column) -> Column:
    """Return the z-score of the number of runs of digits, uppercase, lowercase and punctuation."""

    def same_class_probability(count: int) -> Column:
        def probability(alphabet: str) -> float:
            class_probs = (
                len(set(chars) & set(alphabet)) / len(alphabet)
                for chars in _CHARACTER_CLASSES
            )
            return sum(p**count for p in class_probs)

        return _lookup_by_encoding(encoding, probability)

    n = length(token)
    p_pair = same_class_probability(2)
    p_triple = same_class_probability(3)
    runs = regexp_count(
        token, lit("|".join(f"[{chars}]+" for chars in _CHARACTER_CLASSES))
    )
    variance = (n - 1) * p_pair * (1 - p_pair) + 2 * (n - 2) * (
        p_triple - p_pair * p_pair
    )
    return (runs - 1 - (n - 1) * (1 - p_pair)) / sqrt(variance)


def serial_score(symbols: Column, alphabet_size: Column) -> Column:
    """Return the z-score of the lag-1 serial correlation of the symbols' alphabet indices."""
    num_pairs = size(symbols) - 1

    def sum_cross_products(mean: Column) -> Column:
        products = zip_with(
            F.slice(symbols, 1, num_pairs),
            F.slice(symbols, 2, num_pairs),
            lambda x, y: (x - mean) * (y - mean),
        )
        return aggregate(products, lit(0.0), lambda acc, product: acc + product)

    return (
        let((alphabet_size - 1) / 2, sum_cross_products)
        / ((alphabet_size * alphabet_size - 1) / 12)
        / sqrt(num_pairs)
    )


def _lookup_by_encoding(encoding: Column, value_fn) -> Column:
    entries = [
        lit(item) for name in ENCODINGS for item in (name, value_fn(ENCODINGS[name]))
    ]
    return create_map(*entries)[encoding]


def _tail_bits(score: Column) -> Column:
    """Approximate -log2 of the standard normal upper-tail probability of a z-score.

    Uses Börjesson and Sundberg (1979). Negative scores are clamped to zero, which gives 1 bit.
    """

    def neg_log2_tail(z: Column) -> Column:
        divisor = (0.661 * z + 0.339 * sqrt(z * z + 5.51)) * math.sqrt(2 * math.pi)
        return z * z / 2 / math.log(2) + log2(divisor)

    return let(greatest(score, lit(0.0)), neg_log2_tail)
