"""Column expressions for working with arrays within a row."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    element_at,
    flatten,
    greatest,
    lit,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    zip_with,
)

_SCAN_CHUNK_SIZE = 128


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once.

    Inside a lambda, Spark would otherwise re-evaluate it at every reference.
    """
    return transform(array(value), body)[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return the running sums or maxima of an integer array, with an initial value of 0.

    Appending copies the array, so long arrays are scanned in chunks with totals carried forward.
    """

    def scan(items: Column, initial: Column) -> Column:
        def append_next(acc, item):
            return array_append(acc, combine(element_at(acc, -1), item))

        return aggregate(items, array(initial), append_next)

    def scan_in_chunks(items: Column) -> Column:
        starts = sequence(lit(1), greatest(size(items), lit(1)), lit(_SCAN_CHUNK_SIZE))
        chunks = transform(
            starts, lambda start: F.slice(items, start, _SCAN_CHUNK_SIZE)
        )
        totals = transform(chunks, lambda chunk: aggregate(chunk, lit(0), combine))
        initial_values = F.slice(scan(totals, lit(0)), 1, size(starts))
        scanned = zip_with(
            chunks, initial_values, lambda chunk, initial: scan(chunk, initial)
        )
        return flatten(
            transform(scanned, lambda chunk: F.slice(chunk, 2, _SCAN_CHUNK_SIZE))
        )

    return let(values, scan_in_chunks)


def regex_match_spans(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches as `start`, `end` (code points) and `match`."""

    def to_spans(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        lengths = zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        spans = zip_with(
            matches,
            prefix_scan(lengths, lambda acc, length: acc + length),
            lambda match, end: struct(
                (end - F.length(match)).alias("start"),
                end.alias("end"),
                match.alias("match"),
            ),
        )
        return when(size(matches) > 0, spans).otherwise(array())

    return let(regexp_extract_all(text, lit(pattern), 0), to_spans)
