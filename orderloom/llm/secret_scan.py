"""Secret detection and redaction using only built-in functions. Document text is never shuffled.

Regex patterns detect well-known secret formats. Any other long token that could be a key is
treated as a secret unless the randomness tests dismiss it. Dismissing a real key is the costly
error, so the Benjamini-Hochberg procedure controls its rate across the corpus. The procedure is
stratified by encoding and length bucket because the power of the tests increases with length.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    create_map,
    desc,
    element_at,
    explode,
    floor,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    log2,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from orderloom.llm.corpus import text_or_empty
from orderloom.llm.expressions import let, regex_match_spans, prefix_scan
from orderloom.llm.randomness import infer_encoding, surprisal

# Well-known secret formats. Their order breaks ties between spans with the same start.
PATTERNS = {
    "assign": r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
    r"([A-Za-z0-9+/_.=-]+)",
    "access": r"AKIA[A-Z0-9]{14,}",
    "hex": r"[0-9a-f]{16,}",
}
MIN_ASSIGNED_LENGTH = 12

_TOKEN_PATTERN = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}"
_STEPS_PER_BIT = 4
_MAX_BITS = 100


def find_secrets(docs: DataFrame, false_dismissal_rate: float = 0.01) -> DataFrame:
    """Add a `secrets` column of spans, each with a `kind` and `start`/`end` code point offsets.

    Spans are sorted by start and may overlap. The kind is a key of `PATTERNS`, or the encoding of a
    random token not covered by any pattern. `false_dismissal_rate` bounds the expected fraction of
    dismissed tokens that are actually random.

    Only `text` is read. All rows are preserved, including duplicates and rows with a null id. Null
    or empty text produces no spans. An existing `secrets` column is overwritten.
    """
    text = text_or_empty()
    thresholds = compute_dismissal_thresholds(docs, false_dismissal_rate)

    def add_random_spans(pattern_spans: Column) -> Column:
        spans = sort_array(concat(pattern_spans, _random_spans(text, thresholds)))
        return let(spans, _drop_covered_tokens)

    pattern_spans = concat(*[_pattern_spans(text, kind) for kind in PATTERNS])
    return docs.withColumn("secrets", let(pattern_spans, add_random_spans))


def redact_secrets(docs: DataFrame, false_dismissal_rate: float = 0.01) -> DataFrame:
    """Mask the secrets detected by `find_secrets` in each row's `text`. Null text stays null.

    If present, `n_chars` is recomputed for redacted rows. All other columns are unchanged.
    """
    scanned_df = find_secrets(
        docs.select("text", struct("*").alias("whole")), false_dismissal_rate
    )
    redacted_df = scanned_df.withColumn(
        "text", redact(col("text").cast("string"), col("secrets"))
    )
    updated_columns = {"text": col("text")}
    if "n_chars" in docs.columns:
        redacted_length = when(size("secrets") > 0, length("text"))
        updated_columns["n_chars"] = redacted_length.otherwise(col("whole.n_chars"))
    columns = {name: col("whole")[name] for name in docs.columns} | updated_columns
    return redacted_df.select(*(column.alias(name) for name, column in columns.items()))


def redact(text: Column, secrets: Column, mask: str = "<secret>") -> Column:
    """Replace each group of overlapping secret spans in the text with a single `mask`."""

    def mask_spans(chars: Column, max_ends: Column) -> Column:
        def substring(start: Column, end: Column) -> Column:
            return array_join(F.slice(chars, start + 1, end - start), "")

        def gap_with_mask(span: Column, index: Column) -> Column:
            prev_end = coalesce(get(max_ends, index - 1), lit(0))
            start = span["start"]
            return when(
                start >= prev_end, concat(substring(prev_end, start), lit(mask))
            )

        trailing_text = substring(element_at(max_ends, -1), size(chars))
        return concat(array_join(transform(secrets, gap_with_mask), ""), trailing_text)

    redacted = let(
        split(text, ""),
        lambda chars: let(
            _running_max_end(secrets), lambda max_ends: mask_spans(chars, max_ends)
        ),
    )
    return when(size(secrets) > 0, redacted).otherwise(text)


def compute_dismissal_thresholds(
    docs: DataFrame, false_dismissal_rate: float
) -> dict[str, int]:
    """Return the minimum surprisal level for dismissing a token, per encoding and length bucket.

    P-values are rounded up to a fixed grid and distinct tokens are counted per bin, so only the
    histogram needs sorting.
    """
    tokens_df = docs.select(
        explode(regexp_extract_all(text_or_empty(), lit(_TOKEN_PATTERN), 0))
    )
    tokens_df = tokens_df.toDF("token").filter(col("token").rlike("[0-9]")).distinct()
    bins = tokens_df.select(inline(array(_score_token(col("token"))))).groupBy(
        "stratum", "level"
    )
    stratum_window = Window.partitionBy("stratum")
    cumulative_count = F.sum("count").over(stratum_window.orderBy(desc("level")))
    critical_value = (
        false_dismissal_rate * cumulative_count / F.sum("count").over(stratum_window)
    )
    significant_df = bins.count().withColumn("allowed", critical_value)
    significant_df = significant_df.filter(
        F.pow(2, -col("level") / _STEPS_PER_BIT) <= col("allowed")
    )
    return dict(significant_df.groupBy("stratum").agg(F.min("level")).collect())


def _score_token(token: Column) -> Column:
    """Return a token's `encoding`, `stratum` and surprisal `level`, or null if no encoding matches."""

    def build_score(encoding: Column) -> Column:
        length_bucket = floor(log2(length(token)))
        level = floor(
            least(surprisal(token, encoding), lit(_MAX_BITS)) * _STEPS_PER_BIT
        )
        stratum = concat_ws("/", encoding, length_bucket)
        fields = (
            encoding.alias("encoding"),
            stratum.alias("stratum"),
            level.alias("level"),
        )
        return when(encoding.isNotNull(), struct(*fields))

    return let(infer_encoding(token), build_score)


def _make_span(match: Column, priority: int, kind: Column) -> Column:
    start = match["start"].alias("start")
    end = match["end"].alias("end")
    return struct(start, lit(priority).alias("place"), end, kind.alias("kind"))


def _pattern_spans(text: Column, kind: str) -> Column:
    matches = regex_match_spans(text, PATTERNS[kind])
    if kind == "assign":
        # The regex must still consume short values, so the length is checked after matching.
        matches = F.filter(
            matches,
            lambda match: length(regexp_extract(match["match"], PATTERNS[kind], 2))
            >= MIN_ASSIGNED_LENGTH,
        )
    return transform(
        matches, lambda match: _make_span(match, list(PATTERNS).index(kind), lit(kind))
    )


def _random_spans(text: Column, thresholds: Mapping[str, int]) -> Column:
    entries = [lit(item) for entry in thresholds.items() for item in entry]
    threshold_map = create_map(*entries).cast("map<string,int>")

    def span_if_random(match: Column, score: Column) -> Column:
        threshold = coalesce(threshold_map[score["stratum"]], lit(math.inf))
        return when(
            score["level"] < threshold,
            _make_span(match, len(PATTERNS), score["encoding"]),
        )

    spans = transform(
        regex_match_spans(text, _TOKEN_PATTERN),
        lambda match: let(
            _score_token(match["match"]), lambda score: span_if_random(match, score)
        ),
    )
    return F.filter(spans, lambda span: span.isNotNull())


def _running_max_end(spans: Column) -> Column:
    """Return the running maximum of `end` over spans sorted by start."""
    return prefix_scan(spans["end"], lambda acc, end: greatest(acc, end))


def _drop_covered_tokens(spans: Column) -> Column:
    def filter_spans(max_ends: Column) -> Column:
        def should_keep(span: Column, index: Column) -> Column:
            is_uncovered = span["end"] > coalesce(get(max_ends, index - 1), lit(0))
            return (span["place"] < len(PATTERNS)) | is_uncovered

        return F.filter(spans, should_keep)

    return transform(
        when(size(spans) > 1, let(_running_max_end(spans), filter_spans)).otherwise(
            spans
        ),
        lambda span: struct(
            *[span[name].alias(name) for name in ("kind", "start", "end")]
        ),
    )
