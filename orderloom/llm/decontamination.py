"""Detect benchmark contamination in training documents using a positional index."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    expr,
    greatest,
    lit,
    md5,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    unhex,
)

from orderloom.llm.corpus import deduplicate_by_key, store, exclude_keys, workspace
from orderloom.llm.phrase_index import (
    build_index,
    find_phrases,
    indexed_documents,
    extract_terms,
)


def benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Return each item's sliding windows of `window` words as `item_id`, `terms` and `phrase_id`.

    Shorter items yield one window, and null or wordless items none. Identical windows share an id.
    """
    words = benchmark.select("item_id", extract_terms(col("text")).alias("words"))
    starts = sequence(lit(1), greatest(size("words") - window + 1, lit(1)))
    windows = transform(starts, lambda start: F.slice("words", start, window))
    return (
        words.filter(size("words") > 0)
        .select("item_id", explode(windows).alias("terms"))
        .distinct()
        .withColumn("phrase_id", unhex(md5(array_join("terms", " "))))
    )


def contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    slop: int = 0,
    percent: int = 5,
) -> DataFrame:
    """Measure each document's overlap with a benchmark.

    Returns one row per document: `doc_id`, `n_words`, `spans`, `n_hit`, `item_ids` and
    `contaminated`.

    `benchmark` has `item_id` and `text` columns. A word is a hit if it falls within a match of a
    benchmark window, allowing up to `slop` intervening words. `spans` are the maximal runs of hits.
    A document is contaminated if it has hits and they make up at least `percent`% of its words.

    Null text has no words. Documents with a null id are dropped, and duplicate ids keep the text
    that sorts first. Benchmark items that share an id are listed once; items with a null id produce
    hits but are omitted from `item_ids`.
    """
    with workspace(docs.sparkSession, "contamination") as materialize:
        index = materialize(build_index(docs), "index")
        windows = benchmark_windows(benchmark, window)
        matches = find_phrases(
            index, windows.select("phrase_id", "terms").distinct(), slop
        )

        doc_phrases = matches.select("doc_id", "phrase_id").distinct()
        doc_items = doc_phrases.join(windows.drop("terms"), "phrase_id").select(
            "doc_id", "item_id"
        )
        docs_and_spans = indexed_documents(index).unionByName(
            _merge_match_spans(matches), allowMissingColumns=True
        )
        doc_stats = (
            docs_and_spans.unionByName(doc_items, allowMissingColumns=True)
            .groupBy("doc_id")
            .agg(
                F.max("n_words").alias("n_words"),
                sort_array(collect_list("span")).alias("spans"),
                expr("coalesce(sum(span.end - span.start), 0)").alias("n_hit"),
                sort_array(collect_set("item_id")).alias("item_ids"),
            )
        )
        is_contaminated = (col("n_hit") > 0) & (
            100 * col("n_hit") >= percent * col("n_words")
        )
        return store(
            doc_stats.withColumn("contaminated", is_contaminated), "contamination"
        )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Deduplicate documents and drop those flagged by `contamination`, keeping all columns."""
    docs = deduplicate_by_key(docs)
    flagged_ids = (
        contamination(docs, benchmark, **options)
        .filter("contaminated")
        .select("doc_id")
    )
    return exclude_keys(docs, col("doc_id"), flagged_ids)


def _merge_match_spans(matches: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent matches within each document."""
    doc_window = Window.partitionBy("doc_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        matches.withColumn("opens", coalesce(col("start") > prev_max_end, lit(True)))
        .withColumn("run", count_if("opens").over(doc_window))
        .groupBy("doc_id", "run")
        .agg(
            struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "span"
            )
        )
        .drop("run")
    )
