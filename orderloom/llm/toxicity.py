"""Toxicity scoring and document filtering with per-language thresholds.

The classifier is trained on a bounded sample of the labelled documents and broadcast. Text is its
only input. Thresholds are calibrated on all labelled documents.
"""

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    explode,
    expr,
    floor,
    length,
    lit,
    row_number,
    sequence,
    struct,
    xxhash64,
)

from orderloom.llm.arrays import release_memory
from orderloom.llm.convnet import Architecture, ConvNet
from orderloom.llm.corpus import (
    broadcast,
    document_bytes,
    store,
    text_or_empty,
    exclude_keys,
)

DEFAULT_THRESHOLD = 0.7

_SCORE_STEPS = 100


def train_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    max_bytes: int = 16 << 20,
    shape: Architecture = Architecture(),
) -> ConvNet:
    """Train the classifier on `labels`, which has the columns `doc_id` and `toxic` (0 or 1).

    Training uses a deterministic sample of deduplicated, untruncated texts, capped at
    `max_examples` and `max_bytes` in total. Each class gets half of both limits. Labels other than
    0 and 1 are ignored, and a text with conflicting labels is treated as toxic. If either class has
    no examples, every text gets the same score.
    """
    texts = document_bytes(docs)
    hashed = texts.select(
        "doc_id", xxhash64("text").alias("draw"), length("text").alias("size")
    )
    examples = (
        hashed.filter(col("size") <= max_bytes // 2)
        .join(_deduplicate_labels(labels), "doc_id")
        .groupBy("draw", "size")
        .agg(F.min("doc_id").alias("doc_id"), F.max("toxic").alias("toxic"))
    )
    examples, label_by_id = store(examples, "examples"), {}
    for label in (0, 1):
        subset = (
            examples.filter(col("toxic") == label)
            .orderBy("draw")
            .limit(max_examples // 2)
        )
        rows = subset.collect()
        cum_sizes = accumulate(row["size"] for row in rows)
        label_by_id |= {
            row["doc_id"]: label
            for row, size in zip(rows, cum_sizes)
            if size <= max_bytes // 2
        }

    sample_ids = docs.sparkSession.createDataFrame(
        pa.table({"doc_id": pa.array(label_by_id, pa.int64())})
    )
    sample = texts.join(F.broadcast(sample_ids), "doc_id").toArrow().sort_by("doc_id")
    targets = np.array(
        [label_by_id[doc_id] for doc_id in sample["doc_id"].to_pylist()], np.int64
    )
    classifier = ConvNet(shape).fit(sample["text"].combine_chunks(), targets)
    release_memory()
    return classifier


def score_toxicity(docs: DataFrame, classifier: ConvNet) -> DataFrame:
    """Add a toxicity `score` between 0 and 1, replacing any existing column of that name.

    Texts are never truncated, and null is scored as an empty string. No rows are dropped.
    """
    classifier_bc = broadcast(docs.sparkSession, classifier)

    @arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (pa.array(classifier_bc.value.score(texts)) for texts in batches)

    return docs.withColumn("score", score(text_or_empty().cast("binary")))


def calibrate_thresholds(
    scored: DataFrame, labels: DataFrame, min_examples: int = 20
) -> DataFrame:
    """Return the `threshold` for each `lang` that misclassifies the fewest labelled rows.

    Ties go to the threshold closest to the default. Languages with fewer than `min_examples` in
    either class are omitted. A null `lang` forms its own group.
    """
    binned = scored.select(
        "doc_id", "lang", floor(col("score") * _SCORE_STEPS).alias("step")
    )
    histogram = (
        binned.join(_deduplicate_labels(labels), "doc_id")
        .groupBy("lang", "step", "toxic")
        .count()
    )
    candidates = (
        histogram.withColumn("cut", explode(sequence(lit(1), lit(_SCORE_STEPS - 1))))
        .groupBy("lang", "cut")
        .agg(
            expr("sum(IF((step >= cut) = (toxic = 1), 0, count))").alias("mistakes"),
            expr("least(sum(toxic * count), sum((1 - toxic) * count))").alias(
                "examples"
            ),
        )
        .withColumn("threshold", col("cut") / _SCORE_STEPS)
    )
    deviation = F.abs(col("threshold") - DEFAULT_THRESHOLD)
    rank = row_number().over(
        Window.partitionBy("lang").orderBy("mistakes", deviation, "cut")
    )
    ranked = candidates.filter(col("examples") >= min_examples).withColumn(
        "place", rank
    )
    return store(ranked.filter("place = 1").select("lang", "threshold"), "thresholds")


def apply_thresholds(scored: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Add the per-language `threshold`, falling back to the default, and a `rejected` flag."""
    left = scored.drop("threshold").alias("rows")
    right = thresholds.alias("limits")
    joined = left.join(right, col("rows.lang").eqNullSafe(col("limits.lang")), "left")
    threshold = coalesce("limits.threshold", lit(DEFAULT_THRESHOLD)).alias("threshold")
    return joined.select("rows.*", threshold).withColumn(
        "rejected", expr("score >= threshold")
    )


def drop_toxic(
    docs: DataFrame, labels: DataFrame, classifier: ConvNet | None = None
) -> DataFrame:
    """Filter out toxic rows, leaving the rest unchanged. `docs` also needs a `lang` (nullable).

    Each row is classified on its own text, including duplicates and rows with a null id.
    """
    classifier = classifier or train_classifier(docs, labels)
    key = struct("doc_id", xxhash64("lang", "text").alias("content"))
    scored = score_toxicity(docs, classifier).select(
        "doc_id", "lang", "score", key.alias("row")
    )
    scored = store(scored, "toxicity")
    toxic = apply_thresholds(scored, calibrate_thresholds(scored, labels)).filter(
        "rejected"
    )
    return exclude_keys(docs, key, toxic.select("row"))


def _deduplicate_labels(labels: DataFrame) -> DataFrame:
    valid_labels = labels.select("doc_id", col("toxic").cast("int")).filter(
        "toxic IN (0, 1)"
    )
    return valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
