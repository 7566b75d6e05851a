"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output, and all but the last preserve the input columns.
Null text is treated as empty, and empty input produces empty output. The near-deduplication stage
also drops rows with a null `doc_id` and keeps only one row per `doc_id`.
"""

from pyspark.sql import DataFrame, SparkSession

from orderloom.llm.corpus import store, workspace
from orderloom.llm.decontamination import drop_contaminated
from orderloom.llm.near_dedup import drop_near_duplicates
from orderloom.llm.queries import pack_for_training, training_labels
from orderloom.llm.secret_scan import redact_secrets
from orderloom.llm.toxicity import drop_toxic
from orderloom.sources.parquet import read_table


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose toxicity score is at or above the threshold for their language."""
    return drop_toxic(docs, training_labels(spark, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the first. Documents with no words are all kept."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the content overlaps with the benchmark."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets in each document's text. No documents are dropped."""
    return redact_secrets(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and assign each chunk a position in a training sequence."""
    return pack_for_training(docs)


STAGES = [
    ("toxicity", filter_toxicity),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each stage's output."""
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, (last_name, last_stage) = STAGES
    with workspace(spark, "corpus") as materialize:
        for name, stage in cleaning_stages:
            docs = materialize(stage(spark, docs, sf_dir), name)
        return store(last_stage(spark, docs, sf_dir), last_name)
