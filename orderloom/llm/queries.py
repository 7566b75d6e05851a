"""Queries that run each corpus operator with production settings on a data directory's full tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    transform,
)

from orderloom.llm import vector_search
from orderloom.llm.corpus import deduplicate_by_key, store
from orderloom.llm.decontamination import contamination
from orderloom.llm.lm_scoring import backoff_scores
from orderloom.llm.near_dedup import near_duplicates
from orderloom.llm.packing import pack_documents
from orderloom.llm.repeats import remove_repeats
from orderloom.llm.secret_scan import PATTERNS, find_secrets
from orderloom.llm.sharding import assign_shards, write_shards
from orderloom.llm.token_counts import count_tokens
from orderloom.llm.tokenizing import Vocabulary
from orderloom.llm.toxicity import (
    DEFAULT_THRESHOLD,
    apply_thresholds,
    calibrate_thresholds,
    score_toxicity,
    train_classifier,
)
from orderloom.runtime.scratch import create_scratch_folder
from orderloom.sources.parquet import read_table

PACKING_VOCABULARY = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2
COUNTING_VOCABULARY = "piece_bpe_32k.model"
TOKEN_LIMIT = 4096
SHARDS = 64


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents that share 75% of their five-word shingles into connected components."""
    return near_duplicates(read_table(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the training sequences and its token checksum."""
    packed = pack_for_training(read_table(spark, data_dir, "documents"))
    return packed.drop("ids")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of every 50th embedding by quantized inner product."""
    vectors = vector_search.quantize(
        read_table(spark, data_dir, "embeddings"), scale=256
    )
    index = vector_search.build_index(vectors)
    return vector_search.top_k(index, vectors.filter("vec_id % 50 = 0"), k=5)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to shards by id and return a manifest of the written rows."""
    sharded = assign_shards(read_table(spark, data_dir, "documents"), SHARDS)
    written = write_shards(
        sharded, f"{create_scratch_folder(spark, 'shards')}/documents"
    )
    return written.select(
        "doc_id",
        "shard",
        "slot",
        coalesce(octet_length("text"), lit(0)).cast("long").alias("n_bytes"),
        sha2("text", 256).alias("text_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and apply both the default and per-language thresholds.

    Labels for a third of the documents are held out from training and threshold calibration.
    """
    docs = deduplicate_by_key(
        read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    )
    labels = training_labels(spark, data_dir)
    scored = store(
        score_toxicity(docs, train_classifier(docs, labels)).drop("text"), "toxicity"
    )
    return apply_thresholds(scored, calibrate_thresholds(scored, labels)).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (col("score") >= DEFAULT_THRESHOLD).cast("int").alias("predicted"),
        "threshold",
        "rejected",
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document and flag documents that exceed the context window."""
    docs = read_table(spark, data_dir, "documents")
    counts = count_tokens(docs, Vocabulary.read(COUNTING_VOCABULARY))
    return counts.withColumn("over_limit", col("n_tokens") > TOKEN_LIMIT)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a leave-one-out trigram language model."""
    return backoff_scores(read_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 100-byte passages and return per-document removal counts and kept-text digests."""
    return remove_repeats(read_table(spark, data_dir, "documents"), length=100).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 13-grams and summarize the matched items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all secret spans per document, with counts and a digest of known-pattern matches."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(formatted, ",")

    docs = deduplicate_by_key(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return find_secrets(docs).select(
        "doc_id",
        *[
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERNS
        ],
        sha2(format_spans(filter_by_kind(*PATTERNS)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labels that are not held out."""
    return read_table(spark, data_dir, "labels").filter(~_is_held_out())


def pack_for_training(docs: DataFrame) -> DataFrame:
    """Return the packed pieces with a CRC32 of their token ids and `ids` as the last column."""
    vocabulary = Vocabulary.read(PACKING_VOCABULARY)
    packed = pack_documents(docs, vocabulary, SEQUENCE_TOKENS, END_OF_DOCUMENT)
    checksum = crc32("ids").alias("ids_crc32")
    return packed.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset", "ids"
    )


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 3 == 1
