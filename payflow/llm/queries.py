"""Queries that run each corpus operator, with production settings, on a data directory's tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payflow.llm import (
    decontamination,
    encoding,
    frames,
    main_text,
    near_duplicates,
    quality,
    repeats,
    sharding,
    token_counts,
)
from payflow.llm.licences import LicenceModel
from payflow.llm.toxicity import ToxicityModel

CONTEXT_TOKENS = 4096
NUM_SHARDS = 24
# A shard record is an eight-byte length prefix followed by the text.
RECORD_HEADER_BYTES = 8
NUM_FOLDS = 5


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of ``<name>.parquet`` from the data directory."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 50-byte substring deduplication stats and a digest of the kept bytes per document."""
    deduplicated = repeats.with_repeats(read_table(spark, data_dir, "documents"))
    n_bytes = F.length(frames.text_bytes()).cast("long")
    return deduplicated.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept_bytes")).alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality signals and whether it and its source pass the rules."""
    signals_df = quality.with_signals(read_table(spark, data_dir, "documents"))
    signals_df = frames.materialize(
        signals_df.select("doc_id", "source", *quality.SIGNALS), "signals"
    )
    verdict_cols = (
        "base_failed",
        "kept",
        "failed_rules",
        "host_failure_rate",
        "host_rejected",
    )
    return quality.with_verdicts(signals_df).select(
        "doc_id", *quality.SIGNALS[:5], *verdict_cols
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = main_text.with_main_text(read_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts and whether it exceeds the context length."""
    with_counts = token_counts.with_token_counts(
        read_table(spark, data_dir, "documents")
    )
    n_bytes = F.length(frames.text_bytes()).cast("long").alias("n_bytes")
    over_limit = (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    return with_counts.select("doc_id", n_bytes, "n_tokens", over_limit)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained with one of five label folds held out."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % NUM_FOLDS == 0
    documents = read_table(spark, data_dir, "documents")
    model = ToxicityModel.fit(
        documents, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    scored = model.with_scores(documents)
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licence families detected in each document and the matching paragraphs."""
    scanned = LicenceModel.fit(spark).with_licences(
        read_table(spark, data_dir, "documents")
    )
    return scanned.select("doc_id", "licences", "notices")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag contaminated documents and list the benchmark items that they leak."""
    documents = read_table(spark, data_dir, "documents")
    checked = decontamination.with_leaks(
        documents, read_table(spark, data_dir, "benchmark")
    )
    return checked.select(
        "doc_id", "contaminated", F.size("leaks").alias("n_items"), "leaks"
    )


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token ids and whether they decode back to its text."""
    return build_token_table(read_table(spark, data_dir, "documents"))


def build_token_table(documents: DataFrame) -> DataFrame:
    """Tokenize the given documents into the output schema of ``encoded_documents``."""
    n_tokens = F.size("token_ids").cast("long").alias("n_tokens")
    return encoding.with_token_ids(documents).select(
        "doc_id", "token_ids", n_tokens, "round_trips"
    )


def document_shard_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot, and its shard after adding one more shard."""
    text = frames.text_bytes()
    records = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.length(text).cast("long") + RECORD_HEADER_BYTES).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    records = frames.materialize(records, "records")
    sharded = sharding.with_shards(records, NUM_SHARDS, tie_breakers=["text_crc32"])
    return sharded.withColumn(
        "grown_shard", sharding.shard_for_key("doc_id", NUM_SHARDS + 1)
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of similar documents."""
    clustered = near_duplicates.with_classes(read_table(spark, data_dir, "documents"))
    return clustered.select("doc_id", "class_id", "n_links")
