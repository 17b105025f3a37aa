"""Convert raw documents to training token ids: filter, deduplicate, decontaminate and encode.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last preserve their input columns. ``sf_dir`` is the data directory containing the
``documents`` and ``benchmark`` tables. Edge cases are handled as documented in ``payflow.llm`` and
each operator; an empty table produces an empty result.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payflow import storage
from payflow.llm import decontamination, near_duplicates, quality, repeats
from payflow.llm.queries import read_table, build_token_table
from payflow.session import build_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, empty, or fail a document- or source-level quality rule."""
    return quality.drop_rejected(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each group of exact and near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages seen in earlier documents, recompute ``n_chars``, and drop emptied texts."""
    deduped_df = repeats.remove_repeats(docs)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that leak a benchmark item."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and verify that the token ids decode to the original text."""
    return build_token_table(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", decontaminate),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``.

    Each stage's output is materialized as Parquet on shared storage and read back. As soon as a
    stage completes, its intermediate data and the previous stage's output are deleted.
    """
    docs = read_table(spark, sf_dir, "documents")
    previous_path = None
    for name, stage in STAGES:
        path = storage.make_scratch_path(spark, name)
        with storage.scratch_space(spark):
            result = stage(spark, docs, sf_dir)
            result.write.parquet(path)
        if previous_path:
            storage.discard(spark, previous_path)
        docs = spark.read.schema(result.schema).parquet(path)
        previous_path = path
    return docs


def main() -> None:
    """Run the pipeline from ``spark-submit``."""
    parser = ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "data", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the token ids")
    args = parser.parse_args()
    spark = build_session("corpus pipeline")
    with storage.scratch_space(spark):
        run(spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
