"""Filter, deduplicate, mask, resample and tokenize raw documents into a training corpus.

    spark-submit corpus_pipeline.py DATA_DIR TARGET

Each stage takes a SparkSession, the previous stage's output, and the input data directory. Its
output is written as Parquet to the shared scratch directory and read back by the next stage.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.corpus import (
    STANDARD_MIXTURE,
    fit_classifier,
    read_table,
    load_standard_bpe,
)
from larder.llm.near_duplicates import NearDuplicateDetector
from larder.llm.personal_data import mask_pii
from larder.llm.tables import stage
from larder.sources.scratch import temporary_scratch


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents that pass the quality classifier. Null text is treated as empty."""
    return fit_classifier(docs, data_dir).keep(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep one row, with the smallest ID, per near-duplicate cluster.

    Rows with no words or a null ID are not clustered.
    """
    return NearDuplicateDetector().drop(docs)


def mask_personal_data(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``. Null text stays null."""
    return docs.withColumn("text", mask_pii("text")).withColumn(
        "n_chars", F.coalesce(F.length("text").cast("bigint"), "n_chars")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Resample by source, emitting each row 0 to 3 times with its original ID.

    A null source is treated as a regular source.
    """
    return STANDARD_MIXTURE.apply(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize each row, including duplicates, and flag whether the tokens decode to its text.

    Null text produces no tokens.
    """
    tokenizer = load_standard_bpe()
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    return tokenizer.encode(docs).select(
        "doc_id",
        "lang",
        "source",
        "ids",
        F.size("ids").cast("bigint").alias("n_tokens"),
        (tokenizer.decode("ids") == text_bytes).alias("round_trips"),
    )


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", mask_personal_data),
    ("source_mixture", mix_sources),
    ("byte_pair_encoding", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the documents in ``data_dir``."""
    docs = read_table(spark, data_dir)
    for _, transform in STAGES:
        docs = stage(transform(spark, docs, data_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder of documents.parquet and labels.parquet"
    )
    parser.add_argument("target", help="a new folder for the table of token ids")
    args = parser.parse_args()
    spark = SparkSession.builder.appName("corpus pipeline").getOrCreate()
    with temporary_scratch(spark):
        run(spark, args.data_dir).write.parquet(args.target)


if __name__ == "__main__":
    main()
