"""Paths to corpus tables and tokenizer files, and default corpus preprocessing settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.byte_pairs import BytePairTokenizer
from larder.llm.mixing import Mixture, cyclic_weights
from larder.llm.quality import QualityClassifier

TOKENIZER_FOLDER_VARIABLE = "TOKENIZER_DIR"
STANDARD_MIXTURE = Mixture(cyclic_weights([1, 2, 3]), budget=1.0, max_epochs=3)


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``embeddings`` table from Parquet."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path to a vocabulary file. The directory defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ[TOKENIZER_FOLDER_VARIABLE], name)


def load_standard_bpe(tokenizer_dir: str | None = None) -> BytePairTokenizer:
    """Load the byte-level BPE tokenizer with a 50,000-token vocabulary."""
    return BytePairTokenizer.load(
        tokenizer_file("byte_bpe_50k.tiktoken", tokenizer_dir)
    )


def is_held_out() -> Column:
    """Return whether a row's ``doc_id`` is in the 20% holdout split used for evaluation."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def fit_classifier(docs: DataFrame, data_dir: str) -> QualityClassifier:
    """Train a quality classifier on ``docs`` using the non-holdout labels in ``data_dir``."""
    labels = read_table(docs.sparkSession, data_dir, "labels")
    return QualityClassifier.fit(docs, labels.filter(~is_held_out()))
