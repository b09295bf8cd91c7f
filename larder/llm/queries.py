"""Queries that run each operator on a full table in a data directory and report counts and digests.

Texts and ids are reported as digests so that two runs can be compared without storing either.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.corpus import (
    STANDARD_MIXTURE,
    fit_classifier,
    is_held_out,
    read_table,
    load_standard_bpe,
    tokenizer_file,
)
from larder.llm.near_duplicates import NearDuplicateDetector
from larder.llm.personal_data import CONTACT_PII_TYPES, find_pii_spans
from larder.llm.quality import MIN_SCORE
from larder.llm.repeats import RepeatedPassageDetector
from larder.llm.token_store import TokenStore, tokenize
from larder.llm.vector_search import quantize, top_inner_products
from larder.llm.word_pieces import WordPieceTokenizer
from larder.sources.scratch import new_scratch_path


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, at 80% similarity on two-word shingles."""
    return NearDuplicateDetector(shingle_words=2, min_percent=80).groups(
        read_table(spark, data_dir)
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report counts and a digest of each document's contact PII spans, and list all PII spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        fields = "kind", "start", "end"
        formatted = F.transform(
            spans, lambda span: F.concat_ws(":", *(span[f] for f in fields))
        )
        return F.array_join(formatted, ",")

    contact_kinds = [pii_type.name for pii_type in CONTACT_PII_TYPES]
    spans_df = read_table(spark, data_dir).select(
        "doc_id", find_pii_spans("text").alias("spans")
    )
    return spans_df.select(
        "doc_id",
        *(
            F.size(filter_spans(name)).cast("bigint").alias(f"n_{name}")
            for name in contact_kinds
        ),
        F.sha2(format_spans(filter_spans(*contact_kinds)), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def token_store_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents to a new token store, then read back and summarize each one."""
    tokenizer_path = tokenizer_file("word_bpe_49k.json", tokenizer_dir)
    tokens_df = tokenize(
        read_table(spark, data_dir), tokenizer_path, end_id=2, by_word=True
    )
    stored_df = (
        TokenStore(spark, new_scratch_path(spark, "tokens")).write(tokens_df).read()
    )
    return stored_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def byte_pair_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return digests of each document's byte-level BPE token ids and of the decoded bytes."""
    tokenizer = load_standard_bpe(tokenizer_dir)
    return tokenizer.encode(read_table(spark, data_dir)).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2(tokenizer.decode("ids"), 256).alias("decoded_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a quality classifier trained without the held-out labels."""
    docs = read_table(spark, data_dir)
    score = fit_classifier(docs, data_dir).score("text")
    scored_df = docs.select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn("predicted", (F.col("score") >= MIN_SCORE).cast("int"))


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated passages of at least 400 bytes and summarize the result per document."""
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint")
    return (
        RepeatedPassageDetector(min_bytes=400)
        .remove(read_table(spark, data_dir))
        .select(
            "doc_id",
            n_bytes.alias("n_bytes"),
            (n_bytes - F.length("kept_bytes")).alias("n_removed"),
            F.size("removed").cast("bigint").alias("n_spans"),
            F.sha2("kept_bytes", 256).alias("kept_sha256"),
        )
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to the standard mixture."""
    plan = STANDARD_MIXTURE.plan(read_table(spark, data_dir))
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def word_piece_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the words, greedy WordPiece tokens and untokenizable words in each document."""
    counts = WordPieceTokenizer.load(
        tokenizer_file("piece_bpe_32k.model", tokenizer_dir)
    ).counts("text")
    counts_df = read_table(spark, data_dir).select("doc_id", counts.alias("counts"))
    return counts_df.select("doc_id", "counts.*")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each id divisible by 50, return the top five other embeddings by inner product."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantize("embedding", 256).alias("vector"))
    return top_inner_products(vectors.filter(F.col("vec_id") % 50 == 0), vectors, k=5)
