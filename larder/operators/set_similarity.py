"""Jaccard similarity joins that use prefix filtering to avoid comparing all pairs.

With tokens sorted by ascending frequency, two similar sets must share a token in their prefixes.
Sets that contain a frequent token are salted into buckets (``cell``), which are processed
independently. Only pairs that share a prefix token and pass the ``set_filters`` are fully verified.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.rows import explode_records
from larder.operators.set_filters import bitmap, candidate_pairs
from larder.settings import get_shuffle_partitions
from larder.sources.scratch import materialize

CELL_SETS = 2_000


class SetSimilaritySearch:
    """Finds pairs of small sets whose similarity reaches ``threshold``, from (owner, token) rows.

    ``bitmap_words`` only affects speed. The bitmaps work best with five or more bits per token.
    """

    def __init__(
        self,
        rows: DataFrame,
        owner: str,
        token: str,
        threshold: Fraction,
        *,
        bitmap_words: int = 16,
    ):
        self._threshold = threshold
        set_tokens = rows.select(F.col(owner).alias("id"), F.col(token).alias("token"))
        token_counts = materialize(
            set_tokens.groupBy("token").agg(F.count("*").alias("holders"))
        )
        self._sets = materialize(
            set_tokens.join(token_counts, "token")
            .repartition(get_shuffle_partitions(rows.sparkSession), "id")
            .groupBy("id")
            .agg(
                F.count("*").alias("size"),
                F.sort_array(F.collect_list(F.struct("holders", "token"))).alias(
                    "tokens"
                ),
                bitmap("token", bitmap_words).alias("bitmap"),
            )
        )

    def pairs(self) -> DataFrame:
        """Return each similar pair once, with ``id`` < ``other_id``, and its ``similarity``."""
        larger, smaller = self._token_entries(
            self._sets.withColumn("is_served", F.lit(False))
        )
        num_buckets = F.ceil(F.col("holders") / CELL_SETS)
        replicated = larger.withColumn(
            "cell", F.explode(F.sequence(F.lit(0), num_buckets - 1))
        )
        salted = smaller.withColumn(
            "cell", F.pmod(F.xxhash64("id", "token"), num_buckets)
        )
        return self._verified(candidate_pairs(replicated, salted, self._threshold))

    def _token_entries(self, sets: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return one row per set and prefix token, for the larger and smaller sides of the join.

        A prefix token is one that could be the first token shared with a similar set.
        """
        entries = (
            sets.select("*", F.posexplode("tokens").alias("place", "entry"))
            .select("*", "entry.*", (F.col("size") - F.col("place")).alias("remaining"))
            .drop("tokens", "entry")
            .filter(F.col("holders") > 1)
        )
        larger, smaller = (
            entries.filter(
                F.col("remaining") * ratio.denominator
                >= F.col("size") * ratio.numerator
            )
            for ratio in (self._threshold, 2 * self._threshold / (1 + self._threshold))
        )
        return larger, smaller

    def _verified(self, candidates: DataFrame) -> DataFrame:
        tokens = self._sets.select("id", F.col("tokens.token").alias("tokens"))
        overlap = F.col("shared").cast("bigint")
        union_size = F.size("tokens") + F.size("other_tokens") - overlap
        return (
            candidates.distinct()
            .join(tokens, "id")
            .join(tokens.toDF("other_id", "other_tokens"), "other_id")
            .select(
                "*",
                explode_records(
                    [{"shared": F.size(F.array_intersect("tokens", "other_tokens"))}]
                ),
            )
            .filter(
                overlap * self._threshold.denominator
                >= union_size * self._threshold.numerator
            )
            .select("id", "other_id", (overlap / union_size).alias("similarity"))
        )
