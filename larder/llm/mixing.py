"""Mix data sources to target weights using only DataFrame operations.

Each source reaches its target size through full epochs plus one partial epoch. The partial epoch
is a weighted sample without replacement (Efraimidis and Spirakis, 2006): each document gets an
exponentially distributed key divided by its quality, and documents are selected in ascending key
order until the budget is reached.

Only keys and sizes are sorted, with range partitioning to spread large sources across tasks. The
result is one quota row per source, which is joined to the documents to compute their copy counts.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm.tables import unique_column_name, stage
from larder.operators.ordered import number_rows, with_running_totals

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
Weighting = Callable[[DataFrame], DataFrame]

MIN_QUALITY = 1e-6
_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def fixed_weights(weights: Mapping[str | None, float]) -> Weighting:
    """Assign weights by source name. None matches the null source; unlisted sources count as 0."""

    def add_weights(sources: DataFrame) -> DataFrame:
        entries = [(name, float(weight)) for name, weight in weights.items()]
        weights_df = sources.sparkSession.createDataFrame(
            entries, "name string, weight double"
        )
        return sources.join(
            weights_df, F.col("source").eqNullSafe(F.col("name")), "left"
        ).drop("name")

    return add_weights


def cyclic_weights(cycle: Sequence[float]) -> Weighting:
    """Assign weights round-robin to sources sorted by code point, with nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        numbered = number_rows(sources, [], [F.asc_nulls_last("source")], "place")
        weight = F.get(
            F.lit(list(cycle)), ((F.col("place") - 1) % len(cycle)).cast("int")
        )
        return numbered.withColumn("weight", weight).drop("place")

    return add_weights


def word_count(text: Column | str) -> Column:
    """Return the number of words, or 0 for null text."""
    return F.size(_words(text)).cast("bigint")


def lexical_diversity(text: Column | str) -> Column:
    """Return Herdan's C as a simple 0 to 1 quality score, low for repetitive text of any length."""
    words = _words(text)
    return F.log(F.size(F.array_distinct(words)) + 2) / F.log(F.size(words) + 2)


@dataclass(frozen=True)
class Mixture:
    """Allocates ``budget`` times the corpus size across sources by weight.

    Each target is capped at ``max_epochs`` times the source's size, and the excess is redistributed
    to the other sources. ``size`` and ``quality`` are column expressions over the documents,
    defaulting to ``word_count`` and ``lexical_diversity`` of the text. The same ``seed`` gives the
    same mix on any cluster.

    Null is treated as its own source. A null or negative size or weight counts as 0, and a null or
    near-zero quality as ``MIN_QUALITY``. Duplicate rows get the same sampling key, so they are
    selected or skipped together.
    """

    weighting: Weighting
    budget: float = 1.0
    max_epochs: int = 3
    size: Column | None = None
    quality: Column | None = None
    seed: int = 0

    def plan(self, docs: DataFrame) -> DataFrame:
        """Return the sampling plan, with one row per input row.

        Columns: ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and ``copies``.
        """
        keyed_docs = self._draw(docs)
        joined = _with_quota(keyed_docs, self._quotas(keyed_docs), "quota")
        copies = _num_copies(F.col("key"), F.col("quota")).alias("copies")
        quota_cols = "quota.source_size", "quota.target"
        return joined.select("doc_id", "source", "size", *quota_cols, copies)

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return the mixed corpus, replicating each row as planned and preserving all columns."""
        quota_col = unique_column_name(docs, "quota")
        copy_col = unique_column_name(docs, "copy")
        joined = _with_quota(docs, self._quotas(self._draw(docs)), quota_col)
        # Compute the count first: inside a generator, Spark would re-split the text on every use.
        with_counts = joined.withColumn(
            copy_col, _num_copies(self._key(), F.col(quota_col))
        )
        copies = F.explode(F.array_repeat(F.lit(0), F.col(copy_col)))
        return with_counts.withColumn(copy_col, copies).drop(quota_col, copy_col)

    def _draw(self, docs: DataFrame) -> DataFrame:
        size = word_count("text") if self.size is None else self.size
        size = F.greatest(size.cast("bigint"), F.lit(0))
        return stage(
            docs.select(
                "doc_id", "source", size.alias("size"), self._key().alias("key")
            )
        )

    def _key(self) -> Column:
        quality = lexical_diversity("text") if self.quality is None else self.quality
        bits = F.shiftrightunsigned(F.xxhash64(F.lit(self.seed), "doc_id", "text"), 12)
        quality = F.greatest(
            F.nanvl(quality.cast("double"), F.lit(0.0)), F.lit(MIN_QUALITY)
        )
        return -F.log((bits + 0.5) / 2.0**52) / quality

    def _quotas(self, keyed_docs: DataFrame) -> DataFrame:
        """Compute each source's full ``epochs`` and the ``last_key`` cutoff of its partial one."""
        sources = keyed_docs.groupBy("source").agg(F.sum("size").alias("source_size"))
        epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
        targets = stage(
            self._targets(stage(sources))
            .withColumns(
                {"source_no": F.monotonically_increasing_id(), "epochs": epochs}
            )
            .withColumn(
                "rest", F.col("target") - F.col("epochs") * F.col("source_size")
            )
        )
        candidates = (
            _with_quota(keyed_docs, targets, "quota")
            .select("quota.source_no", "quota.rest", "key", "size")
            .filter("rest > 0")
            .groupBy("source_no", "rest", "key")
            .agg(F.sum("size").alias("size"))
        )
        # Select a document if it brings the running total closer to the remaining budget.
        cutoff_keys = (
            with_running_totals(candidates, ["source_no"], ["key"], spent=F.col("size"))
            .filter(F.col("spent") - F.col("size") / 2 <= F.col("rest"))
            .groupBy("source_no")
            .agg(F.max("key").alias("last_key"))
        )
        return stage(targets.join(cutoff_keys, "source_no", "left"))

    def _targets(self, sources: DataFrame) -> DataFrame:
        """Compute each ``target`` by water-filling: ``min(cap, weight * scale)`` for a shared scale.

        Sources saturate in order of ``cap / weight``. Assuming that all sources before a given one
        are capped yields a lower bound on the scale, and the largest such bound is exact.
        """
        weight = F.greatest(F.col("weight").cast("double"), F.lit(0.0))
        cap = (F.col("source_size") * self.max_epochs).cast("double")
        sources = stage(
            self.weighting(sources).withColumns({"weight": weight, "cap": cap})
        )
        total_size, total_weight = (
            sources.agg(F.sum("source_size"), F.sum("weight")).fillna(0).first()
        )
        weighted = sources.filter("weight > 0").withColumn(
            "full_at", F.col("cap") / F.col("weight")
        )
        running_totals = with_running_totals(
            weighted,
            [],
            ["full_at", "source"],
            caps=F.col("cap"),
            weights=F.col("weight"),
        )
        remaining_budget = F.lit(self.budget * total_size) - (
            F.col("caps") - F.col("cap")
        )
        remaining_weight = F.greatest(
            total_weight - (F.col("weights") - F.col("weight")), F.col("weight")
        )
        scale = (
            running_totals.agg(F.max(remaining_budget / remaining_weight)).first()[0]
            or 0.0
        )
        target = F.least(F.col("cap"), F.col("weight") * scale)
        return sources.select("source", "source_size", target.alias("target"))


def _words(text: Column | str) -> Column:
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(_WORD_PATTERN), 0)


def _with_quota(rows: DataFrame, quotas: DataFrame, name: str) -> DataFrame:
    """Join each row to its source's quota as a struct. Spark broadcasts ``quotas`` if small."""
    quota_structs = quotas.select(F.struct("*").alias(name))
    return rows.join(quota_structs, F.col("source").eqNullSafe(F.col(name)["source"]))


def _num_copies(key: Column, quota: Column) -> Column:
    return (quota["epochs"] + F.when(key <= quota["last_key"], 1).otherwise(0)).cast(
        "int"
    )
