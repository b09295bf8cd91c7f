"""Exact top-k inner product search over integer vectors, with norm and partial-product pruning.

Vectors are scanned in descending norm order, and a query terminates once no remaining vector can
match its k-th score (Teflioudi et al., LEMP, 2015). Vectors are also projected onto the top
singular vectors. The inner product of the projections, plus a Cauchy-Schwarz bound on the
residuals, prunes most pairs before their exact product is computed (Li et al., FEXIPRO, 2017).

Vectors and queries are both partitioned into size-bounded blocks, and each task processes one pair
of blocks. All queries first search the block with the largest norms. Each query then searches only
the blocks that could still contain a top-k result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm.arrays import flat
from larder.llm.tables import range_index, stage
from larder.operators.frames import top_per_group
from larder.settings import MAX_TASK_CELLS, task_count

# Fraction of the sum of singular values that the leading components must cover.
_LEADING_SHARE = 0.8
# Bounds are relaxed by this fraction of the product of the norms, well above any rounding error.
_TOLERANCE = 1e-9
# Each task holds several copies of its blocks: raw, padded, sorted and projected.
_WORKING_COPIES = 8
_QUERIES_AT_ONCE = 256
_VECTORS_AT_ONCE = 2048
_CELLS_AT_ONCE = 1 << 20
_INT64_MAX = np.iinfo(np.int64).max


def quantize(vector: Column | str, scale: int) -> Column:
    """Quantize each component to ``floor(scale * x)``.

    Returns null if the vector is null or has a null or non-finite component.
    """

    def to_int(x: Column) -> Column:
        return F.floor(
            F.least(F.greatest(x * scale, F.lit(-(2.0**62))), F.lit(2.0**62))
        )

    doubles = F.transform(vector, lambda x: x.cast("double"))
    return F.when(
        F.forall(doubles, lambda x: F.abs(x) < math.inf), F.transform(doubles, to_int)
    )


def top_inner_products(
    queries: DataFrame, vectors: DataFrame, k: int, skip_own: bool = True
) -> DataFrame:
    """Return the top ``k`` vectors per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs have a ``vec_id`` and an integer ``vector``. Ties are broken by ascending id, and
    ``skip_own`` excludes vectors with the query's id. Rows with a null id, vector or component are
    dropped. Vectors with fewer dimensions are zero-padded, and scores are clamped to 64 bits.
    Duplicate rows are separate candidates, and queries with the same id share one ranking.
    """
    spark = vectors.sparkSession
    queries, vectors = stage(_valid_vectors(queries)), stage(_valid_vectors(vectors))
    (query_count, query_dim), (vector_count, dim) = (
        df.agg(F.count("*"), F.max(F.size("vector"))).first()
        for df in (queries, vectors)
    )
    dim = max(query_dim or 1, dim or 1)
    by_norm = vectors.repartitionByRange(
        task_count(spark, vector_count * dim * _WORKING_COPIES),
        F.desc("length"),
        "vec_id",
    )
    blocks = stage(by_norm.withColumn("block", F.spark_partition_id()))
    num_groups = query_count * dim * _WORKING_COPIES // MAX_TASK_CELLS.get(spark) + 1
    queries = queries.withColumn(
        "group", F.pmod(F.xxhash64("vec_id"), F.lit(num_groups)).cast("int")
    )
    replicated = blocks.withColumn(
        "group", F.explode(F.sequence(F.lit(0), F.lit(num_groups - 1)))
    )
    search = _BlockSearch(_top_singular_vectors(vectors, dim), k, skip_own)

    def select_top_k(matches: DataFrame) -> DataFrame:
        return top_per_group(
            matches, ["query_id"], [F.desc("score"), "vec_id"], k, "rank"
        )

    initial_queries = queries.withColumns(
        {"block": F.lit(0), "floor": F.lit(-math.inf)}
    )
    initial_top_k = stage(
        select_top_k(search.run(initial_queries, replicated.filter("block = 0")))
    )
    thresholds = initial_top_k.filter(F.col("rank") == k).selectExpr(
        "query_id AS vec_id", "score AS floor"
    )
    threshold = F.coalesce(F.col("floor").cast("double"), F.lit(-math.inf))
    probes = _candidate_blocks(
        queries.join(thresholds, "vec_id", "left").withColumn("floor", threshold),
        blocks,
    )
    remaining_matches = search.run(probes, replicated.filter("block > 0"))
    ranked = select_top_k(remaining_matches.unionByName(initial_top_k.drop("rank")))
    return ranked.select("query_id", "rank", "vec_id", "score")


def _valid_vectors(rows: DataFrame) -> DataFrame:
    vector = F.col("vector").cast("array<bigint>")
    squared_norm = F.aggregate(
        vector, F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    with_norms = rows.select(
        F.col("vec_id").cast("bigint"), vector, F.sqrt(squared_norm)
    )
    return with_norms.toDF("vec_id", "vector", "length").dropna()


def _candidate_blocks(queries: DataFrame, blocks: DataFrame) -> DataFrame:
    """Pair each query with every ``block`` > 0 whose maximum norm could meet its ``floor`` score."""
    max_norms = dict(
        blocks.filter("block > 0").groupBy("block").agg(F.max("length")).collect()
    )
    norms = [
        max_norms.get(block, 0.0) for block in range(max(max_norms, default=0), 0, -1)
    ]
    norm_bounds = np.maximum.accumulate(norms)[::-1]
    min_norm = F.try_divide("floor", F.col("length") * (1 + _TOLERANCE))
    last_block = range_index(
        -F.coalesce(min_norm, F.lit(0.0)), (-norm_bounds).tolist(), "double"
    )
    probes = queries.withColumn("block", F.explode(F.sequence(F.lit(0), last_block)))
    return probes.filter("block > 0")


def _top_singular_vectors(vectors: DataFrame, dim: int) -> np.ndarray:
    """Compute the top right singular vectors from the Gram matrix and return them as columns."""

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((dim, dim))
        for matrix in (
            _pad_vectors(batch["vector"], dim).astype(float) for batch in batches
        ):
            gram += matrix.T @ matrix
        yield pa.record_batch({"cell": np.arange(gram.size), "value": gram.ravel()})

    partials = vectors.select("vector").mapInArrow(
        compute_partial_gram, "cell bigint, value double"
    )
    cells = partials.groupBy("cell").agg(F.sum("value")).toArrow()
    gram = np.zeros(dim * dim)
    gram[cells[0].to_numpy()] = cells[1].to_numpy()
    directions, eigenvalues, _ = np.linalg.svd(gram.reshape(dim, dim), hermitian=True)
    cumulative_sums = np.sqrt(eigenvalues).cumsum()
    return directions[
        :, : cumulative_sums.searchsorted(_LEADING_SHARE * cumulative_sums[-1]) + 1
    ]


def _pad_vectors(vectors: pa.Array, dim: int) -> np.ndarray:
    values, offsets = flat(vectors)
    matrix = np.zeros((len(vectors), dim), np.int64)
    matrix[np.arange(dim) < np.diff(offsets)[:, None]] = values
    return matrix


@dataclass(frozen=True)
class _VectorBlock:
    """A block of vectors with their norms (``lengths``) and reduced forms (``outlines``).

    A reduced form is the projection onto the top singular vectors, followed by the residual norm.
    The inner product of two reduced forms is an upper bound on that of the original vectors.
    """

    ids: np.ndarray
    vectors: np.ndarray
    lengths: np.ndarray
    outlines: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table, directions: np.ndarray) -> _VectorBlock:
        vectors = _pad_vectors(rows["vector"].combine_chunks(), len(directions))
        projections = vectors @ directions
        residual_norms = np.linalg.norm(vectors - projections @ directions.T, axis=1)
        reduced = np.column_stack([projections, residual_norms])
        return cls(
            rows["vec_id"].to_numpy(), vectors, rows["length"].to_numpy(), reduced
        )


@dataclass(frozen=True)
class _BlockSearch:
    directions: np.ndarray
    k: int
    skip_own: bool

    def run(self, queries: DataFrame, vectors: DataFrame) -> DataFrame:
        """Return the top ``k`` vectors per query and block that score at least its ``floor``."""

        def search_group(query_table: pa.Table, vector_table: pa.Table) -> pa.Table:
            matches = [
                np.empty((3, 0), np.int64),
                *self._search(query_table, vector_table),
            ]
            return pa.table(
                list(np.hstack(matches)), names=["query_id", "vec_id", "score"]
            )

        cogrouped = queries.groupBy("block", "group").cogroup(
            vectors.groupBy("block", "group")
        )
        return cogrouped.applyInArrow(
            search_group, "query_id bigint, vec_id bigint, score bigint"
        )

    def _search(
        self, query_table: pa.Table, vector_table: pa.Table
    ) -> Iterator[np.ndarray]:
        if len(query_table) and len(vector_table):
            block = _VectorBlock.of(
                vector_table.sort_by([("length", "descending")]), self.directions
            )
            for start in range(0, len(query_table), _QUERIES_AT_ONCE):
                query_batch = query_table.slice(start, _QUERIES_AT_ONCE)
                thresholds = query_batch["floor"].to_numpy().copy()
                yield self._scan(
                    _VectorBlock.of(query_batch, self.directions), thresholds, block
                )

    def _scan(
        self, queries: _VectorBlock, thresholds: np.ndarray, block: _VectorBlock
    ) -> np.ndarray:
        """Scan the block in growing batches, raising each query's threshold to its k-th score."""
        top_k, start = np.empty((3, 0), np.int64), 0
        while start < len(block.ids):
            end = start + min(start + 2 * self.k, _VECTORS_AT_ONCE)
            max_scores = queries.lengths * block.lengths[start]
            min_scores = thresholds - _TOLERANCE * max_scores
            (active,) = np.nonzero(max_scores >= min_scores)
            if not len(active):
                break
            upper_bounds = queries.outlines[active] @ block.outlines[start:end].T
            rows, columns = np.nonzero(upper_bounds >= min_scores[active, None])
            rows, columns = active[rows], columns + start
            if self.skip_own:
                ids_differ = queries.ids[rows] != block.ids[columns]
                rows = rows[ids_differ]
                columns = columns[ids_differ]
            scores = _exact_products(queries, rows, block, columns)
            matches = np.stack([rows, block.ids[columns], scores])[
                :, scores >= thresholds[rows]
            ]
            top_k = np.hstack([top_k, matches])
            top_k = top_k[:, np.lexsort([top_k[1], -top_k[2], top_k[0]])]
            ranks = np.arange(top_k.shape[1]) - top_k[0].searchsorted(top_k[0]) + 1
            thresholds[top_k[0, ranks == self.k]] = top_k[2, ranks == self.k]
            top_k, start = top_k[:, ranks <= self.k], end
        return np.stack([queries.ids[top_k[0]], top_k[1], top_k[2]])


def _exact_products(
    left: _VectorBlock, rows: np.ndarray, right: _VectorBlock, columns: np.ndarray
) -> np.ndarray:
    scores = np.empty(len(rows), np.int64)
    batch_size = _CELLS_AT_ONCE // left.vectors.shape[1] + 1
    for batch in (
        slice(start, start + batch_size) for start in range(0, len(rows), batch_size)
    ):
        left_vectors = left.vectors[rows[batch]]
        right_vectors = right.vectors[columns[batch]]
        scores[batch] = np.einsum("ij,ij->i", left_vectors, right_vectors)
        if (
            left.lengths[rows[batch]] * right.lengths[columns[batch]]
        ).max() > _INT64_MAX / 2:
            unclamped_scores = (left_vectors.astype(object) * right_vectors).sum(axis=1)
            scores[batch] = np.clip(unclamped_scores, -_INT64_MAX, _INT64_MAX)
    return scores
