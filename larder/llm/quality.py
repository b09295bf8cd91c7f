"""Text-only quality classifier: a small MLP over mean-pooled word vectors."""

from __future__ import annotations

from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.arrays import to_list_array, flat
from larder.llm.network import MLPClassifier
from larder.llm.random_indexing import NUM_FEATURES, context_vectors, pool_features
from larder.llm.tables import release_freed_memory
from larder.llm.texts import map_texts

MAX_TRAINING_ROWS = 50_000
MIN_SCORE = 0.3


@dataclass(frozen=True)
class QualityClassifier:
    """Scores text quality using broadcast word vectors (a fixed 8 MB) and an MLP."""

    contexts: Broadcast
    network: MLPClassifier

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_training_rows: int = MAX_TRAINING_ROWS,
    ) -> QualityClassifier:
        """Learn word vectors from all documents and train the MLP on ``labels``.

        ``labels`` must have ``doc_id`` and ``quality`` columns. At most ``max_training_rows`` are
        sampled by id hash. Null ids and labels other than 0 or 1 are ignored. Multiple labels for
        an id are averaged, and an id with multiple texts contributes one example. If no valid
        labels remain, every score is 0.5.
        """
        contexts = docs.sparkSession.sparkContext.broadcast(context_vectors(docs))
        sampled_labels = (
            labels.where(F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1))
            .groupBy("doc_id")
            .agg(F.avg("quality").alias("label"), F.xxhash64("doc_id").alias("draw"))
            .orderBy("draw", "doc_id")
            .limit(max_training_rows)
        )

        def extract_features(texts: pa.Array) -> pa.Array:
            features = pool_features(texts, contexts.value)
            return to_list_array(
                features.ravel(), np.arange(len(texts) + 1) * NUM_FEATURES
            )

        training_df = (
            docs.select("doc_id", "text")
            .join(F.broadcast(sampled_labels), "doc_id")
            .select(
                "draw",
                "label",
                map_texts("text", extract_features, "array<float>").alias("features"),
            )
            .groupBy("draw", "label")
            .agg(F.min("features").alias("features"))
        )
        network = MLPClassifier.fit(*_collect_training_data(training_df.toArrow()))
        release_freed_memory(docs.sparkSession)
        return cls(contexts, network)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> QualityClassifier:
        """Load a model written by ``save``."""
        model_pdf = spark.read.parquet(path).toArrow().to_pandas()
        params = {
            row.name: row.numbers.reshape(row.extent) for row in model_pdf.itertuples()
        }
        contexts = spark.sparkContext.broadcast(
            params.pop("contexts").astype(np.float32)
        )
        return cls(
            contexts,
            MLPClassifier(**params | {"temperature": float(params["temperature"])}),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a new Parquet table so it can be reused on other corpora."""
        params = asdict(self.network) | {"contexts": self.contexts.value}
        columns = {
            "name": list(params),
            "extent": [np.shape(array) for array in params.values()],
            "numbers": [np.ravel(array).astype(float) for array in params.values()],
        }
        spark.createDataFrame(pa.table(columns)).write.parquet(path)

    def score(self, text: Column | str) -> Column:
        """Return the probability of label 1. Null, empty and blank texts get the same score."""

        def predict_batch(texts: pa.Array) -> pa.Array:
            return pa.array(
                self.network.probabilities(pool_features(texts, self.contexts.value))
            )

        return map_texts(text, predict_batch, "double")

    def keep(self, docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
        """Filter to rows whose text scores at least ``min_score``, preserving all columns."""
        return docs.where(self.score("text") >= min_score)


def _collect_training_data(examples: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return features and labels sorted by id hash (``draw``), copying each batch only once."""
    id_hashes = np.sort(examples["draw"].to_numpy())
    features = np.zeros((len(id_hashes), NUM_FEATURES), np.float32)
    labels = np.zeros(len(id_hashes))
    for batch in examples.to_batches():
        row_indices = id_hashes.searchsorted(batch["draw"].to_numpy())
        features[row_indices] = flat(batch["features"])[0].reshape(-1, NUM_FEATURES)
        labels[row_indices] = batch["label"].to_numpy()
    return features, labels
