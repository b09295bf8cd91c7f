"""Test the quality classifier on held-out labels. The low-quality texts are synthetic."""

import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from larder.llm.network import MLPClassifier
from larder.llm.quality import QualityClassifier
from larder.llm.queries import quality_scores
from larder.llm.random_indexing import DIMENSIONS, context_vectors, pool_features
from tests.builders import make_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_clashing_columns,
    write_tables,
)
from tests.support import collect_tuples


def test_predicts_held_out_labels_without_leakage(spark, medium_shop, tmp_path):
    labels = pq.read_table(f"{medium_shop}/labels.parquet").to_pandas()
    scores = quality_scores(spark, medium_shop).toPandas()
    held_out = scores[scores.held_out].merge(labels)
    assert (held_out.predicted == held_out.quality).mean() > 0.95
    assert (scores.predicted == (scores.score >= 0.3)).all() and scores.score.between(
        0, 1
    ).all()

    is_held_out = [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in labels.doc_id
    ]
    assert sum(is_held_out) == len(held_out)
    flipped = pa.table(
        labels.assign(quality=np.where(is_held_out, 1 - labels.quality, labels.quality))
    )
    minimal_docs = pq.read_table(
        f"{medium_shop}/documents.parquet", columns=["doc_id", "text"]
    )
    rescored_df = quality_scores(
        spark, write_tables(tmp_path, documents=minimal_docs, labels=flipped)
    )
    assert dict(collect_tuples(rescored_df.select("doc_id", "score"))) == dict(
        zip(scores.doc_id, scores.score)
    )


def test_words_with_same_context_get_same_vector(spark):
    texts = [
        "green tea brews",
        "green mate brews",
        "old car rusts",
        None,
        generate_text(500),
    ]
    contexts = context_vectors(documents(spark, texts))
    tea, mate, car = pool_features(pa.array(["tea", "mate", "car"]), contexts)[
        :, :DIMENSIONS
    ]
    assert tea @ mate == pytest.approx(1) and abs(tea @ car) < 0.5


def test_mlp_learns_nonlinear_boundary_and_is_calibrated():
    rng = np.random.default_rng(1)
    features = rng.normal(size=(12_000, 2))
    true_probs = 1 / (1 + np.exp(-3 * features.prod(axis=1)))
    labels = (rng.random(len(true_probs)) < true_probs).astype(float)
    predicted = MLPClassifier.fit(features[:6000], labels[:6000]).probabilities(
        features[6000:]
    )
    assert np.abs(predicted - true_probs[6000:]).mean() < 0.03
    for mask in (predicted > 0.5, predicted <= 0.5):
        assert predicted[mask].mean() == pytest.approx(
            labels[6000:][mask].mean(), abs=0.03
        )


def test_reloaded_model_gives_same_scores_on_edge_case_rows(spark, tmp_path):
    high_quality = [generate_text(80, seed) for seed in range(40)]
    low_quality = [text.upper().replace(" ", "!! ") for text in high_quality]
    texts = [
        *high_quality,
        *low_quality,
        *EDGE_CASE_TEXTS,
        generate_text(100_000),
        high_quality[0],
        high_quality[1],
    ]
    docs = with_clashing_columns(
        documents(spark, texts, [*range(len(texts) - 2), 0, None])
    )
    label_rows = [(doc_id, int(doc_id < 40)) for doc_id in range(80) if doc_id % 4]
    labels = make_df(
        spark,
        [*label_rows, *label_rows, (None, 1), (0, None)],
        doc_id="bigint",
        quality="int",
    )
    classifier = QualityClassifier.fit(docs, labels, max_training_rows=50)
    classifier.save(spark, str(tmp_path / "model"))
    loaded = QualityClassifier.load(spark, str(tmp_path / "model"))

    scores = collect_tuples(
        docs.select("doc_id", classifier.score("text"), loaded.score("text"))
    )
    assert len(scores) == len(texts)
    assert all(
        0 <= score <= 1 and score == pytest.approx(loaded_score)
        for _, score, loaded_score in scores
    )
    assert (
        len({round(score, 9) for doc_id, score, _ in scores if doc_id in (80, 81, 82)})
        == 1
    )
    filtered_df = classifier.keep(docs)
    assert filtered_df.columns == docs.columns
    assert collect_tuples(filtered_df.where("doc_id < 80").select("doc_id")) == list(
        zip([0, *range(40)])
    )


def test_scores_default_to_one_half_without_labels(spark):
    docs = documents(spark, ["some words", None])
    labels = make_df(spark, [], doc_id="int", quality="int")
    assert (
        collect_tuples(docs.select(QualityClassifier.fit(docs, labels).score("text")))
        == [(0.5,)] * 2
    )


def test_mlp_fit_does_not_copy_training_data():
    features = np.random.default_rng(0).random((50_000, 133), np.float32)
    labels = (features[:, 0] > 0.5).astype(float)
    tracemalloc.start()
    try:
        MLPClassifier.fit(features, labels)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < features.nbytes / 5
