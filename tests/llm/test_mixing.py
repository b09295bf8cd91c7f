"""Tests comparing source mixing with an iterative reference budget allocation."""

from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from larder.llm import mixing
from larder.llm.mixing import Mixture, fixed_weights
from larder.llm.queries import source_mixture
from larder.llm.tables import stage
from tests.llm.corpora import (
    CLASHING_COLUMNS,
    EDGE_CASE_TEXTS,
    document_table,
    documents,
    generate_text,
    with_clashing_columns,
    split_words,
    write_tables,
)
from tests.support import configured, physical_plan, collect_tuples


def reference_mixing_targets(sizes):
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: index % 3 + 1 for index, name in enumerate(names)}
    targets = {}
    while True:
        scale = Fraction(
            sum(sizes.values()) - sum(targets.values()), sum(weights.values())
        )
        over_cap = [
            name for name, weight in weights.items() if weight * scale > 3 * sizes[name]
        ]
        if not over_cap:
            return targets | {name: weight * scale for name, weight in weights.items()}
        for name in over_cap:
            targets[name] = 3 * sizes[name]
            del weights[name]


def test_each_source_is_within_half_a_document_of_target(spark, tmp_path, monkeypatch):
    plans = []
    monkeypatch.setattr(
        mixing, "stage", lambda df: plans.append(physical_plan(df)) or stage(df)
    )
    counts = {
        "web": 300,
        "Books": 40,
        "code": 3,
        "é": 25,
        "🙂": 60,
        "\uff5e": 12,
        None: 30,
        "": 9,
    }
    sources = [*Counter(counts).elements(), *["odd"] * len(EDGE_CASE_TEXTS), "void"]
    texts = [
        *(generate_text(5 + n % 20, n) for n in range(sum(counts.values()))),
        *EDGE_CASE_TEXTS,
        None,
    ]
    folder = write_tables(tmp_path, documents=document_table(texts, None, sources))
    mixed = source_mixture(spark, folder)
    rows = mixed.orderBy("doc_id").collect()
    assert [row["size"] for row in rows] == [len(split_words(text)) for text in texts]
    assert not any(
        "Python" in plan or "Arrow" in plan for plan in [*plans, physical_plan(mixed)]
    )

    sizes = {
        name: sum(row["size"] for row in rows if row.source == name)
        for name in set(sources)
    }
    for name, target in reference_mixing_targets(sizes).items():
        source_rows = [row for row in rows if row.source == name]
        assert {row.source_size for row in source_rows} == {sizes[name]}
        assert all(row.target == pytest.approx(float(target)) for row in source_rows)
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row["size"] for row in source_rows) / 2
        )
        copies = [row.copies for row in source_rows]
        assert max(copies) <= min(3, min(copies) + 1)


def test_sampling_favors_high_quality_and_is_independent_of_partitioning(spark):
    texts = [*(f"text {n}" for n in range(900)), None, None]
    ids = [*range(900), None, None]
    sources = [*["web"] * 800, *["unlisted"] * 100, None, None]
    docs = with_clashing_columns(documents(spark, texts, ids, sources))
    quality = F.when(F.col("doc_id") % 2 == 0, 4).when(F.col("doc_id") > 1, 1)
    mixture = Mixture(
        fixed_weights({"web": 1, None: 1}), 0.25, size=F.lit(1), quality=quality
    )
    rows = collect_tuples(mixture.apply(docs))
    assert Counter(row[3] for row in rows) == {"web": 220, None: 6}
    assert {row[5:] for row in rows} == {CLASHING_COLUMNS}
    assert 150 < sum(row[0] % 2 == 0 for row in rows[6:]) < 185

    with configured(spark, {"spark.sql.shuffle.partitions": 7}):
        plan = collect_tuples(
            mixture.plan(docs.repartition(5)).select("doc_id", "copies")
        )
    assert [doc_id for doc_id, copies in plan for _ in range(copies)] == [
        row[0] for row in rows
    ]
