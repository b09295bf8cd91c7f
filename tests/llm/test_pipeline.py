"""End-to-end tests of the corpus pipeline stages. The injected documents are synthetic."""

from collections import Counter

import pyarrow as pa

import corpus_pipeline
from larder.llm.corpus import read_table
from larder.llm.tables import stage
from tests.llm.corpora import (
    document_table,
    documents,
    read_texts,
    with_clashing_columns,
    write_tables,
)


def test_each_stage_processes_previous_stage_output(spark, corpus):
    labels = read_table(spark, corpus, "labels").collect()
    positives = [label for label in labels if label.quality]
    texts = read_texts(corpus)
    words = max((texts[label.doc_id].split() for label in positives), key=len)[:400]
    original = " ".join(words[::-1])
    pii_text = " ".join([*words[::2], "ann@example.org"])
    injected = {
        9001: original,
        9002: original + " the end",
        9003: pii_text,
        9004: max(
            (texts[label.doc_id] for label in labels if not label.quality), key=len
        ),
    }
    ids = [*injected, 9001, None]
    injected_df = documents(
        spark, [*injected.values(), original, original], ids, [None] * len(ids)
    )
    docs = with_clashing_columns(read_table(spark, corpus).unionByName(injected_df))
    columns, outputs = docs.columns, []
    for _, transform in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = stage(transform(spark, docs, corpus))
        outputs.append(docs.collect())
    accepted, deduped, masked, mixed, encoded = (
        Counter(row.doc_id for row in rows) for rows in outputs
    )

    assert [accepted[doc_id] for doc_id in injected] == [2, 1, 1, 0]
    assert sum(accepted[label.doc_id] for label in positives) >= 0.95 * len(positives)
    assert deduped < accepted and [deduped[doc_id] for doc_id in injected] == [
        1,
        0,
        1,
        0,
    ]
    assert masked == deduped
    assert all(
        row.n_chars == len(row.text) for row in outputs[2] if row.text is not None
    )
    assert set(mixed) < set(masked) and max(mixed.values()) <= 3
    assert {row.text for row in outputs[3] if row.doc_id == 9003} == {
        pii_text.replace("ann@example.org", "[EMAIL]")
    }
    assert encoded == mixed and all(row.round_trips for row in outputs[4])


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    labels = pa.schema({"doc_id": pa.int64(), "quality": pa.int32()}).empty_table()
    data_dir = write_tables(tmp_path, documents=document_table([]), labels=labels)
    assert corpus_pipeline.run(spark, data_dir).collect() == []
