"""Shared corpus fixture for testing the registered queries."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    document_table,
    generate_text,
    write_tables,
)


@pytest.fixture(scope="session")
def corpus(small_shop, tmp_path_factory):
    """Extend the sample tables with edge-case, duplicate and long texts that have extreme IDs."""
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, generate_text(30_000), "ab" * 3_000]
    extra_docs = document_table(
        texts, [(-1) ** n * (2**60 + n) for n in range(len(texts))]
    )
    tables = {
        name: pq.read_table(f"{small_shop}/{name}.parquet")
        for name in ("documents", "labels", "embeddings")
    }
    tables["documents"] = pa.concat_tables(
        [tables["documents"].cast(DOCUMENT_SCHEMA), extra_docs]
    )
    return write_tables(tmp_path_factory.mktemp("corpus"), **tables)
