"""Builders for small test corpora. All texts, addresses and numbers are synthetic."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Sequence
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "word",
    "  two\n\nWords ",
    "İstanbul ΣΊΣΥΦΟΣ e\u0301\u00a0漢字\u3000 🙂🙂 \x00 \x1f\u0085end",
    "it's they'll 've ''s 12,345.6 ٣٤ <|endoftext|>",
]
# Names that collide with the operators' internal temporary columns.
CLASHING_COLUMNS = (
    "key",
    "size",
    "quota",
    "copy",
    "rank_no",
    "found",
    "result",
    "owner",
    "bucket",
    "a.b",
)


def generate_text(num_words: int, seed: int = 0) -> str:
    """Generate text from random multi-syllable words mixed with stop words."""
    rng = Random(seed)
    syllables = "ba ke lo mu ni po ra se ti vu wé zo".split()

    def generate_word() -> str:
        rare_word = "".join(rng.choices(syllables, k=rng.randint(2, 4)))
        return rng.choice(["the", "of", "and"]) if rng.random() < 0.2 else rare_word

    return " ".join(generate_word() for _ in range(num_words))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_shingles(text: str | None, width: int) -> set[tuple[str, ...]]:
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    return {
        tuple(words[n : n + width])
        for n in range(max(len(words) - width + 1, bool(words)))
    }


def jaccard(left: set, right: set) -> float:
    return len(left & right) / max(len(left | right), 1)


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def document_table(
    texts: Sequence[str | None],
    ids: Iterable[int | None] | None = None,
    sources: Iterable[str | None] | None = None,
) -> pa.Table:
    columns = [
        list(range(len(texts)) if ids is None else ids),
        list(texts),
        [None] * len(texts),
        ["web"] * len(texts) if sources is None else list(sources),
        [None if text is None else len(text) for text in texts],
    ]
    return pa.table(columns, schema=DOCUMENT_SCHEMA)


def documents(spark: SparkSession, *columns: Iterable | None) -> DataFrame:
    """Return the output of ``document_table`` as a DataFrame."""
    return spark.createDataFrame(document_table(*columns))


def with_clashing_columns(docs: DataFrame) -> DataFrame:
    return docs.withColumns({name: F.lit(name) for name in CLASHING_COLUMNS})


def write_tables(folder: Path, **tables: pa.Table) -> str:
    for name, table in tables.items():
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def read_texts(folder: str) -> dict[int, str | None]:
    """Read the folder's document texts, keyed and sorted by ``doc_id``."""
    table = pq.read_table(f"{folder}/documents.parquet").sort_by("doc_id")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
