"""Precomputed token ids for a corpus's most frequent words, shared across tasks.

Joining every word occurrence to its ids would shuffle many times the corpus size. A bounded
lexicon covers nearly all occurrences without a shuffle. It is only a cache: on a miss, the word
is encoded within the task, with the same result. Tasks write and read the lexicon directly in
shared storage, so it is never collected to the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.llm.tables import stage
from larder.llm.texts import (
    LARGE_SLICE_BYTES,
    TokenizedTexts,
    iter_slices,
    text_or_empty,
)
from larder.sources.scratch import new_scratch_path
from larder.sources.storage import Location

# These limits on word count and length cap the lexicon at 170 MB, or about 35 MB for prose.
LEXICON_WORDS = 1_000_000
MAX_WORD_BYTES = 32
LEXICON_SCHEMA = pa.schema({"word": pa.binary(), "ids": pa.list_(pa.int32())})
# Every worker opens every file, so the file count must not grow with cluster size.
_MAX_FILES = 16


def frequent_words(
    docs: DataFrame, split: Callable[[pa.Array], TokenizedTexts], limit: int
) -> DataFrame:
    """Return up to ``limit`` of the most frequent words in a ``word`` column.

    Excludes words longer than ``MAX_WORD_BYTES`` and any tied with the first word over the limit.
    """

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in map(split, iter_slices(batch[0], LARGE_SLICE_BYTES)):
                frequencies = np.bincount(words.ids, minlength=len(words.vocabulary))
                yield pa.record_batch({"word": words.vocabulary, "uses": frequencies})

    word_counts = stage(
        docs.select(text_or_empty("text").alias("text"))
        .mapInArrow(count_words, "word binary, uses bigint")
        .filter(F.length("word") <= MAX_WORD_BYTES)
        .groupBy("word")
        .agg(F.sum("uses").alias("uses"))
    )
    # The unpartitioned window is small: n occurrences give fewer than sqrt(2n) distinct counts.
    cumulative_words = F.sum("count").over(Window.orderBy(F.desc("uses")))
    histogram = (
        word_counts.groupBy("uses").count().withColumn("words", cumulative_words)
    )
    cutoff = histogram.filter(F.col("words") > limit).agg(F.max("uses")).first()[0] or 0
    num_partitions = min(docs.sparkSession.sparkContext.defaultParallelism, _MAX_FILES)
    return (
        word_counts.filter(F.col("uses") > cutoff)
        .select("word")
        .repartition(num_partitions)
    )


def write_lexicon(entries: DataFrame) -> str:
    """Write the ``word`` and ``ids`` columns to shared scratch storage and return the URI."""
    location = Location(
        entries.sparkSession, new_scratch_path(entries.sparkSession, "lexicon")
    )
    entries.select(*LEXICON_SCHEMA.names).write.parquet(location.path)
    return location.uri


def read_lexicon(uri: str) -> pa.Table:
    """Read the output of ``write_lexicon`` from within a task."""
    file_system, directory = FileSystem.from_uri(uri)
    tables = [LEXICON_SCHEMA.empty_table()]
    for entry in file_system.get_file_info(FileSelector(directory)):
        if entry.extension == "parquet":
            with pq.ParquetFile(entry.path, filesystem=file_system) as file:
                tables.append(file.read(use_threads=False).cast(LEXICON_SCHEMA))
    return pa.concat_tables(tables)


def lookup_token_ids(
    vocabulary: pa.Array, lexicon: pa.Table, fallback: Callable[[pa.Array], pa.Array]
) -> tuple[pa.Array, np.ndarray]:
    """Return each word's token ids and a mask of cache misses, which ``fallback`` encodes.

    If the lexicon has duplicate entries for a ``word``, the last one is used.
    """
    vocab_indices = pc.index_in(lexicon["word"], vocabulary).fill_null(-1).to_numpy()
    matched_rows = np.flatnonzero(vocab_indices >= 0)
    entry_indices = np.full(len(vocabulary), -1)
    np.maximum.at(
        entry_indices, vocab_indices[matched_rows], np.arange(len(matched_rows))
    )
    is_missing = entry_indices < 0
    entry_indices[is_missing] = len(matched_rows) + np.arange(is_missing.sum())
    cached_ids = (
        lexicon["ids"]
        .filter(vocab_indices >= 0)
        .cast(pa.list_(pa.int32()))
        .combine_chunks()
    )
    ids = pa.concat_arrays([cached_ids, fallback(vocabulary.filter(is_missing))])
    return ids.take(entry_indices), is_missing
