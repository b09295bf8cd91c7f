"""Storage for token ids in compressed binary shards, with random access by document.

A store is a directory of seekable Zstandard files and a Parquet manifest. Each task attempt writes
to a unique file name, and readers only see files listed in the manifest. Spark commits the manifest
last, so executor failures and task retries cannot leave a store partially written.
"""

from __future__ import annotations

import io
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from larder.llm.arrays import to_binary_array, lengths_to_offsets, concat_ranges
from larder.llm.encoders import TextEncoder, WordEncoder
from larder.llm.seekable import FrameReader, FrameWriter
from larder.llm.tables import range_boundaries, range_index
from larder.llm.texts import stream_texts
from larder.settings import get_shuffle_partitions
from larder.sources.storage import Location

_SHARDS_SCHEMA = (
    "shard int, file string, first_doc_id bigint, last_doc_id bigint, "
    "n_documents bigint, n_tokens bigint, id_bytes int"
)
_DOCUMENTS_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
_BUFFER_BYTES = 1 << 20
_BATCH_BYTES = 4 << 20


@dataclass(frozen=True)
class PackedTokens:
    """Tokenized documents, as ``rows`` with ``doc_id`` and ``ids`` columns.

    ``ids`` packs the token ids as little-endian unsigned integers of ``id_bytes`` bytes each.
    """

    rows: DataFrame
    id_bytes: int


def tokenize(
    docs: DataFrame, tokenizer_file: str, end_id: int, by_word: bool = False
) -> PackedTokens:
    """Tokenize each document and append ``end_id``. Null or empty text yields only ``end_id``.

    ``by_word`` selects the faster ``WordEncoder``, which is not compatible with every tokenizer.
    """
    tokenizer = Tokenizer.from_file(tokenizer_file)
    encoder = WordEncoder(tokenizer) if by_word else TextEncoder(tokenizer)
    id_bytes = 2 if max(end_id, *tokenizer.get_vocab().values()) < 1 << 16 else 4

    def encode_batch(texts: pa.Array) -> pa.Array:
        token_ids, offsets = encoder.encode(texts)
        terminated_ids = np.insert(
            token_ids.astype(f"<u{id_bytes}"), offsets[1:], end_id
        )
        return to_binary_array(terminated_ids, offsets + np.arange(len(offsets)))

    packed_ids = stream_texts("text", encode_batch, "binary").alias("ids")
    return PackedTokens(
        docs.select(F.col("doc_id").cast("bigint"), packed_ids), id_bytes
    )


@dataclass(frozen=True)
class TokenStore:
    """A token store in ``folder``, which must be accessible to Spark and PyArrow on all executors."""

    spark: SparkSession
    folder: str

    def write(self, tokens: PackedTokens, shards: int | None = None) -> TokenStore:
        """Write all rows, sorted by ``doc_id``, to at most ``shards`` files. Never overwrites.

        Null ids sort first. Rows with duplicate ids are all kept, ordered by their token bytes.
        """
        root, id_bytes = self._root.uri, tokens.id_bytes
        boundaries = range_boundaries(
            tokens.rows, "doc_id", shards or get_shuffle_partitions(self.spark)
        )

        def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for shard, rows in groupby(_rows(batches), itemgetter(0)):
                yield _write_shard(root, shard, (row[1:] for row in rows), id_bytes)

        self._root.make_folder()
        manifest = (
            tokens.rows.select(
                range_index(F.col("doc_id"), boundaries).alias("shard"), "doc_id", "ids"
            )
            .repartitionById(len(boundaries) + 1, "shard")
            .sortWithinPartitions("doc_id", "ids")
            .mapInArrow(write_shards, _SHARDS_SCHEMA)
        )
        token_offset = F.sum("n_tokens").over(Window.orderBy("shard")) - F.col(
            "n_tokens"
        )
        manifest.withColumn("start", token_offset).write.parquet(
            (self._root / "manifest").path
        )
        return self

    def manifest(self) -> DataFrame:
        """Read the manifest: one row per shard with its id range, counts and token offset."""
        return self.spark.read.parquet((self._root / "manifest").path)

    def read(self, requested_ids: DataFrame | None = None) -> DataFrame:
        """Read all documents, or those whose ``doc_id`` is in ``requested_ids``, verifying checksums.

        ``start`` is the document's token offset within the whole store. ``ids`` holds its
        ``n_tokens`` token ids as little-endian uint32 values, regardless of the stored width.
        """
        root, manifest = self._root.uri, self.manifest()
        if requested_ids is None:
            requests = manifest.withColumn("doc_id", F.lit(None).cast("bigint"))
        else:
            requests = self._locate(requested_ids)

        def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for (file, start, id_bytes), rows in groupby(
                    _rows([batch]), itemgetter(0, 1, 2)
                ):
                    doc_ids = [row[3] for row in rows if row[3] is not None]
                    yield from _read_shard(
                        f"{root}/{file}", start, id_bytes, doc_ids or None
                    )

        return (
            requests.repartitionById(max(manifest.count(), 1), "shard")
            .sortWithinPartitions("shard", "doc_id")
            .select("file", "start", "id_bytes", "doc_id")
            .mapInArrow(read_shards, _DOCUMENTS_SCHEMA)
        )

    def _locate(self, requested_ids: DataFrame) -> DataFrame:
        """Join each requested id to the manifest row of the shard whose id range contains it."""
        manifest = self.manifest().filter(F.col("first_doc_id").isNotNull())
        boundaries = sorted(manifest.select("first_doc_id").toArrow()[0].to_pylist())
        doc_ids = requested_ids.select(F.col("doc_id").cast("bigint")).distinct()
        return (
            doc_ids.withColumn("place", range_index(F.col("doc_id"), boundaries))
            .join(
                manifest.withColumn(
                    "place", range_index(F.col("first_doc_id"), boundaries)
                ),
                "place",
            )
            .filter(F.col("doc_id") <= F.col("last_doc_id"))
        )

    @property
    def _root(self) -> Location:
        return Location(self.spark, self.folder)


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _write_shard(
    root: str, shard: int, documents: Iterable[tuple[int | None, bytes]], id_bytes: int
) -> pa.RecordBatch:
    name = f"shard-{shard:06d}-{uuid.uuid4().hex}.zst"
    file_system, path = FileSystem.from_uri(f"{root}/{name}")
    with file_system.open_output_stream(path, None, _BUFFER_BYTES) as file:
        writer = FrameWriter(file)
        for doc_id, ids in documents:
            writer.add(doc_id, ids)
        writer.finish()
    doc_ids = writer.doc_ids or [None]
    manifest_row = {
        "shard": pa.array([shard], pa.int32()),
        "file": [name],
        "first_doc_id": pa.array([doc_ids[0]], pa.int64()),
        "last_doc_id": pa.array([doc_ids[-1]], pa.int64()),
        "n_documents": [len(writer)],
        "n_tokens": [writer.plain_bytes // id_bytes],
        "id_bytes": pa.array([id_bytes], pa.int32()),
    }
    return pa.record_batch(manifest_row)


def _read_shard(
    uri: str, token_offset: int, id_bytes: int, doc_ids: list[int] | None
) -> Iterator[pa.RecordBatch]:
    file_system, path = FileSystem.from_uri(uri)
    with file_system.open_input_file(path) as file:
        if doc_ids is None:
            reader = FrameReader(io.BufferedReader(file, _BUFFER_BYTES))
            frame_indices = np.arange(len(reader))
        else:
            reader = FrameReader(file)
            starts, ends = (
                reader.doc_ids.searchsorted(doc_ids, side) for side in ("left", "right")
            )
            frame_indices = concat_ranges(starts, ends - starts) + reader.unnamed
        all_ids = pa.concat_arrays(
            [pa.nulls(reader.unnamed, pa.int64()), pa.array(reader.doc_ids)]
        )
        sizes = np.diff(reader.plain_starts)
        split_indices = (
            np.flatnonzero(np.diff(sizes[frame_indices].cumsum() // _BATCH_BYTES)) + 1
        )
        for batch in np.split(frame_indices, split_indices):
            ids = np.frombuffer(
                b"".join(map(reader.read, batch.tolist())), f"<u{id_bytes}"
            )
            columns = {
                "doc_id": all_ids.take(batch),
                "start": token_offset + reader.plain_starts[batch] // id_bytes,
                "n_tokens": sizes[batch] // id_bytes,
                "ids": to_binary_array(
                    ids.astype("<u4"), lengths_to_offsets(sizes[batch] // id_bytes)
                ),
            }
            yield pa.record_batch(columns)
