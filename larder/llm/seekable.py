"""Read and write the Zstandard seekable format, with one independent frame per document.

    document frames | document ids (skippable frame) | seek table (skippable frame)

The seek table stores each frame's compressed size, uncompressed size and checksum, so readers can
fetch and decompress individual documents. Any Zstandard tool can decompress the whole file.
"""

from __future__ import annotations

import struct
from array import array
from typing import BinaryIO

import numpy as np
import xxhash
import zstandard

from larder.llm.arrays import lengths_to_offsets

# Seekable format magic numbers and checksum flag. The ids frame uses an unused skippable magic.
_IDS_MAGIC = 0x184D2A50
_TABLE_MAGIC = 0x184D2A5E
_FOOTER_MAGIC = 0x8F92EAB1
_HAS_CHECKSUMS = 0x80
_HEADER, _ENTRY, _FOOTER = "<II", "<III", "<IBI"


class CorruptFileError(ValueError):
    """Raised when a file is truncated or a frame fails decompression or checksum validation."""


class FrameWriter:
    """Appends documents to a file. They must be added in ascending id order, nulls first."""

    def __init__(self, file: BinaryIO, level: int = 3) -> None:
        self._file = file
        self._compressor = zstandard.ZstdCompressor(level)
        self._entries, self._unnamed = bytearray(), 0
        self.doc_ids = array("q")
        self.plain_bytes = 0

    def __len__(self) -> int:
        return self._unnamed + len(self.doc_ids)

    def add(self, doc_id: int | None, content: bytes) -> None:
        if doc_id is None:
            self._unnamed += 1
        else:
            self.doc_ids.append(doc_id)
        self._write(self._compressor.compress(content), content)

    def finish(self) -> None:
        """Write the ids and the seek table. Must be called before the file can be read."""
        id_bytes = np.array(self.doc_ids, "<i8").tobytes()
        compressed_ids = zstandard.ZstdCompressor(write_checksum=True).compress(
            id_bytes
        )
        self._write(_skippable_frame(_IDS_MAGIC, compressed_ids), b"")
        footer = struct.pack(_FOOTER, len(self) + 1, _HAS_CHECKSUMS, _FOOTER_MAGIC)
        self._file.write(_skippable_frame(_TABLE_MAGIC, self._entries + footer))

    def _write(self, frame: bytes, content: bytes) -> None:
        self._file.write(frame)
        self._entries += struct.pack(
            _ENTRY, len(frame), len(content), _checksum(content)
        )
        self.plain_bytes += len(content)


class FrameReader:
    """Reads documents by frame index. The first ``unnamed`` documents have null ids."""

    def __init__(self, file: BinaryIO) -> None:
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        compressed_sizes, uncompressed_sizes, self._checksums = self._seek_table().T
        self._starts = lengths_to_offsets(compressed_sizes)
        self.plain_starts = lengths_to_offsets(uncompressed_sizes[:-1])
        compressed_ids = self._frame(len(self))[struct.calcsize(_HEADER) :]
        self.doc_ids = np.frombuffer(self._decompress(compressed_ids), "<i8")
        self.unnamed = len(self) - len(self.doc_ids)

    def __len__(self) -> int:
        return len(self.plain_starts) - 1

    def read(self, index: int) -> bytes:
        content = self._decompress(self._frame(index))
        if _checksum(content) != self._checksums[index]:
            raise CorruptFileError(f"Frame {index} doesn't match its checksum.")
        return content

    def _seek_table(self) -> np.ndarray:
        footer_offset = self._file.seek(0, 2) - struct.calcsize(_FOOTER)
        if footer_offset >= 0:
            self._file.seek(footer_offset)
            n_frames, flags, magic = struct.unpack(_FOOTER, self._file.read())
            table_size = n_frames * struct.calcsize(_ENTRY)
            if (flags, magic) == (
                _HAS_CHECKSUMS,
                _FOOTER_MAGIC,
            ) and 0 < table_size <= footer_offset:
                self._file.seek(footer_offset - table_size)
                return np.frombuffer(self._file.read(table_size), "<u4").reshape(
                    n_frames, -1
                )
        raise CorruptFileError("The file doesn't end in a seek table.")

    def _frame(self, index: int) -> bytes:
        start, end = self._starts[index : index + 2].tolist()
        self._file.seek(start)
        return self._file.read(end - start)

    def _decompress(self, frame: bytes) -> bytes:
        try:
            return self._decompressor.decompress(frame)
        except zstandard.ZstdError as error:
            raise CorruptFileError(f"A frame can't be decompressed: {error}") from error


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF


def _skippable_frame(magic: int, content: bytes) -> bytes:
    return struct.pack(_HEADER, magic, len(content)) + content
