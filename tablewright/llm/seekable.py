"""Read and write the Zstandard seekable format: independent frames followed by a seek table of their sizes.

The seek table is a skippable frame, so any Zstandard tool can decompress the whole file.
"""

import struct
from itertools import accumulate
from typing import BinaryIO

import pyarrow as pa
import xxhash
import zstandard

# Magic numbers and layouts from the format's specification.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_CHECKSUM_FLAG = 0x80
_TABLE_HEADER = struct.Struct("<II")  # magic, table size
_ENTRY = struct.Struct("<III")  # compressed size, decompressed size, checksum
_ENTRY_WITHOUT_CHECKSUM = struct.Struct("<II")
_TABLE_FOOTER = struct.Struct("<IBI")  # number of frames, flags, magic


class SeekableWriter:
    """Buffers records into frames of about ``frame_bytes``. Records are never split across frames."""

    def __init__(self, sink: BinaryIO, frame_bytes: int, level: int = 3) -> None:
        self.packed_bytes = 0
        self._sink, self._frame_bytes = sink, frame_bytes
        self._compressor = zstandard.ZstdCompressor(level)
        self._open_frame = bytearray()
        self._entries: list[bytes] = []

    def append(self, record: bytes) -> tuple[int, int]:
        """Append a record and return its frame index and its offset in the decompressed frame."""
        location = len(self._entries), len(self._open_frame)
        self._open_frame += record
        if len(self._open_frame) >= self._frame_bytes:
            self._end_frame()
        return location

    def finish(self) -> None:
        """Flush the last frame and write the seek table."""
        if self._open_frame:
            self._end_frame()
        seek_table = b"".join(self._entries) + _TABLE_FOOTER.pack(
            len(self._entries), _CHECKSUM_FLAG, _SEEKABLE_MAGIC
        )
        self._sink.write(
            _TABLE_HEADER.pack(_SKIPPABLE_MAGIC, len(seek_table)) + seek_table
        )

    def _end_frame(self) -> None:
        compressed = self._compressor.compress(self._open_frame)
        self._sink.write(compressed)
        self._entries.append(
            _ENTRY.pack(
                len(compressed), len(self._open_frame), _checksum(self._open_frame)
            )
        )
        self.packed_bytes += len(compressed)
        self._open_frame = bytearray()


class SeekableReader:
    """Provides random access to the individual frames of a file."""

    def __init__(self, file: pa.NativeFile) -> None:
        footer_start = file.size() - _TABLE_FOOTER.size
        footer = (
            file.read_at(_TABLE_FOOTER.size, footer_start)
            if footer_start > 0
            else bytes(_TABLE_FOOTER.size)
        )
        self.frames, flags, magic = _TABLE_FOOTER.unpack(footer)
        if magic != _SEEKABLE_MAGIC:
            raise ValueError("the file does not end with a seek table")
        entry_struct = _ENTRY if flags & _CHECKSUM_FLAG else _ENTRY_WITHOUT_CHECKSUM
        table_bytes = self.frames * entry_struct.size
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        self._entries = list(
            entry_struct.iter_unpack(
                file.read_at(table_bytes, footer_start - table_bytes)
            )
        )
        self._starts = list(
            accumulate(
                (compressed_size for compressed_size, *_ in self._entries), initial=0
            )
        )

    def frame(self, index: int) -> bytes:
        """Return a frame's decompressed content, verified against the seek table."""
        compressed_size, decompressed_size, *checksum = self._entries[index]
        compressed = self._file.read_at(compressed_size, self._starts[index])
        content = self._decompressor.decompress(
            compressed, max_output_size=decompressed_size
        )
        if len(content) != decompressed_size or checksum not in (
            [],
            [_checksum(content)],
        ):
            raise ValueError(f"frame {index} does not match the seek table")
        return content


def _checksum(content: bytes | bytearray) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF
