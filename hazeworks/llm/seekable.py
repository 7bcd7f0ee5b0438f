"""Reader and writer for the Zstandard seekable format.

A file consists of independent frames followed by a skippable frame containing the seek table of
frame sizes. Any Zstandard decoder can read it sequentially, and the seek table allows random access
to individual frames.
"""

import os
import struct
from itertools import accumulate
from typing import BinaryIO

import zstandard

# Magic numbers and struct layouts from the format specification.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_HEADER = "<II"
_ENTRY = "<II"
_ENTRY_WITH_CHECKSUM = "<II4x"
_FOOTER = "<IBI"
_CHECKSUM_FLAG = 0x80


class SeekableWriter:
    """Writes records in frames of about `frame_bytes`. Records are never split across frames."""

    def __init__(self, sink: BinaryIO, frame_bytes: int, level: int = 3):
        self._sink, self._frame_bytes = sink, frame_bytes
        self._compressor = zstandard.ZstdCompressor(level, write_checksum=True)
        self._pending = bytearray()
        self._entries: list[bytes] = []

    def append(self, record: bytes) -> tuple[int, int]:
        """Append a record and return its frame index and offset within the decompressed frame."""
        if len(self._pending) + len(record) > self._frame_bytes:
            self._end_frame()
        location = len(self._entries), len(self._pending)
        self._pending += record
        return location

    def finish(self) -> None:
        """Write the last frame and the seek table."""
        self._end_frame()
        footer = struct.pack(_FOOTER, len(self._entries), 0, _SEEKABLE_MAGIC)
        seek_table = b"".join(self._entries) + footer
        self._sink.write(
            struct.pack(_HEADER, _SKIPPABLE_MAGIC, len(seek_table)) + seek_table
        )

    def _end_frame(self) -> None:
        if self._pending:
            frame = self._compressor.compress(self._pending)
            self._sink.write(frame)
            self._entries.append(struct.pack(_ENTRY, len(frame), len(self._pending)))
            self._pending.clear()


class SeekableReader:
    """Reads byte ranges from individual frames, caching the last decompressed frame."""

    def __init__(self, source: BinaryIO):
        self._source = source
        self._decompressor = zstandard.ZstdDecompressor()
        footer_size = struct.calcsize(_FOOTER)
        table_end = source.seek(0, os.SEEK_END) - footer_size
        footer = self._bytes(max(table_end, 0), footer_size).rjust(footer_size)
        num_frames, flags, magic = struct.unpack(_FOOTER, footer)
        if magic != _SEEKABLE_MAGIC:
            raise ValueError("The file has no seek table. It may have been cut short.")
        entry_format = _ENTRY_WITH_CHECKSUM if flags & _CHECKSUM_FLAG else _ENTRY
        table_size = num_frames * struct.calcsize(entry_format)
        entries = struct.iter_unpack(
            entry_format, self._bytes(table_end - table_size, table_size)
        )
        self._starts = list(
            accumulate((frame_size for frame_size, _ in entries), initial=0)
        )
        self._latest, self._content = -1, b""

    @property
    def frames(self) -> int:
        return len(self._starts) - 1

    def read(self, frame_index: int, offset: int, length: int) -> bytes:
        if frame_index != self._latest:
            start, end = self._starts[frame_index : frame_index + 2]
            self._content = self._decompressor.decompress(
                self._bytes(start, end - start)
            )
            self._latest = frame_index
        return self._content[offset : offset + length]

    def _bytes(self, start: int, length: int) -> bytes:
        self._source.seek(start)
        return self._source.read(length)
