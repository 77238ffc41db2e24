"""Random access to plain or gzipped files, with bounded memory use and recovery from corrupt data."""

import io
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from typing import BinaryIO

from pyarrow.fs import FileSystem

_GZIP_MAGIC = b"\x1f\x8b\x08"
_SCAN_BUFFER_BYTES = 1 << 12
_READ_BYTES = 1 << 16
_PIECE_BYTES = 1 << 20
_WINDOW_BYTES = 16 << 20


class ArchiveReader:
    """Random-access reader for a file's decompressed bytes.

    The last few megabytes are buffered. Reading from an earlier offset re-reads the file from the start.

    Attributes:
        breaks: Offsets encountered so far where bytes are missing because the compressed data is corrupt.
    """

    def __init__(self, uri: str) -> None:
        self._uri = uri
        self._length = float("inf")
        self._rewind()

    def read(self, start: int, size: int) -> bytes:
        """Read `size` bytes from offset `start`, or fewer at EOF."""
        end = start + size
        if not size or start >= self._length or not self._hold(start, end):
            return b""
        first_index = bisect_right(self._starts, start) - 1
        chunk_start = self._starts[first_index]
        if end <= self._starts[first_index + 1]:
            return self._held[first_index][start - chunk_start : end - chunk_start]
        chunk_slice = slice(first_index, bisect_left(self._starts, end))
        chunks = zip(self._starts[chunk_slice], self._held[chunk_slice])
        return b"".join(
            chunk[max(0, start - chunk_start) : end - chunk_start]
            for chunk_start, chunk in chunks
        )

    def find(self, marker: bytes, start: int, end: float = float("inf")) -> int | None:
        """Return the offset of the first `marker` fully contained in [start, end), or None if not found."""
        while start + len(marker) <= end and self._hold(start, start + 1):
            if (
                index := self.read(
                    start, min(_SCAN_BUFFER_BYTES + len(marker), end - start)
                ).find(marker)
            ) >= 0:
                return start + index
            start += _SCAN_BUFFER_BYTES
        return None

    def breaks_within(self, start: int, end: int) -> bool:
        """Check whether corruption left a gap strictly between `start` and `end`."""
        index = bisect_right(self.breaks, start)
        return index < len(self.breaks) and self.breaks[index] < end

    def _rewind(self) -> None:
        # Store chunks separately to avoid repeatedly copying a single sliding buffer.
        # `_starts` holds the start offset of each buffered chunk, followed by the end offset of the last one.
        self._pieces, self._held, self._starts = (
            _iter_decompressed_chunks(self._uri),
            [],
            [0],
        )
        self.breaks: list[int] = []

    def _hold(self, start: int, end: int) -> bool:
        """Buffer the bytes in [start, end), stopping at EOF. Return False if `start` is at or past EOF."""
        if start < self._starts[0]:
            self._rewind()
        while self._starts[-1] < end and self._extend(start):
            pass
        return start < self._starts[-1]

    def _extend(self, retain_from: int) -> bool:
        buffer_end = self._starts[-1]
        evict_count = (
            bisect_right(self._starts, min(buffer_end - _WINDOW_BYTES, retain_from)) - 1
        )
        if evict_count > 0:
            del self._held[:evict_count], self._starts[:evict_count]
        for chunk in self._pieces:
            if chunk is None:
                self.breaks.append(buffer_end)
            elif chunk:
                self._held.append(chunk)
                self._starts.append(buffer_end + len(chunk))
                return True
        self._length = buffer_end
        return False


def _iter_decompressed_chunks(uri: str) -> Iterator[bytes | None]:
    """Yield decompressed chunks of bounded size. On a corrupt gzip member, yield None and skip to the next member."""
    filesystem, path = FileSystem.from_uri(uri)
    with filesystem.open_input_file(path) as file:
        stream = io.BufferedReader(file, _PIECE_BYTES)
        size = file.size()
        while (start := stream.tell()) < size:
            try:
                yield from (
                    _decompress_member(stream)
                    if path.lower().endswith(".gz")
                    else [stream.read(_PIECE_BYTES)]
                )
            except zlib.error:
                yield None
                _seek_next_member(stream, start + 1)


def _decompress_member(stream: BinaryIO) -> Iterator[bytes]:
    decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
    while not decompressor.eof:
        compressed = decompressor.unconsumed_tail or stream.read(_READ_BYTES)
        if (
            not (chunk := decompressor.decompress(compressed, _PIECE_BYTES))
            and not compressed
        ):
            raise zlib.error("the file ends within a gzip member")
        yield chunk
    stream.seek(-len(decompressor.unused_data), io.SEEK_CUR)


def _seek_next_member(stream: BinaryIO, offset: int) -> None:
    """Seek to the first gzip magic bytes at or after `offset`, or to EOF if there are none."""
    stream.seek(offset)
    buffer = b""
    while chunk := stream.read(_READ_BYTES):
        buffer = buffer[-len(_GZIP_MAGIC) :] + chunk
        if (index := buffer.find(_GZIP_MAGIC)) >= 0:
            stream.seek(index - len(buffer), io.SEEK_CUR)
            return
