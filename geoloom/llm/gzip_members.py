"""Read a single gzip member in bounded memory, regardless of its decompressed size."""

import zlib
from functools import lru_cache
from io import SEEK_SET, BufferedReader, BytesIO, RawIOBase
from typing import BinaryIO

GZIP_MAGIC = b"\x1f\x8b\x08"
WINDOW_BYTES = 16 << 20

_READ_BYTES = 1 << 13


class GzipMember:
    """The gzip member at ``offset``, decompressed once up to its end or the first error.

    ``length`` and ``size`` are the compressed and decompressed byte counts of the readable portion,
    and ``problem`` describes the error, if any. Each window is stored only as a checkpoint of the
    decompressor state at its start (tens of kilobytes), from which it can be decompressed again.
    """

    def __init__(self, source: BinaryIO, offset: int, window_bytes: int = WINDOW_BYTES):
        self._source = source
        self._offset = offset
        self.window_bytes = window_bytes
        self._starts = []
        self.size = 0
        self.problem = None
        decompressor = zlib.decompressobj(wbits=31)
        position = offset
        while not (decompressor.eof or self.problem):
            self._starts.append((decompressor.copy(), position))
            self._last_window, position, self.problem = self._inflate(
                decompressor, position, window_bytes
            )
            self.size += len(self._last_window)
        self.length = position - offset

    def open(self) -> BinaryIO:
        """Open the decompressed content as a seekable file object."""
        if len(self._starts) == 1:
            return BytesIO(self._last_window)
        return BufferedReader(_WindowCache(self))

    def window(self, index: int) -> bytes:
        """Decompress and return the window at ``index``."""
        decompressor, position = self._starts[index]
        return self._inflate(decompressor.copy(), position, self.window_bytes)[0]

    def length_of(self, content_bytes: int) -> int:
        """Return the compressed length of the first ``content_bytes`` (must be below ``size``)."""
        index, remainder = divmod(content_bytes, self.window_bytes)
        decompressor, position = self._starts[index]
        return self._inflate(decompressor.copy(), position, remainder)[1] - self._offset

    def _inflate(
        self, decompressor, position: int, remaining: int
    ) -> tuple[bytes, int, str | None]:
        """Decompress up to ``remaining`` bytes; return the data, next file offset and any error."""
        parts, error = [], None
        while remaining and not (decompressor.eof or error):
            self._source.seek(position)
            chunk = self._source.read(_READ_BYTES)
            try:
                part = decompressor.decompress(chunk, remaining)
            except zlib.error:
                return b"".join(parts), position, "corrupt gzip member"
            if not (chunk or part or decompressor.eof):
                error = "truncated gzip member"
            parts.append(part)
            remaining -= len(part)
            position += len(chunk) - len(
                decompressor.unused_data or decompressor.unconsumed_tail
            )
        return b"".join(parts), position, error


class _WindowCache(RawIOBase):
    """A seekable stream of a member's decompressed content, with a two-window LRU cache."""

    def __init__(self, member: GzipMember):
        self._member = member
        self._window = lru_cache(2)(member.window)
        self._position = 0

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = SEEK_SET) -> int:
        self._position = offset + (0, self._position, self._member.size)[whence]
        return self._position

    def readinto(self, buffer) -> int:
        if self._position >= self._member.size:
            return 0
        index, start = divmod(self._position, self._member.window_bytes)
        part = self._window(index)[start : start + len(buffer)]
        buffer[: len(part)] = part
        self._position += len(part)
        return len(part)
