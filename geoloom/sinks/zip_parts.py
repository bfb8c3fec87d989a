"""Build a single-member zip archive from independently compressed parts.

Byte-aligned deflate streams can be concatenated and their checksums combined. This lets tasks
compress in parallel, and assembling the archive only requires copying bytes.
"""

import zipfile
import zlib
from collections.abc import Iterable, Sequence
from typing import BinaryIO, NamedTuple

COMPRESSION_LEVEL = 1

# An empty final deflate block, and the CRC-32 polynomial in bit-reversed form.
_FINAL_DEFLATE_BLOCK = b"\x03\x00"
_CRC32_POLYNOMIAL = 0xEDB88320


class Part(NamedTuple):
    """A part's content checksum, uncompressed size and written size."""

    crc: int
    content_bytes: int
    size_bytes: int


def write_part(stream: BinaryIO, chunks: Iterable[bytes]) -> Part:
    """Write ``chunks`` as a byte-aligned deflate stream that another part can be appended to."""
    compressor = zlib.compressobj(COMPRESSION_LEVEL, wbits=-zlib.MAX_WBITS)
    crc = content_bytes = 0
    for chunk in chunks:
        stream.write(compressor.compress(chunk))
        crc = zlib.crc32(chunk, crc)
        content_bytes = content_bytes + len(chunk)
    stream.write(compressor.flush(zlib.Z_SYNC_FLUSH))
    return Part(crc, content_bytes, stream.tell())


def write_archive(
    stream: BinaryIO,
    member_name: str,
    parts: Sequence[Part],
    compressed_chunks: Iterable[bytes],
) -> None:
    """Write the archive by concatenating the ``compressed_chunks`` of all ``parts`` in order."""
    member = zipfile.ZipInfo(member_name)
    member.compress_type, member.header_offset, member.CRC = zipfile.ZIP_DEFLATED, 0, 0
    member.file_size = sum(part.content_bytes for part in parts)
    member.compress_size = sum(part.size_bytes for part in parts) + len(
        _FINAL_DEFLATE_BLOCK
    )
    for part in parts:
        member.CRC = _shift_crc(member.CRC, part.content_bytes) ^ part.crc
    stream.write(member.FileHeader())
    stream.writelines(compressed_chunks)
    stream.write(_FINAL_DEFLATE_BLOCK)
    with zipfile.ZipFile(stream, "w") as central_directory:
        central_directory.filelist.append(member)


def _shift_crc(crc: int, byte_count: int) -> int:
    """Shift a CRC past ``byte_count`` appended bytes by multiplying it by x^(8 * byte_count)."""
    power = 1 << 31 - 8
    while byte_count:
        if byte_count & 1:
            crc = _gf2_multiply(crc, power)
        power = _gf2_multiply(power, power)
        byte_count = byte_count >> 1
    return crc


def _gf2_multiply(a: int, b: int) -> int:
    product = 0
    for bit in reversed(range(32)):
        product ^= b * (a >> bit & 1)
        b = b >> 1 ^ _CRC32_POLYNOMIAL * (b & 1)
    return product
