"""Serialize WARC 1.1 records (ISO 28500) and recover valid records from a file."""

import base64
import hashlib
import re
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

from geoloom.llm.gzip_members import GZIP_MAGIC, WINDOW_BYTES, GzipMember

_RECORD_START = re.compile(re.escape(GZIP_MAGIC) + rb"|WARC/1\.[01]\r\n")
_VERSION_LINES = (b"WARC/1.0\r\n", b"WARC/1.1\r\n")
_HEADER_FIELD_PATTERN = re.compile(rb"([\w!#$%&'*+.^`|~-]+):(.*)\r\n")
_BLANK_LINE = b"\r\n\r\n"
_REQUIRED_FIELDS = ("warc-type", "warc-record-id", "warc-date", "content-length")
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")
_READ_CHUNK_BYTES = 1 << 13


class Record(NamedTuple):
    """A valid record. If gzipped, its offset and length refer to the enclosing gzip member."""

    offset: int
    length: int
    fields: dict[str, str]
    http_header: bytes
    payload: bytes


class CorruptRange(NamedTuple):
    """A byte range with no valid record, and the first validation error found in it."""

    offset: int
    length: int
    problem: str


class _CorruptRecordError(Exception):
    pass


def format_sha1_digest(content: bytes) -> str:
    """Return the SHA-1 digest of ``content`` in WARC header format."""
    return f"sha1:{base64.b32encode(hashlib.sha1(content).digest()).decode()}"


def serialize_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record with the non-null ``fields`` plus the length and digest of ``block``."""
    headers = {
        **fields,
        "WARC-Block-Digest": format_sha1_digest(block),
        "Content-Length": len(block),
    }
    lines = (f"{name}: {value}" for name, value in headers.items() if value is not None)
    return (
        _VERSION_LINES[-1]
        + "\r\n".join(lines).encode()
        + _BLANK_LINE
        + block
        + _BLANK_LINE
    )


def recover_records(
    source: BinaryIO, size: int, window_bytes: int = WINDOW_BYTES
) -> Iterator[Record | CorruptRange]:
    """Yield the valid records and corrupt ranges of a plain or gzipped file, in file order.

    A valid record passes its gzip checksum, has a well-formed header, and matches its declared
    length and digests. After an error, scanning resumes at the next gzip member or version line.
    In a corrupt multi-record member, block digests are used in place of the gzip checksum.

    The yielded entries cover every byte. Memory use is limited to one record plus a small multiple
    of ``window_bytes``, so a file compressed as a single gzip member is also streamed.
    """
    position, corrupt_range = 0, None
    while position < size:
        try:
            for entry in _read_at(source, position, size, window_bytes):
                if corrupt_range:
                    yield corrupt_range._replace(
                        length=entry.offset - corrupt_range.offset
                    )
                yield entry
                position, corrupt_range = entry.offset + entry.length, None
        except _CorruptRecordError as error:
            corrupt_range = corrupt_range or CorruptRange(position, 0, str(error))
            position = _find_next_record_offset(source, position + 1, size)
    if corrupt_range:
        yield corrupt_range._replace(length=size - corrupt_range.offset)


def _find_next_record_offset(source: BinaryIO, position: int, size: int) -> int:
    while position < size:
        source.seek(position)
        if match := _RECORD_START.search(
            source.read(_READ_CHUNK_BYTES + len(_VERSION_LINES[0]))
        ):
            return position + match.start()
        position += _READ_CHUNK_BYTES
    return size


def _read_at(
    source: BinaryIO, position: int, size: int, window_bytes: int
) -> Iterator[Record | CorruptRange]:
    """Yield entries at ``position``. A corrupt member yields recoverable entries, then raises."""
    source.seek(position)
    if source.read(len(GZIP_MAGIC)) != GZIP_MAGIC:
        source.seek(position)
        yield _read_record(source, position, size)
        return
    member = GzipMember(source, position, window_bytes)
    if usable_size := (
        _find_last_verified_offset(member) if member.problem else member.size
    ):
        length = member.length_of(usable_size) if member.problem else member.length
        for entry in recover_records(member.open(), usable_size, window_bytes):
            if member.problem and not _has_verifiable_digest(entry):
                yield CorruptRange(position, length, member.problem)
            else:
                yield entry._replace(offset=position, length=length)
    if member.problem or not usable_size:
        raise _CorruptRecordError(member.problem or "empty gzip member")


def _find_last_verified_offset(member: GzipMember) -> int:
    """Return the end offset of the last digest-verified record followed by a version line."""
    content, end = member.open(), 0
    for record in filter(
        _has_verifiable_digest,
        recover_records(content, member.size, member.window_bytes),
    ):
        content.seek(record.offset + record.length)
        if content.read(len(_VERSION_LINES[0])) in _VERSION_LINES:
            end = record.offset + record.length
    return end


def _has_verifiable_digest(entry: Record | CorruptRange) -> bool:
    digest_field = (
        entry.fields.get("warc-block-digest", "") if isinstance(entry, Record) else ""
    )
    return digest_field.lower().partition(":")[0] in _DIGEST_ALGORITHMS


def _read_record(source: BinaryIO, position: int, size: int) -> Record:
    fields = _read_header_fields(source)
    if not re.fullmatch(r"[0-9]{1,18}", fields["content-length"]):
        raise _CorruptRecordError("unreadable length")
    start = source.tell()
    length = int(fields["content-length"])
    end = start + length + len(_BLANK_LINE)
    if end > size:
        raise _CorruptRecordError("truncated record")
    # Check the record terminator first so that a corrupt length cannot trigger a huge read.
    source.seek(start + length)
    if source.read(len(_BLANK_LINE)) != _BLANK_LINE:
        raise _CorruptRecordError("wrong length")
    source.seek(start)
    http_header, payload = b"", source.read(length)
    _check_digest(fields.get("warc-block-digest"), payload, "block")
    if fields.get("content-type", "").startswith("application/http"):
        http_header, _, payload = payload.partition(_BLANK_LINE)
    # The payload digest of a revisit, truncated or chunked record may not match the stored bytes.
    is_complete = fields["warc-type"] != "revisit" and "warc-truncated" not in fields
    if is_complete and b"chunked" not in http_header.lower():
        _check_digest(fields.get("warc-payload-digest"), payload, "payload")
    return Record(position, end - position, fields, http_header, payload)


def _read_header_fields(source: BinaryIO) -> dict[str, str]:
    """Parse the header at the current position, lowercasing field names."""
    if source.read(len(_VERSION_LINES[0])) not in _VERSION_LINES:
        raise _CorruptRecordError("no version line")
    fields, name = {}, None
    while (line := _read_line(source)) != b"\r\n":
        if name and line.startswith((b" ", b"\t")):
            fields[name] += " " + line.strip().decode(errors="replace")
            continue
        if not (match := _HEADER_FIELD_PATTERN.fullmatch(line)):
            raise _CorruptRecordError("malformed header")
        name = match[1].decode().lower()
        # Reject repeated required fields so a truncated header cannot consume the next record's.
        if name in fields and name in _REQUIRED_FIELDS:
            raise _CorruptRecordError("malformed header")
        fields[name] = match[2].strip().decode(errors="replace")
    if not all(name in fields for name in _REQUIRED_FIELDS):
        raise _CorruptRecordError("missing required field")
    return fields


def _read_line(source: BinaryIO) -> bytes:
    """Read a header line of any length. Stop early on NUL bytes, which no valid line contains."""
    chunks = [source.readline(_READ_CHUNK_BYTES)]
    while chunks[-1] and not chunks[-1].endswith(b"\n") and 0 not in chunks[-1]:
        chunks.append(source.readline(_READ_CHUNK_BYTES))
    return b"".join(chunks)


def _check_digest(digest_field: str | None, content: bytes, digest_kind: str) -> None:
    algorithm, _, expected = (digest_field or "").lower().partition(":")
    if algorithm in _DIGEST_ALGORITHMS:
        digest = hashlib.new(algorithm, content).digest()
        base32_digest = base64.b32encode(digest).decode().lower().rstrip("=")
        if expected.rstrip("=") not in (base32_digest, digest.hex()):
            raise _CorruptRecordError(f"wrong {digest_kind} digest")
