"""Write pages to WARC archives and read them back, recovering from corrupt records."""

import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from io import BufferedReader
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct
from pyspark.sql.pandas.types import from_arrow_schema

from geoloom.llm.groups import with_group_extreme
from geoloom.llm.warc_records import (
    CorruptRange,
    Record,
    serialize_record,
    recover_records,
    format_sha1_digest,
)
from geoloom.session import BATCH_BYTES, limit_arrow_batch_size
from geoloom.storage.files import Folder, resolve_file_system, whole_file
from geoloom.storage.scratch import materialize

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_HTTP_LENGTH = re.compile(rb"(?im)^content-length:\s*([0-9]{1,18})\s*$")
_NOT_IN_ADDRESS = re.compile(r"[\x00-\x20\x7f]")
_ENTRY_BYTES = 512
_ENTRY = pa.schema(
    {
        "file_path": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "problem": pa.string(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "captured_at": pa.string(),
        "url": pa.string(),
        "page_id": pa.int64(),
        "refers_to_record": pa.string(),
        "refers_to": pa.int64(),
        "payload_digest": pa.string(),
        "payload_bytes": pa.int64(),
        "http_header": pa.binary(),
        "payload": pa.binary(),
    }
)


def write_warc(
    pages: DataFrame,
    folder: str,
    *,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    compressed: bool = True,
    file_bytes: int = 1 << 30,
) -> DataFrame:
    """Write one record per row of ``pages (page_id, url, html)`` to a new or empty ``folder``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the highest ``page_id`` is stored
    as a response record and the others as revisit records that refer to it. If ``compressed`` is
    set, each record is a separate gzip member. Task retries are idempotent. Returns a row per file.

    Null HTML becomes an empty payload and a null URL becomes ``about:blank``; spaces and control
    characters in URLs are percent-encoded. Null ids rank lowest. Duplicate rows each get a record
    of the same type. Other columns are ignored, and empty input produces no files.
    """
    target = Folder(pages.sparkSession, folder)
    if target.glob("*"):
        raise FileExistsError(f"{target.path} is not empty")
    limit_arrow_batch_size(pages.sparkSession)
    normalised_pages = pages.selectExpr(
        "bigint(page_id) AS page_id",
        "coalesce(make_valid_utf8(url), 'about:blank') AS url",
        "binary(coalesce(html, '')) AS payload",
        "unhex(sha2(coalesce(html, ''), 256)) AS content",
    )
    page_key = struct("page_id", "url")
    is_revisit = (
        f"length(payload) >= {min_revisit_bytes} AND original <> struct(page_id, url)"
    )
    records = (
        with_group_extreme(
            normalised_pages, "content", "page_id", F.max, page_key, "original"
        )
        .withColumn("original", expr(f"if({is_revisit}, original, NULL)"))
        .sortWithinPartitions("page_id", "url", "content")
    )
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    write_partition = partial(_write_files, target.path, date, compressed, file_bytes)
    return materialize(
        records.mapInArrow(
            write_partition, "file_path string, records long, size_bytes long"
        )
    )


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Read all valid records and corrupt byte ranges from ``*.warc`` and ``*.warc.gz`` files.

    Each row has ``file_path``, ``offset`` and ``length``. For a corrupt range, ``problem`` names
    the failed check and all other columns are null; for a valid record, ``problem`` is null.
    ``payload_bytes`` and ``payload_digest`` describe the full payload even for a revisit record,
    whose own ``payload`` is empty. ``page_id`` and ``refers_to`` are null in third-party archives.

    Each task streams one file at a time. A missing or empty folder produces an empty DataFrame.
    """
    source = Folder(spark, folder)
    schema = from_arrow_schema(_ENTRY)
    if not source.exists(""):
        return spark.createDataFrame([], schema)
    files = spark.read.load(
        source.path,
        "binaryFile",
        pathGlobFilter="*.{warc,warc.gz}",
        recursiveFileLookup=True,
    )
    return files.select("path").mapInArrow(_read_files, schema)


def salvage_warc(spark: SparkSession, folder: str, target: str) -> DataFrame:
    """Convert archives to Parquet in a single pass and return the corrupt byte ranges.

    Valid records go to the ``entry=record`` partition of the new folder ``target``, and corrupt
    ranges go to ``entry=gap``.
    """
    entries = read_warc(spark, folder).selectExpr(
        "*", "nvl2(problem, 'gap', 'record') AS entry"
    )
    entries.write.parquet(target, partitionBy="entry")
    corrupt_ranges = (
        spark.read.schema(entries.schema).parquet(target).where("entry = 'gap'")
    )
    return corrupt_ranges.select("file_path", "offset", "length", "problem")


def _write_files(
    folder: str,
    date: str,
    compressed: bool,
    file_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    records = (
        _render_page_record(page, date)
        for batch in batches
        for page in batch.to_pylist()
    )
    if compressed:
        records = (zlib.compress(record, 1, wbits=31) for record in records)
    extension = "warc.gz" if compressed else "warc"
    for file_no, first_record in enumerate(records):
        file_path = f"{folder}/part-{TaskContext.get().partitionId():08d}-{file_no:05d}.{extension}"
        with whole_file(file_path) as stream:
            size, count = stream.write(first_record), 1
            while size < file_bytes and (record := next(records, None)):
                size, count = size + stream.write(record), count + 1
        yield pa.record_batch(
            {"file_path": [file_path], "records": [count], "size_bytes": [size]}
        )


def _render_page_record(page: dict, date: str) -> bytes:
    payload = page["payload"]
    original = page["original"]
    digest = format_sha1_digest(payload)
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page, date, digest),
        "WARC-Date": date,
        "WARC-Target-URI": _escape_page_url(page),
        "WARC-Payload-Digest": digest,
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original, date, digest),
            "WARC-Refers-To-Target-URI": _escape_page_url(original),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original["page_id"],
        }
    block = _HTTP_HEADER % len(payload) + (b"" if original else payload)
    return serialize_record(fields, block)


def _escape_page_url(page: dict) -> str:
    return _NOT_IN_ADDRESS.sub(lambda match: quote(match[0]), page["url"])


def _record_id(page: dict, date: str, digest: str) -> str:
    name = f"{page['url']} {page['page_id']} {date} {digest}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for file_uri in (
        unquote(path) for batch in batches for path in batch["path"].to_pylist()
    ):
        file_system, path = resolve_file_system(file_uri)
        with file_system.open_input_file(path) as source:
            for entry in recover_records(
                BufferedReader(source, 1 << 20), source.size()
            ):
                rows.append(_entry_to_row(entry) | {"file_path": file_uri})
                buffered_bytes += _ENTRY_BYTES + len(rows[-1].get("payload", b""))
                if buffered_bytes >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _ENTRY)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _ENTRY)


def _entry_to_row(entry: Record | CorruptRange) -> dict:
    if isinstance(entry, CorruptRange):
        return entry._asdict()
    fields = entry.fields
    payload_bytes = len(entry.payload)
    if fields["warc-type"] == "revisit":
        length_match = _HTTP_LENGTH.search(entry.http_header)
        payload_bytes = int(length_match[1]) if length_match else None
    return entry._asdict() | {
        "record_type": fields["warc-type"],
        "record_id": fields["warc-record-id"],
        "captured_at": fields["warc-date"],
        "url": fields.get("warc-target-uri"),
        "page_id": _parse_page_id(fields.get("page-id", "")),
        "refers_to_record": fields.get("warc-refers-to"),
        "refers_to": _parse_page_id(fields.get("refers-to-page-id", "")),
        "payload_digest": fields.get("warc-payload-digest"),
        "payload_bytes": payload_bytes,
    }


def _parse_page_id(text: str) -> int | None:
    is_int64 = re.fullmatch(r"-?[0-9]{1,19}", text) and -(2**63) <= int(text) < 2**63
    return int(text) if is_int64 else None
