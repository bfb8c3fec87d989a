"""Extract zip and tar archives in parallel, detecting each archive's format from its content.

Any decoding error is treated as corruption and reported for that archive alone. Only storage
errors are raised, so that Spark retries the task.
"""

import bz2
import gzip
import io
import lzma
import tarfile
import zipfile
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager, suppress
from functools import partial
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, when
from pyspark.sql.pandas.types import from_arrow_schema

from geoloom.operators.ordering import repartition_for_fanout
from geoloom.storage.files import COPY_BYTES, resolve_file_system, whole_file
from geoloom.storage.scratch import materialize, new_scratch_path

_ZIP_STARTS = (b"PK\x03\x04", b"PK\x05\x06")
_ZIP_DIRECTORY_ENTRY = b"PK\x01\x02"
_COMPRESSIONS = {b"\x1f\x8b": gzip.open, b"BZh": bz2.open, b"\xfd7zXZ": lzma.open}

# Sentinel for the work item that covers a whole tar or folder, or a zip's unrequested members.
_REST = ""

_MEMBER = pa.schema(
    dict.fromkeys(("name", "member", "path", "problem"), pa.string())
    | {"size": pa.int64()}
)

type _Entries = Iterator[tuple[str | None, Iterator[bytes]]]


class _CorruptArchiveError(Exception):
    """Raised when an archive cannot be fully decoded."""


class _StorageReadError(Exception):
    """A storage read failed. Not an ``OSError``, which decoders would treat as corruption."""


def extract_archives(uploads_df: DataFrame, members: Sequence[str]) -> DataFrame:
    """Resolve the ``members`` of archives and folders ``(name, path, is_file)`` to plain files.

    Returns the file's ``path`` and ``size`` for each ``name`` and ``member``. If several entries
    share a name, the shallowest is used. A corrupt archive produces additional rows with a
    ``problem``, even if only unrequested members are affected.

    Each requested zip member is a separate work item. A tar stream can only be read sequentially,
    so one task processes all of it. Members are streamed to the shared scratch folder. Paths inside
    an archive are used only for matching, never as output paths.
    """
    work_members = when(col("is_file"), lit([_REST, *members])).otherwise(lit([_REST]))
    work_df = uploads_df.select(
        "name", "path", "is_file", explode(work_members).alias("member")
    )
    extract_fn = partial(
        _extract_partition,
        members,
        new_scratch_path(uploads_df.sparkSession, "unpacked"),
    )
    return materialize(
        repartition_for_fanout(work_df, work_df.columns).mapInArrow(
            extract_fn, from_arrow_schema(_MEMBER)
        )
    )


def decompress(files_df: DataFrame) -> DataFrame:
    """Decompress files ``(name, path, size)`` to the scratch folder. Corrupt files get size 0."""
    if files_df.isEmpty():
        return files_df
    decompress_fn = partial(
        _decompress_partition, new_scratch_path(files_df.sparkSession, "unpacked")
    )
    return materialize(
        repartition_for_fanout(files_df, ["name"]).mapInArrow(
            decompress_fn, files_df.schema
        )
    )


def _extract_partition(
    members: Sequence[str], target: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for work in batch.to_pylist():
            resolve_members = (
                partial(_extract_members, target)
                if work["is_file"]
                else _list_folder_members
            )
            try:
                member_rows = resolve_members(work, members)
            except _CorruptArchiveError as error:
                member_rows = [{"problem": str(error)}]
            rows += ({"name": work["name"], **row} for row in member_rows)
        yield pa.RecordBatch.from_pylist(rows, _MEMBER)


def _decompress_partition(
    target: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for file in batch.to_pylist():
            output_info = {"size": 0}
            with _open_source(file["path"]) as source, suppress(_CorruptArchiveError):
                output_info = _write(
                    f"{target}/{file['name']}", _iter_chunks(_open_decompressed(source))
                )
            yield pa.RecordBatch.from_pylist([file | output_info], batch.schema)


def _list_folder_members(work: dict, members: Sequence[str]) -> list[dict]:
    file_system, root = resolve_file_system(work["path"])
    entries = file_system.get_file_info(arrow_fs.FileSelector(root, recursive=True))
    sizes = {
        entry.path.removeprefix(root): entry.size for entry in entries if entry.is_file
    }
    return [
        {"member": member, "path": work["path"] + path, "size": sizes[path]}
        for member, path in _find_shallowest_paths(sorted(sizes), members).items()
    ]


def _extract_members(target: str, work: dict, members: Sequence[str]) -> list[dict]:
    extracted = {}
    with _open_source(work["path"]) as source:
        iter_entries = (
            _iter_zip_entries
            if source.peek().startswith(_ZIP_STARTS)
            else _iter_tar_entries
        )
        for index, (member, chunks) in enumerate(
            iter_entries(source, work["member"], members)
        ):
            if member:
                extracted[member] = _write(
                    f"{target}/{work['name']}/{index}-{member}", chunks
                )
            else:
                sum(map(len, chunks))
    return [
        {"member": member, **output_info} for member, output_info in extracted.items()
    ]


def _iter_zip_entries(source: BinaryIO, own: str, members: Sequence[str]) -> _Entries:
    """Yield the member ``own``, or for ``_REST`` all unrequested ones for checksum validation."""
    with _wrap_decode_errors(), zipfile.ZipFile(source) as archive:
        member_paths = _find_shallowest_paths(archive.namelist(), members)
        member_by_entry = {
            archive.getinfo(path): member for member, path in member_paths.items()
        }
        for entry in archive.infolist():
            if _ZIP_DIRECTORY_ENTRY in entry.comment:
                raise zipfile.BadZipFile("an entry of the directory runs into the next")
            if member_by_entry.get(entry, _REST) == own:
                yield own, _iter_chunks(archive.open(entry))


def _iter_tar_entries(
    source: io.BufferedReader, own: str, members: Sequence[str]
) -> _Entries:
    """Yield the requested members. A member is yielded again if it recurs at a shallower path."""
    if own != _REST:
        return
    with (
        _wrap_decode_errors(),
        tarfile.open(
            fileobj=_open_decompressed(source), mode="r|", tarinfo=_StrictTarInfo
        ) as archive,
    ):
        member_paths = {}
        for entry in filter(tarfile.TarInfo.isfile, archive):
            for member, path in _find_shallowest_paths(
                [*member_paths.values(), entry.name], members
            ).items():
                if path == entry.name:
                    member_paths[member] = path
                    yield member, _iter_chunks(archive.extractfile(entry))
        # Reading to EOF also validates the checksum of a compressed stream.
        has_trailing_data = any(
            chunk.strip(b"\0") for chunk in _iter_chunks(archive.fileobj)
        )
        if has_trailing_data or archive.fileobj.tell() % tarfile.BLOCKSIZE:
            raise tarfile.ReadError(
                "the archive does not end where its last member does"
            )


def _find_shallowest_paths(
    paths: Iterable[str], members: Sequence[str]
) -> dict[str, str]:
    """Map each member found in ``paths`` to its shallowest path, breaking ties by input order."""
    path_by_name = {}
    for path in sorted(paths, key=lambda path: path.removeprefix("./").count("/")):
        path_by_name.setdefault(path.rpartition("/")[2], path)
    return {
        member: path_by_name[member] for member in members if member in path_by_name
    }


def _write(address: str, chunks: Iterator[bytes]) -> dict:
    with whole_file(address) as stream:
        stream.writelines(chunks)
        return {"path": address, "size": stream.tell()}


def _iter_chunks(stream: BinaryIO) -> Iterator[bytes]:
    with _wrap_decode_errors():
        yield from iter(partial(stream.read, COPY_BYTES), b"")


def _open_decompressed(source: io.BufferedReader) -> BinaryIO:
    header = source.peek()
    streams = (
        open_fn(source)
        for magic, open_fn in _COMPRESSIONS.items()
        if header.startswith(magic)
    )
    return next(streams, source)


@contextmanager
def _wrap_decode_errors() -> Iterator[None]:
    try:
        yield
    except (_CorruptArchiveError, _StorageReadError):
        raise
    except Exception as error:
        raise _CorruptArchiveError(ascii(error)) from error


@contextmanager
def _open_source(address: str) -> Iterator[io.BufferedReader]:
    file_system, path = resolve_file_system(address)
    with file_system.open_input_file(path) as file:
        yield io.BufferedReader(_Source(file))


class _Source(io.RawIOBase):
    """A file wrapper that keeps reads in bounds even if an archive has invalid offsets or sizes."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        self._size = file.size()
        self._offset = 0

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        offset += {io.SEEK_SET: 0, io.SEEK_CUR: self._offset, io.SEEK_END: self._size}[
            whence
        ]
        if not 0 <= offset <= self._size:
            raise OSError("an offset points outside the archive")
        self._offset = offset
        return offset

    def readinto(self, buffer: memoryview) -> int:
        try:
            data = self._file.read_at(
                min(len(buffer), self._size - self._offset), self._offset
            )
        except OSError as error:
            raise _StorageReadError(str(error)) from error
        buffer[: len(data)] = data
        self._offset += len(data)
        return len(data)


class _StrictTarInfo(tarfile.TarInfo):
    """Raises on a truncated header or bad header checksum, which ``tarfile`` would treat as EOF."""

    @classmethod
    def fromtarfile(cls, archive: tarfile.TarFile) -> tarfile.TarInfo:
        try:
            return super().fromtarfile(archive)
        except tarfile.EOFHeaderError:
            raise
        except tarfile.HeaderError as error:
            raise tarfile.ReadError(str(error)) from error
