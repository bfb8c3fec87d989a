"""Read and write a tokenised corpus as files of patched frame-of-reference (PFOR) blocks.

A folder contains ``*.tokens`` files and a Parquet ``manifest``, which is written last and records
each file's start offset in the global token stream. All numbers are little-endian. File layout:

1. token ids, encoded in the block format of :mod:`geoloom.llm.patched_blocks`;
2. block index: the byte offset of each block, followed by the end offset of the last block;
3. document table: each document's id, a flag for whether the id is non-null, and its token count;
4. footer: the block count, the document count and the magic bytes ``PFORIDS1``.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import attrgetter
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from geoloom.llm.arrays import sizes_to_offsets, chunk_slices
from geoloom.llm.expressions import sanitise_utf8
from geoloom.llm.patched_blocks import BLOCK_SIZE, decode_blocks, encode_blocks
from geoloom.llm.tasks import cache_per_worker
from geoloom.llm.text import from_bytes, rebatch
from geoloom.llm.token_encoder import TokenEncoder
from geoloom.operators.ordering import repartition_for_fanout
from geoloom.session import BATCH_BYTES, limit_arrow_batch_size
from geoloom.storage.files import Folder, resolve_file_system, whole_file

_MARK = b"PFORIDS1"
_INDEX = np.dtype("<i8")
_DOCUMENT = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<i8")])
_FOOTER = np.dtype([("blocks", "<i8"), ("documents", "<i8"), ("mark", "S8")])
_FILE_SCHEMA = (
    "file_name string, n_documents bigint, n_tokens bigint, size_bytes bigint"
)
_IDS_PER_READ = 1 << 19


class _EncodedBatch(NamedTuple):
    file_no: int
    documents: np.ndarray
    ids: np.ndarray


class TokenFile:
    """Random-access reader for an open token file."""

    def __init__(self, source: pa.NativeFile):
        self._source = source
        end = source.size() - _FOOTER.itemsize
        if end < 0 or self._read(_FOOTER, 1, end)["mark"][0] != _MARK:
            raise ValueError("not a complete token file")
        block_count, document_count, _ = self._read(_FOOTER, 1, end)[0].item()
        end -= document_count * _DOCUMENT.itemsize
        self.documents = self._read(_DOCUMENT, document_count, end)
        self._index = self._read(
            _INDEX, block_count + 1, end - (block_count + 1) * _INDEX.itemsize
        )

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids at ``[start, stop)``, reading only the blocks that contain them."""
        first_block, skip_count = divmod(start, BLOCK_SIZE)
        index = self._index[first_block : -(-stop // BLOCK_SIZE) + 1]
        encoded = self._read(np.dtype(np.uint8), index[-1] - index[0], index[0])
        return decode_blocks(encoded, index[:-1] - index[0])[
            skip_count : skip_count + stop - start
        ]

    def _read(self, kind: np.dtype, count: int, offset: int) -> np.ndarray:
        return np.frombuffer(self._source.read_at(count * kind.itemsize, offset), kind)


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer_file: str | Path,
    end_id: int,
    *,
    percentile: float = 90.0,
    ids_per_file: int = 1 << 27,
) -> DataFrame:
    """Tokenise each full ``text``, append ``end_id``, and write the ids by ascending ``doc_id``.

    ``folder`` must be new or empty. Each task writes one ``doc_id`` range and rolls over to a new
    file after about ``ids_per_file`` tokens. Task retries are idempotent. Returns the manifest.

    A null or empty text produces only ``end_id``. Every row is written: null ids sort first, and
    rows with duplicate ids are ordered by text. Other columns are ignored. Empty input produces no
    token files.
    """
    if not 0 < percentile <= 100:
        raise ValueError("percentile must be above 0 and at most 100")
    spark = documents.sparkSession
    target = Folder(spark, folder)
    if target.glob("*"):
        raise FileExistsError(f"{target.path} is not empty")

    limit_arrow_batch_size(spark)
    encoder = cache_per_worker(
        spark, TokenEncoder, Path(tokenizer_file).read_text("utf-8")
    )
    encode = partial(_encode_batches, encoder, end_id, ids_per_file)
    files = (
        documents.select(documents["doc_id"].cast("bigint"), sanitise_utf8("text"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(
            partial(_write_files, target.path, percentile, encode), _FILE_SCHEMA
        )
    )
    manifest = files.selectExpr(
        "*", "sum(n_tokens) OVER (ORDER BY file_name) - n_tokens AS start"
    )
    manifest.write.parquet(target.locate("manifest"))
    return spark.read.parquet(target.locate("manifest"))


def read_token_files(
    spark: SparkSession, folder: str, *, as_bytes: bool = False
) -> DataFrame:
    """Read one row per document: ``doc_id``, ``start`` (token offset in the corpus) and ``ids``.

    ``ids`` is an array or, if ``as_bytes`` is set, a binary value of packed little-endian uint32s.
    """
    source = Folder(spark, folder)
    files = repartition_for_fanout(
        spark.read.parquet(source.locate("manifest")), ["file_name"]
    )
    schema = (
        f"doc_id bigint, start bigint, ids {'binary' if as_bytes else 'array<int>'}"
    )
    return files.mapInArrow(partial(_read_files, source.path, as_bytes), schema)


def _encode_batches(
    encoder: Callable[[], TokenEncoder],
    end_id: int,
    ids_per_file: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[_EncodedBatch]:
    token_count = 0
    for batch in rebatch(batches, min(BATCH_BYTES, ids_per_file)):
        ids, offsets = encoder().encode(batch["text"])
        documents = np.zeros(len(batch), _DOCUMENT)
        documents["doc_id"] = batch["doc_id"].fill_null(0)
        documents["has_id"] = batch["doc_id"].is_valid()
        documents["n_tokens"] = np.diff(offsets) + 1
        yield _EncodedBatch(
            token_count // ids_per_file, documents, np.insert(ids, offsets[1:], end_id)
        )
        token_count += len(ids) + len(batch)


def _write_files(
    folder: str, percentile: float, encode: Callable, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for file_no, file_batches in groupby(encode(batches), attrgetter("file_no")):
        file_name = f"part-{TaskContext.get().partitionId():08d}-{file_no:06d}.tokens"
        with whole_file(f"{folder}/{file_name}") as stream:
            summary = _write_file(stream, file_batches, percentile)
        yield pa.RecordBatch.from_pylist([{"file_name": file_name, **summary}])


def _write_file(
    stream: pa.NativeFile, batches: Iterable[_EncodedBatch], percentile: float
) -> dict:
    document_tables = []
    block_sizes = []
    buffered_ids = np.empty(0, np.uint32)

    def write_blocks(ids: np.ndarray) -> None:
        encoded, sizes = encode_blocks(ids, percentile)
        stream.write(encoded)
        block_sizes.append(sizes)

    for batch in batches:
        document_tables.append(batch.documents)
        ids = np.concatenate([buffered_ids, batch.ids])
        full_blocks, buffered_ids = np.split(ids, [len(ids) - len(ids) % BLOCK_SIZE])
        write_blocks(full_blocks)
    write_blocks(buffered_ids)

    index = sizes_to_offsets(np.concatenate(block_sizes))
    documents = np.concatenate(document_tables)
    footer = np.array([(len(index) - 1, len(documents), _MARK)], _FOOTER)
    for section in (index.astype(_INDEX), documents, footer):
        stream.write(section.tobytes())
    n_tokens = int(documents["n_tokens"].sum())
    return {
        "n_documents": len(documents),
        "n_tokens": n_tokens,
        "size_bytes": stream.tell(),
    }


def _read_files(
    folder: str, as_bytes: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, path = resolve_file_system(folder)
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        with file_system.open_input_file(f"{path}/{entry['file_name']}") as source:
            yield from _read_documents(TokenFile(source), entry["start"], as_bytes)


def _read_documents(
    file: TokenFile, start: int, as_bytes: bool
) -> Iterator[pa.RecordBatch]:
    all_offsets = sizes_to_offsets(file.documents["n_tokens"])
    for chunk in chunk_slices(file.documents["n_tokens"], _IDS_PER_READ):
        documents = file.documents[chunk]
        offsets = all_offsets[chunk.start : chunk.stop + 1]
        flat_ids = file.ids(offsets[0], offsets[-1])
        local_offsets = offsets - offsets[0]
        if as_bytes:
            ids = from_bytes(
                flat_ids.astype("<u4").view(np.uint8), 4 * local_offsets
            ).cast(pa.binary())
        else:
            ids = pa.ListArray.from_arrays(
                local_offsets, pa.array(flat_ids, pa.int32())
            )
        doc_ids = pa.array(documents["doc_id"].copy(), mask=~documents["has_id"])
        yield pa.record_batch(
            {"doc_id": doc_ids, "start": start + offsets[:-1], "ids": ids}
        )
