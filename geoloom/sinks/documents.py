"""Write ordered lines of text to named files, handling skewed document sizes.

The ``document`` column names each row's output file, and each document becomes a single file
regardless of size. A small document is written by one task. A large one is sorted, rendered and
compressed into part files in parallel, and a single task then concatenates them.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from io import BytesIO
from itertools import batched, chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow import compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from geoloom.functions.expressions import columns
from geoloom.operators.joins import broadcast_if_small, look_up
from geoloom.operators.ordering import repartition_for_fanout
from geoloom.session import limit_arrow_batch_size, get_shuffle_partitions
from geoloom.sinks import zip_parts
from geoloom.storage.files import read_chunks, whole_file
from geoloom.storage.scratch import materialize, new_scratch_path

# Above this many rows per task, use more partitions than spark.sql.shuffle.partitions.
SORTED_ROWS_PER_TASK = 400_000

# Batch the manifest entries: returning a batch to Spark costs about as much as a small file write.
_FILES_PER_BATCH = 1_000

_FILE = pa.schema(
    {
        "document": pa.string(),
        "file_name": pa.string(),
        "row_count": pa.int64(),
        "first_label": pa.string(),
        "last_label": pa.string(),
        "size_bytes": pa.int64(),
    }
)
_FILE_OR_PART = pa.schema(
    [
        *_FILE,
        ("is_part", pa.bool_()),
        ("crc", pa.int64()),
        ("content_bytes", pa.int64()),
    ]
)


@dataclass(frozen=True)
class DocumentLayout:
    """Output location, file format, header and footer for documents.

    ``rows_per_task`` only affects parallelism. If ``zip_member`` is set, each file is a ZIP archive
    with a member of that name. ``document_if_empty`` names the document to write for empty input,
    so that readers still find a file.
    """

    folder: str
    rows_per_task: int
    extension: str
    head: str = ""
    tail: str = ""
    zip_member: str | None = None
    document_if_empty: str | None = None


def write_documents(
    rows: DataFrame,
    order: Sequence[str],
    render: Callable[[DataFrame], DataFrame],
    layout: DocumentLayout,
) -> DataFrame:
    """Write each document sorted by ``order``. ``render`` adds ``line`` after the shuffle.

    Returns a manifest with each ``document``'s ``file_name``, ``size_bytes`` and ``row_count``.
    ``first_label`` and ``last_label`` hold the last ``order`` column of its first and last rows.
    """
    limit_arrow_batch_size(rows.sparkSession)
    row_counts_df = rows.groupBy("document").count()
    write_tasks_expr = f"coalesce(sum(ceil(count / {layout.rows_per_task})), 0)"
    sort_tasks_expr = f"ceil(sum(count) / {SORTED_ROWS_PER_TASK})"
    num_documents, num_write_tasks, num_sort_tasks = row_counts_df.selectExpr(
        "count(*)", write_tasks_expr, sort_tasks_expr
    ).first()
    if not num_documents and layout.document_if_empty:
        entry = {"document": layout.document_if_empty, "row_count": 0}
        entry |= _write_document(layout, layout.document_if_empty, [])
        return rows.sparkSession.createDataFrame(pa.Table.from_pylist([entry], _FILE))

    has_large_docs = num_write_tasks > num_documents
    if has_large_docs and num_documents > 1:
        large_docs_df = row_counts_df.where(f"count > {layout.rows_per_task}")
        large_docs_df = large_docs_df.selectExpr("document", "true AS is_large")
        rows = look_up(
            rows,
            broadcast_if_small(large_docs_df, num_write_tasks - num_documents),
            ["document"],
        )
        rows = rows.fillna({"is_large": False})
    else:
        rows = rows.selectExpr("*", f"{has_large_docs} AS is_large")

    num_partitions = max(
        num_sort_tasks or 1,
        min(num_write_tasks, get_shuffle_partitions(rows.sparkSession)),
    )
    if has_large_docs:
        # All rows of a small document share a range key, so they stay in one partition.
        range_key = columns(
            "document", *(f"if(is_large, {name}, NULL)" for name in order)
        )
        rows = rows.repartitionByRange(num_partitions, *range_key)
    else:
        rows = rows.repartition(num_partitions, "document")

    lines_df = render(rows.sortWithinPartitions("document", *order)).selectExpr(
        "document", "is_large", f"string({order[-1]}) AS label", "line"
    )
    parts_folder = new_scratch_path(rows.sparkSession, "parts")
    write_partition = partial(_write_files, layout, parts_folder)
    manifest_df = materialize(
        lines_df.mapInArrow(write_partition, from_arrow_schema(_FILE_OR_PART))
    )
    complete_files_df = manifest_df.where("NOT is_part").select(*_FILE.names)
    if not has_large_docs:
        return complete_files_df

    def merge_document_parts(manifest: pa.Table) -> pa.Table:
        return pa.Table.from_pylist(
            [_merge_parts(layout, parts_folder, manifest)], _FILE
        )

    grouped_parts = repartition_for_fanout(
        manifest_df.where("is_part"), ["document"]
    ).groupBy("document")
    return complete_files_df.unionByName(
        materialize(
            grouped_parts.applyInArrow(merge_document_parts, complete_files_df.schema)
        )
    )


def _write_files(
    layout: DocumentLayout, parts_folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for entries in batched(
        _write_partition_files(layout, parts_folder, batches), _FILES_PER_BATCH
    ):
        yield pa.RecordBatch.from_pylist(list(entries), _FILE_OR_PART)


def _write_partition_files(
    layout: DocumentLayout, parts_folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[dict]:
    for (document, is_part), group in groupby(
        _split_batches_by_document(batches), key=itemgetter(0)
    ):
        entry = {"document": document, "is_part": is_part, "row_count": 0}
        chunks = _iter_text_chunks((batch for _, batch in group), entry)
        if is_part:
            part_name = f"{document}.{TaskContext.get().partitionId():08d}"
            entry |= _write_part(layout, f"{parts_folder}/{part_name}", chunks) | {
                "file_name": part_name
            }
        else:
            entry |= _write_document(layout, document, chunks)
        yield entry


def _split_batches_by_document(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Split sorted batches at document boundaries."""
    for batch in batches:
        run_ends = pc.run_end_encode(batch["document"]).run_ends.to_pylist()
        for start, end in zip([0, *run_ends], run_ends):
            key = batch["document"][start].as_py(), batch["is_large"][start].as_py()
            yield key, batch[start:end]


def _iter_text_chunks(
    batches: Iterable[pa.RecordBatch], entry: dict
) -> Iterator[bytes]:
    """Yield each batch's lines as bytes, updating ``entry``'s row count and labels in place."""
    for batch in batches:
        entry["row_count"] += len(batch)
        entry.setdefault("first_label", batch["label"][0].as_py())
        entry["last_label"] = batch["label"][-1].as_py()
        lines = pa.ListArray.from_arrays([0, len(batch)], batch["line"])
        yield pc.binary_join(lines, "\n")[0].as_buffer().to_pybytes() + b"\n"


def _write_document(
    layout: DocumentLayout, document: str, chunks: Iterable[bytes]
) -> dict:
    file_name = f"{document}.{layout.extension}"
    content = chain([layout.head.encode()], chunks, [layout.tail.encode()])
    with whole_file(f"{layout.folder}/{file_name}") as stream:
        if layout.zip_member:
            part, compressed_bytes = _compress(content)
            zip_parts.write_archive(
                stream, layout.zip_member, [part], [compressed_bytes]
            )
        else:
            stream.writelines(content)
        return {"file_name": file_name, "size_bytes": stream.tell()}


def _write_part(layout: DocumentLayout, path: str, chunks: Iterable[bytes]) -> dict:
    with whole_file(path) as stream:
        if layout.zip_member:
            return zip_parts.write_part(stream, chunks)._asdict()
        stream.writelines(chunks)
        return {}


def _merge_parts(layout: DocumentLayout, parts_folder: str, manifest: pa.Table) -> dict:
    """Stream a document's part files into one file. ``manifest`` has one metadata row per part."""
    parts = manifest.sort_by("file_name").to_pylist()
    document = parts[0]["document"]
    entry = parts[0] | {
        "row_count": sum(part["row_count"] for part in parts),
        "last_label": parts[-1]["last_label"],
    }
    chunks = chain.from_iterable(
        read_chunks(f"{parts_folder}/{p['file_name']}") for p in parts
    )
    if not layout.zip_member:
        return entry | _write_document(layout, document, chunks)

    file_name = f"{document}.{layout.extension}"
    (header_part, header_bytes), (footer_part, footer_bytes) = (
        _compress([text.encode()]) for text in (layout.head, layout.tail)
    )
    body_parts = (
        zip_parts.Part(*map(part.get, zip_parts.Part._fields)) for part in parts
    )
    with whole_file(f"{layout.folder}/{file_name}") as stream:
        compressed_chunks = chain([header_bytes], chunks, [footer_bytes])
        zip_parts.write_archive(
            stream,
            layout.zip_member,
            [header_part, *body_parts, footer_part],
            compressed_chunks,
        )
        return entry | {"file_name": file_name, "size_bytes": stream.tell()}


def _compress(chunks: Iterable[bytes]) -> tuple[zip_parts.Part, bytes]:
    buffer = BytesIO()
    return zip_parts.write_part(buffer, chunks), buffer.getvalue()
