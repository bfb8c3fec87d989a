"""Read otherwise non-splittable files in parallel by byte range.

Whether a comma or line break ends a record depends on all preceding quotes and brackets, so Spark
reads a JSON document or multi-line CSV file in a single task. Here, a first pass summarizes each
byte range independently. A prefix scan over the summaries, one row per range, computes each range's
initial state, and a second pass splits the ranges into records. Parsing is left to Spark.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from geoloom.storage.files import resolve_file_system

# Bytes a task holds in memory at once, and its approximate total input. Neither affects results.
RANGE_BYTES = 8 << 20
TASK_BYTES = 128 << 20

# Read-ahead chunk size for finding the end of a range's last record.
LOOK_AHEAD_BYTES = 64 << 10

# Passing a batch to Spark costs more than reading a small file, so small ranges are batched.
_GATHERED_BYTES = 1 << 20

# Window specifications for the prefix scan.
_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
EARLIER_RANGES = f"OVER (PARTITION BY path ORDER BY start {_FRAME})"
LATER_RANGES = f"OVER (PARTITION BY path ORDER BY start DESC {_FRAME})"


class RangeReader(NamedTuple):
    """A reader whose ``read(file, range)`` returns any number of rows as ``schema`` columns."""

    read: Callable[[pa.NativeFile, dict], Mapping[str, Sequence]]
    schema: pa.Schema


class ByteRanges:
    """Splits files ``(path, size)`` into ``[start, stop)`` ranges. An empty file gets one range."""

    def __init__(self, files_df: DataFrame):
        start_expr = (
            f"explode(sequence(0L, greatest(size - 1, 0), {RANGE_BYTES})) AS start"
        )
        stop_expr = f"least(start + {RANGE_BYTES}, size) AS stop"
        self._ranges = files_df.selectExpr("*", start_expr).selectExpr("*", stop_expr)
        num_ranges, total_bytes = self._ranges.selectExpr(
            "count(*)", "coalesce(sum(stop - start), 0)"
        ).first()
        parallelism = files_df.sparkSession.sparkContext.defaultParallelism
        self._tasks = max(1, min(num_ranges, parallelism), total_bytes // TASK_BYTES)

    def summarize(self, step: RangeReader) -> DataFrame:
        """Return each range with its file's columns and the summary columns from ``step``."""
        return self.read(self._ranges, step, self._ranges.columns)

    def read(
        self, ranges_df: DataFrame, step: RangeReader, keep: Sequence[str]
    ) -> DataFrame:
        """Apply ``step`` to each range, passing its ``keep`` columns through to the output rows."""
        schema = StructType(
            [*ranges_df.select(*keep).schema, *from_arrow_schema(step.schema)]
        )
        return ranges_df.repartition(self._tasks).mapInArrow(
            partial(_read, step, keep), schema
        )


def slice_buffer(data: bytes, bounds: np.ndarray) -> pa.Array:
    """Return zero-copy slices of ``data`` between consecutive ``bounds``."""
    buffers = [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def _read(
    step: RangeReader, keep: Sequence[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for range_batches in _read_range_batches(step, batch.to_pylist()):
            rows = pa.concat_batches(range_batches.values())
            passthrough = batch.select(keep).take(
                np.repeat(list(range_batches), [*map(len, range_batches.values())])
            )
            yield pa.record_batch(
                [*passthrough.columns, *rows.columns], [*keep, *step.schema.names]
            )


def _read_range_batches(
    step: RangeReader, spans: Sequence[dict]
) -> Iterator[dict[int, pa.RecordBatch]]:
    """Yield each range's rows keyed by its index in ``spans``, with one dict per output batch."""
    range_batches, buffered_bytes = {}, 0
    for index, span in enumerate(spans):
        file_system, path = resolve_file_system(span["path"])
        with file_system.open_input_file(path) as source:
            range_batches[index] = pa.RecordBatch.from_pydict(
                step.read(source, span), step.schema
            )
        buffered_bytes += range_batches[index].get_total_buffer_size()
        if buffered_bytes >= _GATHERED_BYTES or index == len(spans) - 1:
            yield range_batches
            range_batches, buffered_bytes = {}, 0
