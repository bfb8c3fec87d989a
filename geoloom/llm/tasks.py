"""Run vectorised code over texts and sorted groups in Python tasks with bounded memory."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from geoloom.llm.arrays import chunk_slices
from geoloom.llm.expressions import sanitise_utf8
from geoloom.llm.text import text_sizes
from geoloom.session import limit_arrow_batch_size


def cache_per_worker[T](
    spark: SparkSession, factory: Callable[..., T], *args
) -> Callable[[], T]:
    """Return a getter for tasks that caches ``factory(*args)`` once per Python worker."""
    broadcast = spark.sparkContext.broadcast({"arguments": args})

    def get_or_create() -> T:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = factory(*cache["arguments"])
        return cache["built"]

    return get_or_create


def map_text_batches(
    df: DataFrame,
    kernel: Callable[..., pa.Array],
    return_type: str,
    text_col: str,
    *extra_cols: Column,
    slice_bytes: int = 1 << 20,
) -> Column:
    """Apply ``kernel(texts, *extra_cols)`` as an Arrow UDF, in slices of about ``slice_bytes``."""
    limit_arrow_batch_size(df.sparkSession)

    def in_slices(*arrays: pa.Array) -> pa.Array:
        slices = chunk_slices(text_sizes(arrays[0]), slice_bytes)
        return pa.concat_arrays(
            [kernel(*(array[chunk] for array in arrays)) for chunk in slices]
        )

    # Mark the UDF nondeterministic so the optimizer does not rerun it for a filter on its result.
    return arrow_udf(in_slices, return_type).asNondeterministic()(
        sanitise_utf8(text_col), *extra_cols
    )


def group_bounds(batch: pa.RecordBatch, key: Sequence[str]) -> np.ndarray:
    """Return the start offset of each run of rows with equal ``key``, plus the final end offset."""
    columns = (batch[name].to_numpy() for name in key)
    key_changed = np.logical_or.reduce(
        [values[1:] != values[:-1] for values in columns]
    )
    return np.concatenate([[0], np.flatnonzero(key_changed) + 1, [len(batch)]])


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by ``key`` so no group spans batches. Group sizes must be bounded."""
    pending = []
    for batch in filter(len, batches):
        combined = pa.concat_batches([*pending, batch])
        last_start = group_bounds(combined, key)[-2]
        if last_start:
            yield combined[:last_start]
        pending = [combined[last_start:]]
    yield from pending
