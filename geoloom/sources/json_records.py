"""Splittable reader for JSON documents of any size, so one file can be read by many tasks.

A document is split into *fragments* before every comma and bracket that is not inside a record. A
fragment's ``level`` is its nesting depth. Fragments at record depth must each contain one JSON
value; the few remaining ones mark the start and end of the record array.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from geoloom.functions.expressions import columns, literal
from geoloom.operators.joins import broadcast_if_small
from geoloom.sources.byte_ranges import (
    EARLIER_RANGES,
    LOOK_AHEAD_BYTES,
    ByteRanges,
    RangeReader,
    slice_buffer,
)
from geoloom.storage.scratch import materialize, materialize_as_parquet

_BYTES = np.arange(256)
_IS_DELIMITER = np.isin(_BYTES, list(b'",[]{}'))
_DEPTH_DELTA = np.isin(_BYTES, list(b"[{")).astype(np.int8) - np.isin(
    _BYTES, list(b"]}")
)

# A byte range's net depth change depends on whether it starts outside or inside a string.
_SUMMARY_SCHEMA = pa.schema(
    dict.fromkeys(("quotes", "step_if_outside", "step_if_inside"), pa.int64())
)
_FRAGMENTS_SCHEMA = pa.schema(
    {"position": pa.int64(), "level": pa.int64(), "text": pa.binary()}
)


class JsonLayout(NamedTuple):
    """Location of a document's records: the top-level array, or the array under ``member``.

    An object without ``member`` is treated as a single record if it has an ``own_member`` object.
    """

    member: str | None = None
    own_member: str | None = None

    @property
    def depth(self) -> int:
        """The nesting depth of a record."""
        return 2 if self.member else 1


def read_records(files_df: DataFrame, layout: JsonLayout) -> DataFrame:
    """Expand ``files_df (name, path, size)`` to one row per ``record``, given as a JSON string.

    ``position`` is the record's offset in its file. A file that is truncated, malformed or does not
    match ``layout`` produces a single row with a null record.
    """
    fragments_df = materialize_as_parquet(
        _read_fragments(files_df.select("name", "path", "size"), layout), "pieces"
    )
    spans_df = materialize(
        files_df.join(_find_record_spans(fragments_df), "name", "left")
    )
    skipped_df = spans_df.filter("last IS NULL").selectExpr(
        "*", "0L position", "string(NULL) record"
    )

    valid_spans_df = broadcast_if_small(
        spans_df.filter("last IS NOT NULL"), spans_df.count()
    )
    array_records_df = fragments_df.join(valid_spans_df, "name").filter(
        "position > first AND position < last"
    )
    array_records_df = array_records_df.selectExpr(
        "*", r"btrim(substr(text, 2), ' \t\r\n') AS record"
    )
    document_expr = "array_join(sort_array(collect_list((position, text))).text, '')"
    single_records_df = (
        fragments_df.join(valid_spans_df.filter("first IS NULL"), "name")
        .filter("position > 0")
        .groupBy(*files_df.columns)
        .agg(*columns("0L AS position", f"{document_expr} AS record"))
    )
    output_cols = [*files_df.columns, "position", "record"]
    return (
        array_records_df.select(output_cols)
        .union(single_records_df.select(output_cols))
        .union(skipped_df.select(output_cols))
    )


def _read_fragments(files_df: DataFrame, layout: JsonLayout) -> DataFrame:
    """Return the fragments of files with balanced quotes and brackets, classified by ``kind``."""
    ranges = ByteRanges(files_df)
    file_window = "OVER (PARTITION BY path)"
    start_states_df = (
        ranges.summarize(RangeReader(_summarize_range, _SUMMARY_SCHEMA))
        .selectExpr("*", f"coalesce(sum(quotes) {EARLIER_RANGES}, 0) AS quotes_before")
        .selectExpr(
            "*", "if(quotes_before % 2 = 0, step_if_outside, step_if_inside) AS step"
        )
        .selectExpr(
            "*",
            f"coalesce(sum(step) {EARLIER_RANGES}, 0) AS depth",
            f"sum(quotes) {file_window} % 2 = 0 AND sum(step) {file_window} = 0 AS adds_up",
        )
        .filter("adds_up")
    )
    fragments_df = ranges.read(
        start_states_df,
        RangeReader(partial(_split_fragments, layout.depth), _FRAGMENTS_SCHEMA),
        ["name"],
    )
    return (
        fragments_df.selectExpr(
            "* EXCEPT (text)", "make_valid_utf8(string(text)) AS text"
        )
        .selectExpr("*", f"explode(array({_fragment_kind_expr(layout)})) AS kind")
        .filter("kind <> 'nothing'")
    )


def _fragment_kind_expr(layout: JsonLayout) -> str:
    def full_match(pattern: str) -> str:
        return "text RLIKE " + literal(rf"\A{pattern}\s*\z")

    def matches_key(member: str | None) -> str:
        return full_match(rf'[{{,]\s*"\Q{member}\E"\s*:')

    is_start = full_match(r"\x{FEFF}?")
    is_end = full_match(r"\}" if layout.member else r"\]")
    value_count = "json_array_length(concat('[', substr(text, 2), ']'))"
    return f"""CASE
        WHEN level = {layout.depth} THEN decode(concat(left(text, 1), {value_count}),
            '[1', 'record', ',1', 'record', '[0', 'nothing', 'broken')
        WHEN level <= 0 AND NOT if(position = 0, {is_start}, {is_end}) THEN 'stray'
        WHEN {matches_key(layout.member) if layout.member else "position = 0"} THEN 'opening'
        WHEN {matches_key(layout.own_member) if layout.own_member else "false"} THEN 'own'
        ELSE 'frame' END"""


def _find_record_spans(fragments_df: DataFrame) -> DataFrame:
    """Return the exclusive bounds ``first`` and ``last`` of each valid file's record positions.

    ``first`` is null for a single-record document.
    """
    non_records_df = fragments_df.filter("kind <> 'record'").drop("text")
    file_structure_df = non_records_df.groupBy("name").agg(
        *columns(
            "count_if(level <= 0) = 2 AND NOT any(kind = 'stray') AS is_one_document",
            "max(if(kind = 'opening', position, NULL)) AS first",
            "any(kind = 'own') AS is_record",
        )
    )
    return (
        non_records_df.join(file_structure_df.filter("is_one_document"), "name")
        .filter("position > coalesce(first, 0)")
        .groupBy("name", "first", "is_record")
        .agg(
            *columns(
                "min(position) AS last",
                "min_by(kind = 'broken', position) AS is_broken",
            )
        )
        .filter("if(first IS NULL, is_record, NOT is_broken)")
        .select("name", "first", "last")
    )


def _summarize_range(source: pa.NativeFile, span: dict) -> dict:
    _, delimiters = _find_delimiters(source, span["start"], span["stop"])
    is_quote = delimiters == ord('"')
    depth_deltas = _DEPTH_DELTA[delimiters]
    quote_parity = np.logical_xor.accumulate(is_quote)
    totals = (
        is_quote.sum(),
        depth_deltas[~quote_parity].sum(),
        depth_deltas[quote_parity].sum(),
    )
    return {name: [total] for name, total in zip(_SUMMARY_SCHEMA.names, totals)}


def _split_fragments(record_depth: int, source: pa.NativeFile, span: dict) -> dict:
    """Return the fragments that start in a byte range, reading past it to complete the last one."""
    blocks = _iter_split_points(record_depth, source, span)
    starts, levels = next(blocks)
    positions = starts + 1
    if span["start"] == 0:
        starts, positions, levels = (
            np.append(0, values) for values in (starts, positions, levels)
        )
    if not len(starts):
        return dict.fromkeys(_FRAGMENTS_SCHEMA.names, [])
    end = next(
        (next_starts[0] for next_starts, _ in blocks if len(next_starts)), span["size"]
    )
    data = source.read_at(end - starts[0], starts[0])
    texts = slice_buffer(data, np.append(starts, end) - starts[0])
    return {"position": positions, "level": levels, "text": texts}


def _iter_split_points(
    record_depth: int, source: pa.NativeFile, span: dict
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield fragment offsets and levels for the byte range, then for each look-ahead block."""
    start, stop, quote_count, depth = map(
        span.get, ("start", "stop", "quotes_before", "depth")
    )
    while start <= span["size"]:
        offsets, delimiters = _find_delimiters(source, start, stop)
        is_quote = delimiters == ord('"')
        is_unquoted = ~is_quote & (
            np.logical_xor.accumulate(is_quote) == quote_count % 2
        )
        depth_deltas = _DEPTH_DELTA[delimiters[is_unquoted]]
        levels = depth + np.cumsum(depth_deltas)
        is_split_point = np.maximum(levels, levels - depth_deltas) <= record_depth
        yield offsets[is_unquoted][is_split_point], levels[is_split_point]
        quote_count = quote_count + is_quote.sum()
        depth = depth + depth_deltas.sum()
        start, stop = stop, stop + LOOK_AHEAD_BYTES


def _find_delimiters(
    source: pa.NativeFile, start: int, stop: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and byte values of brackets, commas and unescaped quotes in a range."""
    start, stop = (_skip_backslashes(source, offset) for offset in (start, stop))
    data = (
        source.read_at(stop - start, start)
        .replace(b"\\\\", b"  ")
        .replace(b'\\"', b"  ")
    )
    byte_values = np.frombuffer(data, np.uint8)
    offsets = np.flatnonzero(_IS_DELIMITER[byte_values])
    return start + offsets, byte_values[offsets]


def _skip_backslashes(source: pa.NativeFile, offset: int) -> int:
    """Advance a range boundary so that it never splits an escape sequence.

    Adjacent ranges apply the same adjustment, so they agree on their shared boundary.
    """
    while 0 < offset < source.size() and source.read_at(1, offset - 1) == b"\\":
        offset += 1
    return min(offset, source.size())
