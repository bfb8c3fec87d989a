"""Read CSV files with varying headers, splitting them across tasks for Spark's CSV parser.

Spark's multi-line mode reads each file in a single task, and an unclosed quote consumes the rest of
the file. This reader applies one rule regardless of file size: a record with an open quote extends
to the next line with an odd number of quotes, provided that line closes the field correctly.
Otherwise the record is malformed, and reading resumes at the line right after it.

The only parser state a byte range needs from earlier ranges is whether a quote is open. Each range
sets, preserves or flips that state, so a prefix scan can propagate it through the file.
"""

import re
from codecs import BOM_UTF8
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import compute as pc
from pyspark.sql import DataFrame

from geoloom.functions.expressions import literal
from geoloom.functions.parsing import empty_to_null
from geoloom.sources import byte_ranges
from geoloom.sources.byte_ranges import (
    EARLIER_RANGES,
    LATER_RANGES,
    LOOK_AHEAD_BYTES,
    RangeReader,
)
from geoloom.storage.scratch import materialize

_QUOTED = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED}"[^,]*+|[^",][^,]*+)?+'
_OPENS_QUOTE = re.compile(rf'(?:{_FIELD},)*+"{_QUOTED}'.encode())
_CLOSES_QUOTE = re.compile(rf'{_QUOTED}"(?:,{_FIELD})*+[\r\n]*+'.encode())
_HEADER_NAME = literal(r'("[^"]*"[^,]*|[^,]*),')

# Spark's parser fails on records with more fields than its maxColumns option allows.
_MAX_EXTRA_FIELDS = 20_000

# Records without these characters are split on commas, which is much cheaper than parsing them.
_NEEDS_PARSER = " OR ".join(
    rf"contains(line, '\u{ord(char):04x}')" for char in '"\r\n\0'
)

_SUMMARY_SCHEMA = pa.schema(
    {
        "header": pa.binary(),
        "lines": pa.int64(),
        "open_if_closed": pa.bool_(),
        "open_if_open": pa.bool_(),
        "closes_at": pa.int64(),
    }
)
_RECORDS_SCHEMA = pa.schema(
    {"line_no": pa.int64(), "text": pa.binary(), "is_broken": pa.bool_()}
)


class _UnbalancedQuoteLine(NamedTuple):
    index: int
    opens: bool
    closes: bool


class _RangeLines(NamedTuple):
    """The data lines that start within a byte range. ``bounds`` holds absolute file offsets."""

    header: bytes
    data: bytes
    bounds: np.ndarray
    odd: list[_UnbalancedQuoteLine]


def read_csv(files_df: DataFrame, passthrough_columns: Sequence[str]) -> DataFrame:
    """Read records from files ``(path, size, wanted)``, where ``wanted`` lists header names.

    Returns the files' ``passthrough_columns``, ``line_no`` relative to the header, and the selected
    ``fields``. Missing and empty fields are null. The whole array is null for a malformed record.
    """
    ranges = byte_ranges.ByteRanges(files_df)
    context_df = materialize(
        _with_range_context(
            ranges.summarize(RangeReader(_summarize_range, _SUMMARY_SCHEMA))
        )
    )
    num_fields, max_selected_fields = context_df.selectExpr(
        "greatest(max(array_max(positions)), 1)", "greatest(max(size(positions)), 1)"
    ).first()
    records_df = (
        ranges.read(
            context_df,
            RangeReader(_split_records, _RECORDS_SCHEMA),
            [*passthrough_columns, "positions"],
        )
        .selectExpr("*", "string(text) AS line")
        .filter("line <> ''")
    )

    field_names = [f"field_{index}" for index in range(num_fields)]
    prefix_pattern = literal(rf"\A(?:{_FIELD}(?:,|\z)){{0,{num_fields}}}+")
    record_expr = f"if(octet_length(line) < {_MAX_EXTRA_FIELDS}, line, regexp_extract(line, {prefix_pattern}, 0))"
    options_expr = (
        f"""map('escape', '"', 'maxColumns', '{num_fields + _MAX_EXTRA_FIELDS}')"""
    )
    parsed_expr = f"from_csv({record_expr}, '{', '.join(f'{name} string' for name in field_names)}', {options_expr})"
    array_expr = f"array({', '.join(f'parsed.{name}' for name in field_names)})"
    cells_expr = (
        f"if({_NEEDS_PARSER}, transform(array({parsed_expr}), parsed -> {array_expr}), "
        f"array(split(line, ',', {num_fields + 1})))"
    )
    # A separate expression per position would generate a method too large for the JVM to compile.
    fields_expr = (
        f"transform(positions, place -> {empty_to_null('get(cells, place - 1)')})"
    )
    return records_df.selectExpr("*", f"explode({cells_expr}) AS cells").selectExpr(
        *passthrough_columns, "line_no", f"if(is_broken, NULL, {fields_expr}) AS fields"
    )


def _with_range_context(summaries_df: DataFrame) -> DataFrame:
    """Add each range's ``lines_before``, the end offsets of records crossing its start and stop
    (``skip_to`` and ``read_to``, 0 if none), and the 1-based ``positions`` of selected columns.
    """
    flips_state = "int(open_if_closed AND NOT open_if_open)"
    sets_state = "open_if_closed = open_if_open"
    last_set_state = f"last(if({sets_state}, int(open_if_closed) + flipped, NULL), true) {EARLIER_RANGES}"
    names_expr = f"regexp_extract_all(concat(string(header), ','), {_HEADER_NAME})"
    return (
        summaries_df.selectExpr(
            "*",
            f"coalesce(sum(lines) {EARLIER_RANGES}, 0) AS lines_before",
            f"coalesce(sum({flips_state}) {EARLIER_RANGES}, 0) AS flipped",
            f"coalesce(last(closes_at, true) {LATER_RANGES}, 0) AS read_to",
            rf"""transform({names_expr}, name -> btrim(name, '" \t\r\n')) AS names""",
        )
        .selectExpr(
            "*", f"(coalesce({last_set_state}, 0) + flipped) % 2 = 1 AS starts_open"
        )
        .selectExpr(
            "* EXCEPT (header, names, wanted)",
            "if(starts_open, coalesce(closes_at, read_to), 0) AS skip_to",
            "transform(wanted, name -> int(array_position(names, name))) AS positions",
        )
    )


def _summarize_range(source: pa.NativeFile, span: dict) -> dict:
    """Return a range's file header, line count and quote state transitions.

    ``closes_at`` is the end offset of the first line with unbalanced quotes if that line can close
    a quote, 0 if it cannot, and null if there is no such line.
    """
    lines, closes_at = _read_lines(source, span), None
    if lines.odd:
        closes_at = lines.bounds[lines.odd[0].index + 1] * lines.odd[0].closes
    quote_states = False, True
    for line in lines.odd:
        quote_states = [
            line.opens and not (is_open and line.closes) for is_open in quote_states
        ]
    summary = lines.header, len(lines.bounds) - 1, *quote_states, closes_at
    return {name: [value] for name, value in zip(_SUMMARY_SCHEMA.names, summary)}


def _split_records(source: pa.NativeFile, span: dict) -> dict:
    """Return records starting in a range, without line endings. The last may extend past it."""
    _, data, bounds, unbalanced_lines = _read_lines(source, span)
    is_record_start = bounds[:-1] >= span["skip_to"]
    is_malformed = np.zeros(len(bounds) - 1, bool)
    open_index = None
    for line in (line for line in unbalanced_lines if is_record_start[line.index]):
        if open_index is not None and line.closes:
            is_malformed[open_index] = is_record_start[
                open_index + 1 : line.index + 1
            ] = False
            open_index = None
        else:
            open_index, is_malformed[line.index] = (
                line.index if line.opens else None
            ), line.opens
    if open_index is not None and span["read_to"]:
        is_malformed[open_index] = is_record_start[open_index + 1 :] = False
        data += source.read_at(span["read_to"] - bounds[-1], bounds[-1])

    start_indices = np.flatnonzero(is_record_start)
    records = byte_ranges.slice_buffer(
        data, np.append(bounds[start_indices] - bounds[0], len(data))
    )
    return {
        "line_no": span["lines_before"] + 1 + start_indices,
        "text": pc.ascii_rtrim(records.view(pa.large_string()), "\r\n").view(
            records.type
        ),
        "is_broken": is_malformed[start_indices],
    }


def _read_lines(source: pa.NativeFile, span: dict) -> _RangeLines:
    """Read a range's lines, splitting on CR if the start of the file contains CR but no LF."""
    head = source.read_at(LOOK_AHEAD_BYTES, 0)
    line_sep = b"\r" if b"\r" in head[:-1] and b"\n" not in head else b"\n"
    header_start = _find_byte(
        source, rb"[^\r\n]", len(BOM_UTF8) * head.startswith(BOM_UTF8)
    )
    header_end, start, stop = (
        min(
            _find_byte(source, line_sep, max(header_start, offset - 1)) + 1,
            source.size(),
        )
        for offset in (header_start, span["start"], span["stop"])
    )
    data = source.read_at(stop - start, start)
    byte_values = np.frombuffer(data, np.uint8)
    line_ends = np.flatnonzero(byte_values[:-1] == ord(line_sep)) + 1
    bounds = (
        np.concatenate([[0], line_ends, [len(data)]]) if data else np.zeros(1, np.int64)
    )
    quote_counts = np.diff(
        np.searchsorted(np.flatnonzero(byte_values == ord('"')), bounds)
    )
    unbalanced_lines = []
    for index in np.flatnonzero(quote_counts % 2):
        line = data[bounds[index] : bounds[index + 1]]
        unbalanced_lines.append(
            _UnbalancedQuoteLine(
                index,
                bool(_OPENS_QUOTE.fullmatch(line)),
                bool(_CLOSES_QUOTE.fullmatch(line)),
            )
        )
    return _RangeLines(
        source.read_at(header_end - header_start, header_start),
        data,
        start + bounds,
        unbalanced_lines,
    )


def _find_byte(source: pa.NativeFile, byte_pattern: bytes, offset: int) -> int:
    """Return the position of the first match at or after ``offset``, or the file size if none."""
    for start in range(offset, source.size(), LOOK_AHEAD_BYTES):
        if match := re.search(byte_pattern, source.read_at(LOOK_AHEAD_BYTES, start)):
            return start + match.start()
    return source.size()
