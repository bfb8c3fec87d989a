"""Format stored rows as GTFS text and profile the columns of uploaded records."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from geoloom.functions.expressions import columns, typed_literal, named_struct
from geoloom.functions.times import format_seconds_as_time
from geoloom.session import limit_arrow_batch_size
from geoloom.sources.feeds import GTFS_COLUMNS, WEEKDAYS

# Columns of each exported file. shape_dist_traveled is read but not stored.
EXPORTED_COLUMNS = {
    file_name: [name for name in names if name != "shape_dist_traveled"]
    for file_name, names in GTFS_COLUMNS.items()
}

# Expressions for fields that need more than a cast to string.
_FORMAT_EXPRS = {
    **{day: f"int({day})" for day in WEEKDAYS},
    **{
        date_col: f"replace(string({date_col}), '-')"
        for date_col in ("start_date", "end_date", "exception_date")
    },
    **{
        coord_col: f"replace(format_string('%.6f', {coord_col}), '-0.000000', '0.000000')"
        for coord_col in ("stop_lat", "stop_lon")
    },
    "arrival_time": format_seconds_as_time("arrival_s"),
    "departure_time": format_seconds_as_time("departure_s"),
    "stop_sequence": "stop_order",
}

_FILE_KEY_TYPES = {"feed_id": pa.int64(), "file_name": pa.string()}
_FIELD_POSITIONS = range(max(map(len, GTFS_COLUMNS.values())))
_AGGREGATES = {
    (f"{column}_{position}", agg_func): data_type
    for position in _FIELD_POSITIONS
    for column, agg_func, data_type in (
        ("value", "count", pa.int64()),
        ("length", "sum", pa.int64()),
        ("value", "min", pa.string()),
        ("value", "max", pa.string()),
    )
}
_BATCH_STATS_SCHEMA = pa.schema(
    _FILE_KEY_TYPES
    | {"count_all": pa.int64()}
    | {"_".join(agg): data_type for agg, data_type in _AGGREGATES.items()}
)


def build_export_exprs(file_name: str) -> list[str]:
    """Build SQL expressions that format a stored row's fields as GTFS text, preserving nulls."""
    return [
        f"string({_FORMAT_EXPRS.get(name, name)})"
        for name in EXPORTED_COLUMNS[file_name]
    ]


def profile_columns(records: DataFrame) -> DataFrame:
    """Compute completeness and min/max values per feed, file and column of uploaded records.

    Spark uses a sort-based aggregate for string min/max, so each Arrow batch is pre-aggregated
    and only the partial results are sorted and merged.
    """
    limit_arrow_batch_size(records.sparkSession)
    merge_exprs = (
        named_struct(
            {
                "filled_count": f"sum(value_{position}_count)",
                "total_length": f"coalesce(sum(length_{position}_sum), 0)",
                "min_value": f"min(value_{position}_min)",
                "max_value": f"max(value_{position}_max)",
            }
        )
        for position in _FIELD_POSITIONS
    )
    return (
        records.select(*_FILE_KEY_TYPES, "fields")
        .mapInArrow(_aggregate_batches, from_arrow_schema(_BATCH_STATS_SCHEMA))
        .groupBy(*_FILE_KEY_TYPES)
        .agg(
            *columns(
                "sum(count_all) AS line_count",
                f"array({', '.join(merge_exprs)}) AS figures",
            )
        )
        .withColumn("names", typed_literal(GTFS_COLUMNS, "map<string, array<string>>"))
        .selectExpr("*", "posexplode(names[file_name]) AS (position, column_name)")
        .selectExpr("*", "figures[position] AS figure")
        .select(*_FILE_KEY_TYPES, "column_name", "line_count", "figure.*")
    )


def _aggregate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        fields = batch["fields"]
        arrays = {name: batch[name] for name in _FILE_KEY_TYPES}
        offsets = fields.offsets.to_numpy()[:-1]
        field_counts = fields.value_lengths().fill_null(0).to_numpy()
        for position in _FIELD_POSITIONS:
            values = fields.values.take(
                pa.array(offsets + position, mask=field_counts <= position)
            )
            arrays[f"value_{position}"] = pc.if_else(pc.equal(values, ""), None, values)
            arrays[f"length_{position}"] = pc.utf8_length(values)
        grouped = pa.table(arrays).group_by(list(_FILE_KEY_TYPES), use_threads=False)
        batch_stats = grouped.aggregate([([], "count_all"), *_AGGREGATES])
        yield from batch_stats.select(_BATCH_STATS_SCHEMA.names).cast(
            _BATCH_STATS_SCHEMA
        ).to_batches()


def format_exported_records(records: DataFrame) -> DataFrame:
    """Format each record read from an exported feed as a pipe-delimited string."""
    cases = []
    for file_name, names in EXPORTED_COLUMNS.items():
        field_exprs = (
            f"coalesce(fields[{GTFS_COLUMNS[file_name].index(name)}], '')"
            for name in names
        )
        cases.append(
            f"WHEN '{file_name}' THEN concat_ws('|', {', '.join(field_exprs)})"
        )
    text_expr = f"CASE file_name {' '.join(cases)} END"
    return records.selectExpr("feed_id", "file_name", f"{text_expr} AS record_text")
