"""Write transit tables as GTFS feeds: one folder per feed, each with seven CSV files."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from geoloom.functions.expressions import literal
from geoloom.operators.transit.records import EXPORTED_COLUMNS, build_export_exprs
from geoloom.operators.versions import union_all
from geoloom.sinks.documents import DocumentLayout, write_documents
from geoloom.sources.feeds import GTFS_FEEDS
from geoloom.storage.scratch import materialize

LINES_PER_TASK = 2_000_000

# Each file is sorted by its first column, then by its secondary sort key if it has one.
_SECONDARY_SORT_KEYS = {
    "stop_times": "stop_order",
    "calendar_dates": "unix_date(exception_date)",
}
_NEEDS_QUOTES = literal(r'[",\r\n]|\A | \z')


def write_feeds(
    tables: Mapping[str, DataFrame],
    output_dir: str,
    lines_per_task: int = LINES_PER_TASK,
) -> None:
    """Write the seven tables, keyed by file name, to ``<output_dir>/<feed_id>/<file>.txt``.

    GTFS requires a single file per table. Large tables are sorted and written as part files in
    parallel, so only the final byte concatenation runs in a single task.
    """
    feed_ids_df = union_all(df.select("feed_id") for df in tables.values()).distinct()
    header_exprs = (
        f"('{name}' AS file_name, {literal(_build_header(name))} AS line)"
        for name in tables
    )
    headers_df = materialize(feed_ids_df).selectExpr(
        "feed_id",
        "'' AS first_field",
        "0 AS position",
        f"inline(array({', '.join(header_exprs)}))",
    )
    lines_df = union_all(
        [headers_df, *(_to_csv_lines(name, df) for name, df in tables.items())]
    )
    write_documents(
        lines_df.selectExpr("*", "concat(feed_id, '/', file_name) AS document"),
        ["first_field", "position"],
        lambda df: df,
        DocumentLayout(output_dir, lines_per_task, "txt"),
    )


def quote_csv_field(expr: str) -> str:
    """Return a SQL expression that formats a string as a CSV field, quoting it if needed."""
    quoted_expr = f"""concat('"', replace({expr}, '"', '""'), '"')"""
    return f"if({expr} RLIKE {_NEEDS_QUOTES}, {quoted_expr}, {expr})"


def _build_header(file_name: str) -> str:
    return ",".join(map(GTFS_FEEDS[file_name].spelling, EXPORTED_COLUMNS[file_name]))


def _to_csv_lines(file_name: str, df: DataFrame) -> DataFrame:
    column_types = dict(df.dtypes)
    field_exprs = (
        f"coalesce({quote_csv_field(name) if column_types.get(name) == 'string' else expr}, '')"
        for name, expr in zip(
            EXPORTED_COLUMNS[file_name], build_export_exprs(file_name)
        )
    )
    return df.selectExpr(
        "feed_id",
        f"'{file_name}' AS file_name",
        f"{EXPORTED_COLUMNS[file_name][0]} AS first_field",
        f"{_SECONDARY_SORT_KEYS.get(file_name, 0)} AS position",
        f"concat_ws(',', {', '.join(field_exprs)}) AS line",
    )
