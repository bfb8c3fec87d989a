"""Read raw records from GTFS feeds uploaded as zip archives, tar archives or plain folders.

Name the initial upload ``<feed>.zip`` and later ones ``<feed>_<stamp>.zip``, where the stamp is a
counter or timestamp (see :mod:`geoloom.functions.file_names`). An upload without a stamp sorts
first. A numeric ``<feed>`` is used as the feed ID; any other name is hashed to produce one.

Archives are extracted to the shared scratch folder. Each member is then read as a regular text
file, split across tasks according to its size.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from geoloom.functions.expressions import all_not_null, columns, typed_literal
from geoloom.functions.file_names import parse_timestamp_ms, parse_part_number
from geoloom.sources.archives import extract_archives
from geoloom.sources.csv_files import read_csv
from geoloom.sources.feeds import GTFS_COLUMNS, GTFS_FEEDS, arrival_order_expr
from geoloom.sources.listing import list_entries
from geoloom.storage.scratch import materialize

_HEADERS = {
    f"{file_name}.txt": [GTFS_FEEDS[file_name].spelling(name) for name in names]
    for file_name, names in GTFS_COLUMNS.items()
}

# Matches the feed name, an optional stamp, and up to two extensions (e.g. ".tar.gz").
_UPLOAD_NAME_PATTERN = (
    "(?s)^(.*?)(?:_([0-9][0-9T_-]*))?(?:[.][a-zA-Z][a-zA-Z0-9]{1,3}){0,2}$"
)
_ORDER_KEY_COLUMNS = ("feed_id", "stamp", "part")

_OUTCOME_EXPR = """CASE
    WHEN NOT has_place THEN ('unordered', 'its name gives it no place of its own in its feed')
    WHEN problem IS NOT NULL THEN ('damaged', problem AS col2)
    WHEN coalesce(members, 0) = 0 THEN ('empty', 'it holds none of the seven GTFS files')
    ELSE ('imported', string(NULL)) END"""


class Uploads(NamedTuple):
    """The result of reading a folder of uploads.

    ``outcomes`` has one row per ``upload``, with its ``feed_id``, ``stamp`` and ``part``. The
    ``outcome`` is ``imported`` on success, or ``damaged``, ``empty`` or ``unordered`` with a
    ``reason`` on failure.

    ``records`` has one row per record in the seven supported files of each imported upload. Failed
    uploads produce no records, even if partly readable. ``fields`` follows :data:`GTFS_COLUMNS`
    order regardless of the file's column order, and is null for a malformed record. ``load_seq``
    orders records by upload, then by line number.
    """

    outcomes: DataFrame
    records: DataFrame

    def problems(self) -> DataFrame:
        """Return malformed records and failed uploads, the latter with file name ``archive``."""
        failed_df = self.outcomes.filter("outcome <> 'imported'").selectExpr(
            "upload",
            "feed_id",
            "'archive'",
            arrival_order_expr("stamp", "part", "0"),
            "reason",
        )
        malformed_df = self.records.filter("fields IS NULL").selectExpr(
            "upload", "feed_id", "file_name", "load_seq", "'unclosed quote' AS problem"
        )
        return malformed_df.union(failed_df)


def read_uploads(spark: SparkSession, path: str) -> Uploads:
    """Validate each upload in a folder independently and read the valid ones."""
    uploads_df = _parse_upload_names(list_entries(spark, path))
    members_df = extract_archives(uploads_df, list(_HEADERS))
    summary_df = members_df.groupBy("name").agg(
        *columns("min(problem) problem", "count(member) members")
    )
    classified_df = uploads_df.join(summary_df, "name", "left").selectExpr(
        "name AS upload",
        "landed_at",
        *_ORDER_KEY_COLUMNS,
        f"inline(array({_OUTCOME_EXPR})) AS (outcome, reason)",
    )
    outcomes_df = materialize(classified_df)

    files_df = members_df.select(
        *columns(
            "name AS upload", "path", "size", "replace(member, '.txt') AS file_name"
        ),
        typed_literal(_HEADERS, "map<string, array<string>>")[col("member")].alias(
            "wanted"
        ),
    )
    files_df = files_df.join(outcomes_df.filter("outcome = 'imported'"), "upload")
    metadata_columns = ("upload", "landed_at", "feed_id", "file_name")
    records_df = read_csv(files_df, [*metadata_columns, "stamp", "part"]).selectExpr(
        *metadata_columns,
        f"{arrival_order_expr('stamp', 'part', 'line_no')} AS load_seq",
        "fields",
    )
    return Uploads(outcomes_df, records_df)


def select_file_records(records_df: DataFrame, file_name: str) -> DataFrame:
    """Select the records of one GTFS file and expand ``fields`` into named columns."""
    field_exprs = [
        f"fields[{index}] AS {name}"
        for index, name in enumerate(GTFS_COLUMNS[file_name])
    ]
    file_records_df = records_df.filter(f"file_name = '{file_name}'")
    return file_records_df.selectExpr("load_seq", "landed_at", "feed_id", *field_exprs)


def _parse_upload_names(uploads_df: DataFrame) -> DataFrame:
    feed_expr, stamp_expr = (
        f"regexp_extract(name, '{_UPLOAD_NAME_PATTERN}', {group})" for group in (1, 2)
    )
    has_unique_key = f"count(*) OVER (PARTITION BY {', '.join(_ORDER_KEY_COLUMNS)}) = 1"
    return uploads_df.selectExpr(
        "*",
        f"coalesce(try_cast({feed_expr} AS bigint), xxhash64({feed_expr})) AS feed_id",
        f"{parse_timestamp_ms(stamp_expr)} AS stamp",
        f"{parse_part_number(stamp_expr)} AS part",
    ).selectExpr(
        "*", f"{has_unique_key} AND {all_not_null(_ORDER_KEY_COLUMNS)} AS has_place"
    )
