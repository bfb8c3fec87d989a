"""Read raw records from any number of downloaded JSON files of any size.

The first digits in a file name are its stamp (see :mod:`geoloom.functions.file_names`), e.g.
``17.json`` or ``daily_20240301_0800.json``. Files with the same stamp form one batch and must have
part numbers: ``17_1.json``, ``17_2.json``. A name without digits has stamp 0. Records are ordered
by stamp, then part, then position.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from geoloom.functions.expressions import literal
from geoloom.functions.file_names import parse_timestamp_ms, parse_part_number
from geoloom.sources.archives import decompress
from geoloom.sources.feeds import (
    QUAKE_FEATURES,
    Feed,
    arrival_order_expr,
    to_ddl_schema,
)
from geoloom.sources.json_records import JsonLayout, read_records
from geoloom.sources.listing import list_entries, validate_file_order

_GEOJSON_LAYOUT = JsonLayout("features", own_member="geometry")
_STAMP_EXPR = "regexp_extract(substring_index(name, '.', 1), '[0-9].*', 0)"
_ORDER_KEY_EXPRS = (
    f"{parse_timestamp_ms(_STAMP_EXPR)} AS stamp",
    f"{parse_part_number(_STAMP_EXPR)} AS part",
)
_IS_COMPRESSED = "name RLIKE " + literal(r"\.(gz|bz2|xz)\z")
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def list_downloads(spark: SparkSession, path: str) -> DataFrame:
    """List the files in a folder, raising if their names do not define an unambiguous order."""
    files_df = list_entries(spark, path).filter("is_file").drop("is_file")
    validate_file_order(
        files_df.selectExpr("name", *_ORDER_KEY_EXPRS), ["stamp", "part"]
    )
    return files_df


def stream_downloads(reader: DataStreamReader, path: str) -> DataFrame:
    """Stream the metadata of the files in a folder without reading their contents."""
    return reader.load(path, "binaryFile", _BINARY_FILE_SCHEMA).selectExpr(
        "substring_index(path, '/', -1) AS name",
        "path",
        "length AS size",
        "convert_timezone('UTC', CAST(modificationTime AS timestamp_ntz)) AS landed_at",
    )


def read_downloads(files_df: DataFrame, feed: Feed) -> DataFrame:
    """Read the listed files, returning one row per record.

    An error response or unreadable file produces one row of null values with its name in
    ``skipped_file``. Loads skip that row and audits count it, so a failed download is reported
    without failing the job.
    """
    uncompressed_df = files_df.filter(f"NOT {_IS_COMPRESSED}").union(
        decompress(files_df.filter(_IS_COMPRESSED))
    )
    if feed is QUAKE_FEATURES:
        layout = _GEOJSON_LAYOUT
        values_expr = "nullif(record, 'null') AS feature"
    else:
        schema = to_ddl_schema(
            {feed.spelling(name): data_type for name, data_type in feed.fields.items()}
        )
        parsed_expr = (
            f"from_json(if(startswith(record, '{{'), record, NULL), '{schema}')"
        )
        layout = JsonLayout()
        values_expr = f"inline(array({parsed_expr})) AS ({', '.join(feed.fields)})"
    return read_records(
        uncompressed_df.selectExpr("*", *_ORDER_KEY_EXPRS), layout
    ).selectExpr(
        f"{arrival_order_expr('stamp', 'part', 'position')} AS load_seq",
        "landed_at",
        values_expr,
        "if(record IS NULL, name, NULL) AS skipped_file",
    )
