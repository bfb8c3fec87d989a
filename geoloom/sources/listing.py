"""List a landing folder's entries and validate that their names define an unambiguous order."""

from collections.abc import Sequence

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame, SparkSession

from geoloom.functions.expressions import all_not_null, columns
from geoloom.storage.files import Folder, resolve_file_system

_ENTRY_SCHEMA = pa.schema(
    {
        "name": pa.string(),
        "path": pa.string(),
        "is_file": pa.bool_(),
        "size": pa.int64(),
        "changed_s": pa.int64(),
    }
)


def list_entries(spark: SparkSession, path: str) -> DataFrame:
    """List non-hidden entries with ``name``, ``path``, ``is_file``, ``size`` and ``landed_at``.

    The driver holds one row per entry, which is less than Spark needs to plan a scan of the folder.
    """
    folder = Folder(spark, path)
    file_system, root = resolve_file_system(folder.path)
    file_infos = file_system.get_file_info(
        arrow_fs.FileSelector(root, allow_not_found=True)
    )
    rows = [
        {
            "name": entry.base_name,
            "path": folder.locate(entry.base_name),
            "is_file": entry.is_file,
            "size": entry.size,
            "changed_s": (entry.mtime_ns or 0) // 10**9,
        }
        for entry in file_infos
        if not entry.base_name.startswith((".", "_"))
    ]
    mtime_expr = "timestampadd(SECOND, changed_s, TIMESTAMP_NTZ '1970-01-01 00:00:00')"
    entries_df = spark.createDataFrame(pa.Table.from_pylist(rows, _ENTRY_SCHEMA))
    return entries_df.selectExpr("* EXCEPT (changed_s)", f"{mtime_expr} AS landed_at")


def validate_file_order(files_df: DataFrame, order_cols: Sequence[str]) -> None:
    """Raise an error if a file's ``order_cols`` contain a null or duplicate another file's.

    ``files_df`` must have a ``name`` column.
    """
    ambiguous_row = (
        files_df.groupBy(*order_cols)
        .agg(*columns("min(name) AS first", "max(name) AS last"))
        .filter(f"first <> last OR NOT ({all_not_null(order_cols)})")
        .first()
    )
    if ambiguous_row:
        names = " and ".join(sorted({ambiguous_row["first"], ambiguous_row["last"]}))
        raise ValueError(
            f"cannot tell the order of {names}: give each file a counter, a time or a part number "
            "of its own, as in 17, 20240301_0800 or 20240301_part1060"
        )
