"""Audit log of transit uploads, with each upload's outcome and row counts."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from geoloom.functions.expressions import columns
from geoloom.operators.versions import union_all

COUNT_COLUMNS = ("lines_read", "lines_skipped", "rows_stored")

_UPLOAD_KEY = ("feed_id", "load_seq.stamp", "load_seq.part")


def build_upload_audit(
    outcomes: DataFrame,
    validated_files: Iterable[DataFrame],
    tables: Iterable[DataFrame],
) -> DataFrame:
    """Return each upload's outcome and its counts of lines read, lines skipped and rows stored.

    ``validated_files`` holds the validated lines of all files, and ``tables`` all stored tables.
    A stored row is attributed to the upload that supplied its current version. All three counts
    are zero for an upload that was not imported.
    """
    count_dfs = [
        *(
            lines.selectExpr(*_UPLOAD_KEY, "1", "int(problems IS NOT NULL)", "0")
            for lines in validated_files
        ),
        *(table.selectExpr(*_UPLOAD_KEY, "0", "0", "1") for table in tables),
    ]
    join_key = ["feed_id", "stamp", "part"]
    totals = (
        union_all(df.toDF(*join_key, *COUNT_COLUMNS) for df in count_dfs)
        .groupBy(*join_key)
        .agg(*columns(*(f"sum({name}) AS {name}" for name in COUNT_COLUMNS)))
    )
    count_exprs = (
        f"if(outcome = 'imported', coalesce({name}, 0), 0) AS {name}"
        for name in COUNT_COLUMNS
    )
    entries = outcomes.join(totals, join_key, "left")
    return entries.selectExpr("upload", "feed_id", "outcome", *count_exprs, "reason")
