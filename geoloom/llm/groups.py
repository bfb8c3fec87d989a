"""Helpers for adding group-level values to rows when group sizes may be heavily skewed."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, first, pmod, xxhash64

from geoloom.operators.ordering import find_skewed_keys, repartition_for_fanout
from geoloom.session import get_shuffle_partitions

_COPIES_PER_TASK = 1_000


def with_salt(df: DataFrame, id_col: str) -> DataFrame:
    """Add a ``salt`` column that splits each group into as many buckets as shuffle partitions."""
    return df.withColumn(
        "salt", pmod(xxhash64(id_col), get_shuffle_partitions(df.sparkSession))
    )


def salted_left_join(
    df: DataFrame, lookup: DataFrame, key: str, id_col: str
) -> DataFrame:
    """Left-join ``df`` to a ``lookup`` table that is unique on ``key``, salting to split hot keys.

    Lookup rows are replicated only for the salts that occur with their key, so the lookup table
    never has more rows than ``df``.
    """
    salted = with_salt(df, id_col)
    replicated = salted.select(key, "salt").distinct().join(lookup, key)
    return salted.join(replicated, [key, "salt"], "left").drop("salt")


def with_group_extreme(
    df: DataFrame,
    key: str,
    id_col: str,
    agg_func: Callable[..., Column],
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add ``output_col`` with the ``agg_func`` (``F.min`` or ``F.max``) of ``value`` per ``key``.

    The result is null for single-row groups, which keeps the joined table small.
    """
    salted = with_salt(df, id_col)
    window = Window.partitionBy(key)
    partial_aggs = salted.groupBy(key, "salt").agg(
        agg_func(value).alias(output_col), count("*").alias("rows")
    )
    group_aggs = partial_aggs.withColumns(
        {
            output_col: agg_func(output_col).over(window),
            "rows": F.sum("rows").over(window),
        }
    )
    return salted.join(
        group_aggs.filter("rows > 1").drop("rows"), [key, "salt"], "left"
    ).drop("salt")


def with_copy_number(df: DataFrame, id_col: str) -> DataFrame:
    """Return each row as a ``row`` struct, with a ``copy_no`` numbering identical rows from 0.

    The result is independent of partitioning. Only rows with duplicate ids are shuffled, and
    identical rows only once per task. Null is treated as a regular id.
    """
    wrapped = df.selectExpr(
        f"xxhash64({id_col}) AS id", "struct(*) AS row", "0L AS copy_no"
    )
    duplicate_ids = find_skewed_keys(wrapped, ["id"], rows_per_task=1)
    if duplicate_ids is None:
        return wrapped.drop("id")
    copy_ranges = (
        wrapped.join(duplicate_ids, "id", "left_semi")
        .groupBy(expr("sha2(to_json(row), 256) AS digest"))
        .agg(first("row").alias("row"), count("*").alias("copies"))
        .withColumn(
            "first", expr(f"explode(sequence(0, copies - 1, {_COPIES_PER_TASK}))")
        )
    )
    copy_no_sql = f"explode(sequence(first, least(first + {_COPIES_PER_TASK}, copies) - 1)) AS copy_no"
    numbered = repartition_for_fanout(copy_ranges, ["digest", "first"]).selectExpr(
        "row", copy_no_sql
    )
    return wrapped.join(duplicate_ids, "id", "left_anti").drop("id").union(numbered)
