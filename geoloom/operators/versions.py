"""Deduplication and upserts for corrections, duplicate deliveries and incoming batches."""

from collections.abc import Callable, Iterable, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def filter_by_landing_time(
    raw: DataFrame, since: date | None, before: date | None
) -> DataFrame:
    """Keep raw rows where ``since <= landed_at < before``. ``None`` leaves that side unbounded."""
    for bound, comparison in ((since, ">="), (before, "<")):
        if bound is not None:
            raw = raw.filter(
                f"landed_at {comparison} TIMESTAMP_NTZ '{bound.isoformat()}'"
            )
    return raw


def get_first_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the first row according to ``order_by``.

    Spark plans this as a window group limit on both sides of the shuffle. Each input task emits
    at most one row per key, so heavily duplicated keys do not cause skew.
    """
    rank_expr = f"row_number() OVER (PARTITION BY {', '.join(key)} ORDER BY {', '.join(order_by)})"
    return df.selectExpr("*", f"{rank_expr} AS _rank").filter("_rank = 1").drop("_rank")


def get_latest_per_key(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the most recently loaded row for each key, including its null values."""
    return get_first_per_key(df, key, ["load_seq DESC"])


def merge(
    stored: DataFrame,
    batch: DataFrame,
    key: Sequence[str],
    recency: Sequence[str] = (),
    deal: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Upsert ``batch`` into ``stored``, returning one row per key.

    The batch row takes precedence unless the stored row is newer by the ``recency`` columns.
    ``deal`` may repartition the rows by a subset of the key so the next step reuses the shuffle.
    """
    combined = stored.selectExpr("*", "false AS _in_batch").unionByName(
        batch.selectExpr("*", "true AS _in_batch")
    )
    order_by = [f"{column} DESC" for column in (*recency, "_in_batch")]
    return get_first_per_key(deal(combined), key, order_by).drop("_in_batch")


def with_merge_outcome(
    merged: DataFrame, stored: DataFrame, batch: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Add an ``outcome`` to each merged row: ``inserted``, ``replaced`` or ``kept``."""
    key = list(key)
    outcomes = (
        batch.select(*key)
        .join(stored.selectExpr(*key, "'replaced' AS outcome"), key, "left")
        .fillna({"outcome": "inserted"})
    )
    return merged.join(outcomes, key, "left").fillna({"outcome": "kept"})


def update_columns(
    stored: DataFrame, updates: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Upsert the columns of ``updates`` into ``stored`` by key. Nulls overwrite stored values.

    Other columns and rows are unchanged. New keys are inserted with nulls in the other columns.
    """
    unknown_cols = set(updates.columns) - set(stored.columns)
    if unknown_cols:
        raise ValueError(f"no such columns to update: {sorted(unknown_cols)}")
    update_cols = [column for column in updates.columns if column not in key]
    packed_updates = updates.selectExpr(
        *key, f"struct({', '.join(update_cols)}) AS _update"
    )
    return stored.join(packed_updates, list(key), "full").selectExpr(
        *(
            (
                f"if(_update IS NULL, {name}, _update.{name}) AS {name}"
                if name in update_cols
                else name
            )
            for name in stored.columns
        )
    )
