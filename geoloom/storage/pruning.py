"""Partition pruning and Parquet predicate pushdown based on the keys in a batch."""

from collections.abc import Callable, Sequence
from functools import cached_property
from itertools import batched

from pyspark.sql import DataFrame

from geoloom.functions.expressions import literal
from geoloom.operators.joins import broadcast_if_small, is_broadcastable
from geoloom.storage.scratch import materialize
from geoloom.storage.tables import Table

# Maximum number of values to collect and push down. Above this, a min/max range is pushed instead.
PUSHED_VALUES = 5_000

# Maximum IN-list length for which Parquet checks each value against the page statistics.
_LIST_LENGTH = 100
PUSHDOWN_SETTINGS = {"spark.sql.parquet.pushdown.inFilterThreshold": _LIST_LENGTH}

# Use small pages without dictionary encoding, so an index point lookup reads only a few kilobytes.
_INDEX_LAYOUT = {
    "parquet.page.row.count.limit": 500,
    "parquet.block.size": 8 << 20,
    "parquet.enable.dictionary": False,
}


class KeyScope:
    """Filters a table by the keys in a batch.

    ``keys_df`` holds a subset of the table's columns and must be cheap to read.
    """

    def __init__(self, table: Table, keys_df: DataFrame):
        self._table = table
        self._keys = keys_df
        self.columns = keys_df.columns

    def partitions(self) -> dict[str, list[int] | None]:
        """Map each partition column to the values the keys fall in, or ``None`` if unrestricted."""
        partition_exprs = self._table.partitions(self.columns)
        agg_exprs = [f"collect_set({expr})" for expr in partition_exprs.values()]
        partition_values = (
            self._keys.selectExpr(*agg_exprs).first() if partition_exprs else ()
        )
        return dict.fromkeys(self._table.partitions()) | dict(
            zip(partition_exprs, partition_values)
        )

    def select(self, rows: DataFrame) -> DataFrame:
        """Return the rows that match a key. The scan skips pages that cannot contain a match."""
        candidates_df = self._in_groups(rows.filter(self._condition))
        return candidates_df.join(
            broadcast_if_small(*self._distinct), self.columns, "left_semi"
        )

    def select_dealt(
        self, rows: DataFrame, deal: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Return the matching rows, repartitioned by key with ``deal``, in a single shuffle."""
        keys_df, key_count = self._distinct
        if is_broadcastable(key_count):
            return deal(self.select(rows))
        # Use an inner join: Spark would push a semi join below the repartition and shuffle twice.
        return deal(self._in_groups(rows.filter(self._condition))).join(
            keys_df, self.columns
        )

    def exclude(self, rows: DataFrame) -> DataFrame:
        """Return the rows that do not match any key."""
        keys_df = broadcast_if_small(*self._distinct)
        unmatched_df = self._in_groups(rows).join(keys_df, self.columns, "left_anti")
        if self._groups is None:
            return unmatched_df
        return unmatched_df.unionByName(
            rows.join(self._groups, self.columns[0], "left_anti")
        )

    def _in_groups(self, rows: DataFrame) -> DataFrame:
        if self._groups is None:
            return rows
        return rows.join(self._groups, self.columns[0], "left_semi")

    @cached_property
    def _distinct(self) -> tuple[DataFrame, int]:
        keys_df = materialize(self._keys.distinct())
        return keys_df, keys_df.count()

    @cached_property
    def _groups(self) -> DataFrame | None:
        """The first key column's distinct values, if they can be broadcast but the keys cannot.

        For example, prefiltering many trips by feed avoids shuffling the rows of all other feeds.
        """
        keys_df, key_count = self._distinct
        if is_broadcastable(key_count) or len(self.columns) == 1:
            return None
        key_prefixes_df = materialize(keys_df.select(self.columns[0]).distinct())
        return (
            key_prefixes_df.hint("broadcast")
            if is_broadcastable(key_prefixes_df.count())
            else None
        )

    @cached_property
    def _condition(self) -> str:
        """A pushdown predicate on the table's first key column, which sorts its files or index."""
        key_col = self._table.key[0]
        data_type = self._table.columns[key_col]
        if key_col not in self.columns:
            return "true"

        def cast_literals(values: Sequence[str]) -> list[str]:
            return [f"CAST({literal(value)} AS {data_type})" for value in values]

        values_df = (
            self._keys.filter(f"{key_col} IS NOT NULL")
            .selectExpr(f"string({key_col})")
            .distinct()
        )
        values = sorted(row[0] for row in values_df.take(PUSHED_VALUES + 1))
        if len(values) > PUSHED_VALUES:
            bounds = self._keys.selectExpr(
                f"string(min({key_col}))", f"string(max({key_col}))"
            ).first()
            return "{0} >= {1} AND {0} <= {2}".format(key_col, *cast_literals(bounds))
        in_lists = (
            ", ".join(cast_literals(chunk)) for chunk in batched(values, _LIST_LENGTH)
        )
        return (
            " OR ".join(f"{key_col} IN ({in_list})" for in_list in in_lists) or "false"
        )


def write_key_index(index_df: DataFrame, key: Sequence[str], path: str) -> None:
    """Write a sorted key-to-``file`` index for a table that is not laid out by key."""
    index_df.orderBy(*key).write.options(**_INDEX_LAYOUT).parquet(path)
