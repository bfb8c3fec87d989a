"""Join helpers that handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, greatest

# Maximum number of narrow rows (a few IDs and numbers) to broadcast, a few megabytes in total.
BROADCAST_ROWS = 100_000


def look_up(
    rows: DataFrame, lookup_df: DataFrame, key: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows`` to ``lookup_df``, which must be unique on the join key.

    Spark's skew join optimisation applies only if both sides come directly from a shuffle. A table
    just grouped by the key needs no shuffle, which would disable it. Wrapping the key in a no-op
    expression hides that partitioning from the planner. This adds no cost to a broadcast join.
    """
    rekeyed_df = lookup_df.withColumn(key[-1], greatest(key[-1], key[-1]))
    return rows.join(rekeyed_df, list(key), how)


def shuffle_hash_lookup(
    rows: DataFrame, lookup_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Run an inner :func:`look_up` as a shuffle hash join with ``lookup_df`` as the build side.

    Spark estimates the size of a joined table as the product of its inputs. Without the hint it
    would sort ``rows``, or broadcast them to the few tasks that read the lookup table. Build-side
    partitions are balanced because the keys are unique.
    """
    return look_up(rows, lookup_df.hint("shuffle_hash"), key, "inner")


def is_broadcastable(row_count: int) -> bool:
    """Return whether a narrow table with ``row_count`` rows is small enough to broadcast."""
    return row_count <= BROADCAST_ROWS


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if ``row_count`` is within the threshold."""
    return broadcast(df) if is_broadcastable(row_count) else df
