"""Row numbering and lead operations that avoid processing a skewed group in a single task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, get

from geoloom.functions.expressions import columns, typed_literal
from geoloom.operators.joins import broadcast_if_small
from geoloom.session import get_initial_shuffle_partitions
from geoloom.storage.scratch import materialize

# Maximum number of rows from one group to sort in a single task.
GROUP_ROWS_PER_TASK = 200_000

# Number of low bits in monotonically_increasing_id() that hold the row index.
# The upper bits hold the partition ID.
_ROW_BITS = 33


def repartition_for_fanout(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Repartition by ``key`` before a step that multiplies the row count.

    Spark sizes tasks by their input, so a small input that grows a hundredfold would otherwise run
    on very few tasks. The partition count scales with the job's input, as for any other shuffle.
    """
    return df.repartition(get_initial_shuffle_partitions(df.sparkSession), *key)


def with_global_row_number(
    df: DataFrame, order_by: Sequence[str], output_col: str, first: int = 0
) -> DataFrame:
    """Sort ascending by the ``order_by`` expressions and add consecutive row numbers.

    Each task numbers its own range of a distributed sort. ``order_by`` must have no ties.
    """
    return zip_with_index(df.orderBy(*columns(*order_by)), output_col, first)


def zip_with_index(df: DataFrame, output_col: str, first: int = 0) -> DataFrame:
    """Add a consecutive index in the current partition order, without shuffling the rows.

    Per-partition counts are collected to compute the offsets. The rows are checkpointed because
    recomputing them, e.g. after a sort with sampled range boundaries, could invalidate the counts.
    """
    with_ids = materialize(
        df.selectExpr("*", "monotonically_increasing_id() AS _place")
    )
    partition_expr = f"int(shiftright(_place, {_ROW_BITS}))"
    counts = dict(with_ids.groupBy(expr(partition_expr)).count().collect())
    sizes = (
        counts.get(partition_id, 0) for partition_id in range(max(counts, default=0))
    )
    offsets = typed_literal(list(accumulate(sizes, initial=first)), "array<bigint>")
    row_index = get(offsets, expr(partition_expr)) + expr(
        f"_place & {2**_ROW_BITS - 1}"
    )
    return with_ids.withColumn(output_col, row_index).drop("_place")


def find_skewed_keys(
    df: DataFrame, group_cols: Sequence[str], rows_per_task: int = GROUP_ROWS_PER_TASK
) -> DataFrame | None:
    """Return the keys of groups too large for a window, or ``None`` if there are none."""
    skewed_keys = (
        df.groupBy(*group_cols).count().filter(f"count > {rows_per_task}").drop("count")
    )
    if skewed_keys.isEmpty():
        return None
    skewed_keys = materialize(skewed_keys)
    return broadcast_if_small(skewed_keys, skewed_keys.count())


def number_skewed_groups(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Number each group's rows from 1 by ``order_by``, using a distributed sort."""
    numbered = with_global_row_number(df, [*group_cols, *order_by], "_overall")
    offsets = materialize(
        numbered.groupBy(*group_cols).agg(expr("min(_overall) AS _start"))
    )
    return numbered.join(
        broadcast_if_small(offsets, offsets.count()), list(group_cols)
    ).selectExpr(*df.columns, f"_overall - _start + 1 AS {output_col}")


def with_lead_value(
    df: DataFrame,
    group_cols: Sequence[str],
    position_col: str,
    value_col: str,
    output_col: str,
    rows_per_task: int = GROUP_ROWS_PER_TASK,
) -> DataFrame:
    """Add the next row's non-null ``value_col`` within each group, dropping the group's last row.

    ``position_col`` must number each group's rows consecutively from 1. Groups are split into
    blocks to bound the window size. The first row of each block is also copied to the end of the
    previous block, so no pair is lost at a block boundary.
    """
    block_id = f"{position_col} div {rows_per_task}"
    block_ids = f"if({position_col} % {rows_per_task} = 0, array({block_id} - 1, {block_id}), array({block_id}))"
    window = f"PARTITION BY {', '.join(group_cols)}, _block ORDER BY {position_col}"
    return (
        df.selectExpr("*", f"explode({block_ids}) AS _block")
        .selectExpr("*", f"lead({value_col}) OVER ({window}) AS {output_col}")
        .filter(f"{output_col} IS NOT NULL")
        .drop("_block")
    )
