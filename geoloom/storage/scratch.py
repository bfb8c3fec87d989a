"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def get_scratch_root(spark: SparkSession) -> str:
    """Return this application's folder in the shared checkpoint location.

    ``spark.checkpoint.dir`` is optional only in local mode, where all tasks share one disk.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_CONF, None)
        if not checkpoint_dir and sc.master.partition("[")[0] != "local":
            raise ValueError(
                f"set {CHECKPOINT_DIR_CONF} to a folder that all executors can reach"
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="geoloom-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path for a new scratch folder."""
    return f"{get_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` so that the result is computed once and survives executor loss."""
    get_scratch_root(rows.sparkSession)
    return rows.checkpoint()


def materialize_and_release(rows: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but also clean up the upstream shuffle files immediately.

    Spark otherwise keeps them until garbage collection. ``rows`` must not be used again.
    """
    checkpointed_df = materialize(rows)
    rows._jdf.queryExecution().toRdd().cleanShuffleDependencies(True)
    return checkpointed_df


def materialize_as_parquet(
    rows: DataFrame, prefix: str, *partition_by: str
) -> DataFrame:
    """Like :func:`materialize`, but write Parquet so that readers benefit from column pruning."""
    path = new_scratch_path(rows.sparkSession, prefix)
    rows.write.parquet(path, partitionBy=list(partition_by))
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
