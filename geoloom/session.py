"""Spark session setup, tuning and concurrency helpers."""

import math
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Split skewed join partitions at lower thresholds, even if that introduces an extra shuffle.
SKEW_SETTINGS = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
}

# Compressed rows expand roughly 30x in memory in a task that sorts them more than once.
TASK_BYTES = 8 << 20
TASK_SETTINGS = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": TASK_BYTES,
    "spark.sql.files.maxPartitionBytes": 2 * TASK_BYTES,
}

_INITIAL_WIDTH = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
# Tracks the last initialPartitionNum set by this library, to detect user overrides.
_CHOSEN_WIDTH = "spark.geoloom.chosenPartitionNum"

BATCH_BYTES = 4 << 20
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    app_name: str, master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. The master and resources come from ``spark-submit`` unless given."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def set_defaults(spark: SparkSession, settings: Mapping[str, str | int]) -> None:
    """Apply each setting that is not already set on the session."""
    for key, value in settings.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def enable_skew_join(spark: SparkSession) -> None:
    """Apply the AQE skew join defaults without overriding existing session settings."""
    set_defaults(spark, SKEW_SETTINGS)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the size of Arrow batches sent to Python, unless already configured.

    Batches are held off-heap in both the JVM and Python, where Spark cannot track or spill them.
    """
    set_defaults(spark, {_BATCH_SETTING: BATCH_BYTES})


def tune_shuffle_partitions(spark: SparkSession, input_bytes: int) -> None:
    """Scale the partition count with the input size, preserving user overrides.

    AQE coalesces small shuffle partitions but does not split uniformly large ones, so the initial
    partition count is derived from the input size.
    """
    if input_bytes > TASK_BYTES:
        set_defaults(spark, TASK_SETTINGS)
    if spark.conf.get(_INITIAL_WIDTH, None) != spark.conf.get(_CHOSEN_WIDTH, None):
        return
    num_partitions = math.ceil(input_bytes / TASK_BYTES)
    for key in (_INITIAL_WIDTH, _CHOSEN_WIDTH):
        if num_partitions > get_shuffle_partitions(spark):
            spark.conf.set(key, num_partitions)
        else:
            spark.conf.unset(key)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_initial_shuffle_partitions(spark: SparkSession) -> int:
    """Return AQE's initial partition count, which :func:`tune_shuffle_partitions` may increase."""
    return int(spark.conf.get(_INITIAL_WIDTH, None) or get_shuffle_partitions(spark))


def get_max_parallelism(spark: SparkSession) -> int:
    """Return the larger of the default parallelism and the shuffle partition count."""
    return max(spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark))


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps concurrently so that short ones do not leave the cluster idle."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
