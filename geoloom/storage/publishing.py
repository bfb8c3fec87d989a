"""Publish exports to a stable path that can be read without this library::

    <base_path>/current/                 only the latest successful run
    <base_path>/_runs/draft-3f2a/        an in-progress or failed run
    <base_path>/_runs/superseded-91bc/   an earlier run

A run is written to a staging folder, then promoted to ``current``. Replaced output is archived.
Spark and Hadoop readers skip ``_runs`` because of its leading underscore.
"""

import uuid
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial

import pyarrow as pa
from pyspark.sql import SparkSession

from geoloom.session import get_max_parallelism
from geoloom.storage.files import Folder, read_chunks, whole_file

CURRENT = "current"

_MAX_CONCURRENT_RENAMES = 16


class Export:
    """Publishes the runs of a single export. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, base_path: str):
        self._spark = spark
        self._home = Folder(spark, base_path)
        self.address = self._home.locate(CURRENT)

    def exists(self) -> bool:
        """Return whether a run has been published."""
        return self._home.exists(CURRENT)

    def unused_runs(self) -> list[str]:
        """List the run folders that are safe to delete.

        The list is empty while nothing is published, since any run could be the only copy.
        """
        return (
            list(map(self._home.locate, self._home.glob("_runs/*")))
            if self.exists()
            else []
        )

    @contextmanager
    def new_documents(self) -> Iterator[str]:
        """Yield a staging folder for independent files, such as maps, and publish them on success.

        Each file atomically replaces its previous version, so its path always holds a complete
        document even if the run is interrupted. Obsolete files are archived last, once all new
        files are in place.
        """
        staging_dir, archive_dir = self._start()
        yield self._home.locate(staging_dir)
        if not self.exists():
            self._home.rename(staging_dir, CURRENT)
            return
        old_files = self._home.files(CURRENT)
        new_files = self._home.files(staging_dir)
        self._copy(old_files & new_files, archive_dir)
        self._move(new_files, staging_dir, CURRENT)
        self._move(old_files - new_files, CURRENT, archive_dir)

    @contextmanager
    def new_run(self) -> Iterator[str]:
        """Yield a staging folder and publish its files as a unit on success.

        The whole folder is swapped with two renames, so readers never see a mix of two runs. A
        crash between the renames leaves nothing at the published path until the next run.
        """
        staging_dir, archive_dir = self._start()
        yield self._home.locate(staging_dir)
        try:
            if self.exists():
                self._home.rename(CURRENT, archive_dir)
            self._home.rename(staging_dir, CURRENT)
        except BaseException:
            if self._home.exists(archive_dir) and not self.exists():
                self._home.rename(archive_dir, CURRENT)
            raise

    def _start(self) -> tuple[str, str]:
        run_id = uuid.uuid4().hex
        self._home.create_folder(f"_runs/draft-{run_id}")
        return f"_runs/draft-{run_id}", f"_runs/superseded-{run_id}"

    def _copy(self, names: set[str], target: str) -> None:
        """Copy published files on the executors, so no content passes through the driver."""
        if names:
            names_df = self._spark.createDataFrame(pa.table({"name": sorted(names)}))
            repartitioned_df = names_df.repartition(
                min(len(names), get_max_parallelism(self._spark))
            )
            copy_partition = partial(
                _copy_files, self.address, self._home.locate(target)
            )
            repartitioned_df.mapInArrow(copy_partition, names_df.schema).count()

    def _move(self, names: Iterable[str], source: str, target: str) -> None:
        def move_file(name: str) -> None:
            self._home.replace(f"{source}/{name}", f"{target}/{name}")

        with ThreadPoolExecutor(_MAX_CONCURRENT_RENAMES) as pool:
            list(pool.map(move_file, sorted(names)))


def _copy_files(
    source: str, target: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for name in batch["name"].to_pylist():
            with whole_file(f"{target}/{name}") as output_stream:
                output_stream.writelines(read_chunks(f"{source}/{name}"))
        yield batch
