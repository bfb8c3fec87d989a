"""Versioned Parquet tables and exports with atomic commits.

Overwriting a Parquet directory deletes the old rows before the new ones are in place, so a failure
mid-write loses the table. Here Spark always writes to a new directory, and a versioned manifest
then lists the directories and files that make up the table::

    tables/daily_measurement/write=3f2a/year=2023/bucket=7/part-00000.parquet
    tables/daily_measurement/_versions/00000002.json

Readers use the latest manifest. An interrupted write commits nothing, and a DataFrame that was
read earlier stays valid. Files are never deleted; :meth:`Warehouse.unused_files` lists those that
a retention job can remove. Each table supports only one writer at a time.

Exports are stored under ``exports/<name>``; see :mod:`geoloom.storage.publishing`.
"""

import json
import math
import uuid
from collections.abc import Callable, Mapping, Sequence
from fnmatch import fnmatch
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from geoloom.functions.expressions import columns
from geoloom.operators import versions
from geoloom.operators.joins import is_broadcastable
from geoloom.session import (
    get_max_parallelism,
    set_defaults,
    get_shuffle_partitions,
    get_initial_shuffle_partitions,
)
from geoloom.sources.feeds import to_ddl_schema
from geoloom.storage.files import Folder
from geoloom.storage.pruning import PUSHDOWN_SETTINGS, KeyScope, write_key_index
from geoloom.storage.publishing import Export
from geoloom.storage.scratch import materialize
from geoloom.storage.tables import NUM_BUCKETS, FIRST_YEAR, LAST_YEAR, Table

# Within these limits, rewriting all candidate files is faster than scanning them for matching rows.
FEW_FILES = 64
FEW_BYTES = 32 << 20

# Also skip that scan for a large batch with at least this fraction of the candidates' row count.
BULK_SHARE = 0.25

# Up to this size, reading a write's keys from its data files is as fast as using an index.
SMALL_WRITE_BYTES = 4 << 20

_FOLDER_COLUMNS = {"write": "string", "year": "int", "bucket": "int"}

# If this is unset, Spark starts a task for every file or directory that it lists.
_LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


class Manifest(NamedTuple):
    """The paths that make up one version of a table."""

    version: int
    paths: Sequence[str]
    is_absent: bool = False


class Warehouse:
    """Manages the tables and exports under one root directory."""

    def __init__(self, spark: SparkSession, path: str, few_files: int = FEW_FILES):
        set_defaults(
            spark, {**PUSHDOWN_SETTINGS, _LISTING_TASKS: get_max_parallelism(spark)}
        )
        self._spark = spark
        self._few_files = few_files
        self.folder = Folder(spark, path)

    def size(self) -> int:
        """Return the total size of all tables in bytes, including retained earlier versions."""
        return self.folder.size("tables") if self.folder.exists("tables") else 0

    def exists(self, table: Table) -> bool:
        """Return whether the table has been written, even if empty, and not dropped since."""
        return not self._current(table.home).is_absent

    def version(self, table: Table) -> int:
        """Return the table's current version, which increases with every commit."""
        return self._current(table.home).version

    def read(
        self, table: Table, first_year: int | None = None, last_year: int | None = None
    ) -> DataFrame:
        """Read the table with its declared schema. The result is empty if it was never written.

        The year bounds only prune partitions. They do not replace a row filter.
        """
        df = self._scan(table, self._current(table.home).paths, first_year, last_year)
        return df.drop(*_FOLDER_COLUMNS)

    def matching(self, table: Table, keys_df: DataFrame) -> DataFrame:
        """Return the rows matching ``keys_df`` (e.g. station IDs), reading only candidate files.

        Rows of a bucketed table are partitioned as they would be for a write, so per-station
        processing and writing its result need no further shuffle.
        """
        scope = KeyScope(table, keys_df)
        files = self._candidates(table, self._current(table.home).paths, scope)
        df = self._scan(table, sorted(files))
        repartition = partial(self._in_buckets, table)
        return scope.select_dealt(df, repartition).select(*table.columns)

    def replace(self, table: Table, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``, creating it if needed."""
        version = self._current(table.home).version
        write_dir = self._write(table, self._clustered(table, rows))
        self._publish(table.home, Manifest(version + 1, [write_dir]))

    def compact(self, table: Table) -> None:
        """Rewrite the table, if it exists, range-partitioned by its clustering or sort columns."""
        version, _, is_absent = self._current(table.home)
        if not is_absent:
            df = self.read(table).repartitionByRange(
                *columns(*(table.cluster_by or table.order))
            )
            self._publish(table.home, Manifest(version + 1, [self._write(table, df)]))

    def drop(self, table: Table) -> None:
        """Mark the table as dropped, so that it is treated as never written."""
        version = self._current(table.home).version
        self._publish(table.home, Manifest(version + 1, [], is_absent=True))

    def upsert(self, table: Table, rows: DataFrame, *, force: bool = False) -> None:
        """Upsert ``rows``, which must have unique keys, creating the table if needed.

        An incoming row replaces the entire existing row, unless the existing one is newer according
        to the table's ``recency`` columns. ``force`` skips the recency check.
        """
        if not self.exists(table):
            self.replace(table, rows)
            return
        recency = () if force else table.recency
        repartition = partial(self._in_buckets, table)
        merge = partial(
            versions.merge, key=table.key, recency=recency, deal=repartition
        )
        self.rewrite(table, table.conform(rows), table.key, merge)

    def update_columns(self, table: Table, updates_df: DataFrame) -> None:
        """Update the columns in ``updates_df`` by key, leaving all other columns unchanged.

        New keys are inserted with nulls in the other columns.
        """
        self.rewrite(
            table,
            updates_df,
            table.key,
            partial(versions.update_columns, key=table.key),
        )

    def replace_groups(
        self, table: Table, groups: DataFrame, rows: DataFrame
    ) -> DataFrame:
        """Replace all existing rows matching ``groups`` (e.g. station IDs) with ``rows``.

        Returns the groups' new rows, read back from storage.
        """

        def replace_rows(existing_df: DataFrame, keys_df: DataFrame) -> DataFrame:
            return existing_df.join(keys_df, groups.columns, "left_anti").unionByName(
                rows
            )

        return self._rewrite(
            table, groups, groups.columns, replace_rows, drops_matches=True
        )()

    def delete(self, table: Table, keys_df: DataFrame) -> None:
        """Delete the rows matching ``keys_df``."""
        self.replace_groups(
            table, keys_df, self._scan(table, []).drop(*_FOLDER_COLUMNS)
        )

    def rewrite(
        self,
        table: Table,
        batch_df: DataFrame,
        join_keys: Sequence[str],
        merge: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        """Replace rows matching the batch on ``join_keys`` with ``merge(existing_df, batch_df)``.

        Only candidate files are read. ``merge`` must pass non-matching rows through unchanged.
        With many or large files, those rows are copied directly and never reach ``merge``.
        """
        self._rewrite(table, batch_df, join_keys, merge, drops_matches=False)

    def _rewrite(
        self,
        table: Table,
        batch_df: DataFrame,
        join_keys: Sequence[str],
        merge: Callable[[DataFrame, DataFrame], DataFrame],
        drops_matches: bool,
    ) -> Callable[[], DataFrame]:
        """Rewrite the affected files and return a function that reads the new matching rows."""
        version, paths, _ = self._current(table.home)
        batch_df = materialize(batch_df)
        scope = KeyScope(table, batch_df.select(*join_keys))
        affected_files = self._candidates(table, paths, scope)
        match_counts = {}
        if self._is_worth_searching(table, affected_files, batch_df):
            locations_df = scope.select(
                self._located(table, sorted(affected_files), join_keys)
            )
            match_counts = dict(locations_df.groupBy("file").count().collect())
            affected_files = set(match_counts)
        existing_df, new_dirs = (
            self._scan(table, sorted(affected_files)).drop(*_FOLDER_COLUMNS),
            [],
        )
        if match_counts and sum(match_counts.values()) < existing_df.count():
            existing_df, new_dirs = scope.select(existing_df), [
                self._write(table, scope.exclude(existing_df))
            ]
        all_rows_match = bool(match_counts) or not affected_files
        if all_rows_match and drops_matches:
            existing_df = existing_df.filter("false")
        new_dirs.append(
            self._write(table, self._clustered(table, merge(existing_df, batch_df)))
        )

        retained_paths = []
        affected_dirs = {name.partition("/")[0] for name in affected_files}
        for path in paths:
            entries = self._data_files(table, path) if path in affected_dirs else {path}
            retained_paths += sorted(entries - affected_files)
        non_empty_dirs = [
            write_dir for write_dir in new_dirs if self._data_files(table, write_dir)
        ]
        self._publish(
            table.home, Manifest(version + 1, [*retained_paths, *non_empty_dirs])
        )

        def read_matches() -> DataFrame:
            df = self._scan(table, new_dirs[-1:]).select(*table.columns)
            return (
                df
                if all_rows_match
                else df.join(batch_df, list(join_keys), "left_semi")
            )

        return read_matches

    def unused_files(self, table: Table) -> list[str]:
        """List unreferenced files left by earlier versions and uncommitted writes."""
        active_paths = set(self._current(table.home).paths)
        files = self._data_files(table, "write=*")
        unused = [
            f"{table.home}/{name}"
            for name in files
            if not _is_in_manifest(name, active_paths)
        ]
        active_indexes = {_get_index_path(table, path) for path in active_paths}
        index_files = self.folder.glob(f"{_get_index_path(table, '*')}/part-*")
        unused += [
            name
            for name in index_files
            if name.rpartition("/")[0] not in active_indexes
        ]
        return sorted(map(self.folder.locate, unused))

    def export(self, name: str) -> Export:
        """Return the named export, whether or not it has been written."""
        return Export(self._spark, self.folder.locate(f"exports/{name}"))

    def unused_runs(self) -> list[tuple[str, str]]:
        """List the export name and directory of each superseded or unpublished run."""
        names = (
            path.removeprefix("exports/") for path in self.folder.glob("exports/*")
        )
        return [
            (name, run) for name in names for run in self.export(name).unused_runs()
        ]

    def _current(self, table_dir: str) -> Manifest:
        manifest_paths = self.folder.glob(f"{table_dir}/_versions/*.json")
        if not manifest_paths:
            return Manifest(0, [], is_absent=True)
        return Manifest(**json.loads(self.folder.read_text(manifest_paths[-1])))

    def _publish(self, table_dir: str, manifest: Manifest) -> None:
        manifest_path = f"{table_dir}/_versions/{manifest.version:08d}.json"
        self.folder.create_text(manifest_path, json.dumps(manifest._asdict()))

    def _scan(
        self,
        table: Table,
        paths: Sequence[str],
        first_year: int | None = None,
        last_year: int | None = None,
    ) -> DataFrame:
        schema = {**table.columns, **_FOLDER_COLUMNS}
        if not paths:
            null_exprs = (
                f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in schema.items()
            )
            return self._spark.range(0).selectExpr(*null_exprs).limit(0)
        base_path = self.folder.locate(table.home)
        reader = self._spark.read.schema(to_ddl_schema(schema)).option(
            "basePath", base_path
        )
        df = reader.parquet(*(f"{base_path}/{path}" for path in paths))
        if first_year is not None:
            df = df.filter(f"year >= {min(first_year, LAST_YEAR)}")
        if last_year is not None:
            df = df.filter(f"year <= {max(last_year, FIRST_YEAR)}")
        return df

    def _located(
        self, table: Table, paths: Sequence[str], names: Sequence[str]
    ) -> DataFrame:
        """Select the named columns along with each row's source ``file``."""
        file_expr = (
            f"substring_index(_metadata.file_path, '/', {-2 - len(table.partitions())})"
        )
        return self._scan(table, paths).selectExpr(*names, f"{file_expr} AS file")

    def _is_worth_searching(
        self, table: Table, files: set[str], batch_df: DataFrame
    ) -> bool:
        sizes = (self.folder.size(f"{table.home}/{name}") for name in files)
        if len(files) <= self._few_files and sum(sizes) <= FEW_BYTES:
            return False
        count = batch_df.count()
        return (
            is_broadcastable(count)
            or count < BULK_SHARE * self._scan(table, sorted(files)).count()
        )

    def _clustered(self, table: Table, rows: DataFrame) -> DataFrame:
        """Range-partition clustered tables, unless the session writes too few files to benefit."""
        if table.cluster_by and (
            table.is_indexed or get_shuffle_partitions(self._spark) > self._few_files
        ):
            return rows.repartitionByRange(*columns(*table.cluster_by))
        return self._in_buckets(table, rows)

    def _in_buckets(self, table: Table, rows: DataFrame) -> DataFrame:
        """Repartition by bucket key. With many tasks, each gets one bucket to limit file count."""
        if not table.bucketed_by:
            return rows
        if (
            num_partitions := get_initial_shuffle_partitions(self._spark)
        ) <= get_shuffle_partitions(self._spark):
            return rows.repartition(table.bucketed_by)
        return rows.repartition(
            NUM_BUCKETS * math.ceil(num_partitions / NUM_BUCKETS), table.bucketed_by
        )

    def _write(self, table: Table, rows: DataFrame) -> str:
        write_dir = f"write={uuid.uuid4().hex}"
        partitions = table.partitions()
        partition_exprs = (f"{expr} AS {name}" for name, expr in partitions.items())
        rows = table.conform(rows).selectExpr("*", *partition_exprs)
        writer = rows.sortWithinPartitions(*partitions, *columns(*table.order)).write
        if table.rows_per_file:
            writer = writer.option("maxRecordsPerFile", table.rows_per_file)
        writer.parquet(
            self.folder.locate(f"{table.home}/{write_dir}"),
            partitionBy=list(partitions),
        )
        if table.is_indexed and not self._is_small(table, write_dir):
            index_path = self.folder.locate(_get_index_path(table, write_dir))
            write_key_index(
                self._located(table, [write_dir], table.key), table.key, index_path
            )
        return write_dir

    def _is_small(self, table: Table, write: str) -> bool:
        has_few_files = len(self._data_files(table, write)) <= self._few_files
        return (
            has_few_files
            and self.folder.size(f"{table.home}/{write}") <= SMALL_WRITE_BYTES
        )

    def _key_locations(self, table: Table, paths: Sequence[str]) -> DataFrame:
        """Map each key to its ``file`` using the write's index, falling back to the data files.

        An index may still reference files that have since been replaced.
        """
        all_indexes = set(self.folder.glob(_get_index_path(table, "*")))
        index_paths = sorted(
            {_get_index_path(table, path) for path in paths} & all_indexes
        )
        unindexed = [
            path for path in paths if _get_index_path(table, path) not in all_indexes
        ]
        unindexed_df = self._located(table, unindexed, table.key) if unindexed else None
        if not index_paths:
            return unindexed_df
        schema = {name: table.columns[name] for name in table.key} | {"file": "string"}
        reader = self._spark.read.schema(to_ddl_schema(schema))
        indexed_df = reader.parquet(*map(self.folder.locate, index_paths))
        return indexed_df.union(unindexed_df) if unindexed else indexed_df

    def _candidates(
        self, table: Table, paths: Sequence[str], scope: KeyScope
    ) -> set[str]:
        """Find the files that may contain the keys, using the index or else partition pruning."""
        if not (table.is_indexed and paths and scope.columns == list(table.key)):
            partitions = scope.partitions()
            return set().union(
                *(self._data_files(table, path, partitions) for path in paths)
            )
        files = _collect_file_names(scope.select(self._key_locations(table, paths)))
        active_paths = set(paths)
        return {name for name in files if _is_in_manifest(name, active_paths)}

    def _data_files(
        self,
        table: Table,
        path: str,
        partitions: Mapping[str, list[int] | None] | None = None,
    ) -> set[str]:
        """Expand a manifest entry into its data files, optionally filtered by ``partitions``."""
        levels = [
            [f"{name}={value}" for value in (["*"] if values is None else values)]
            for name, values in (
                partitions or dict.fromkeys(table.partitions())
            ).items()
        ]
        if "/" in path or not all(levels):
            matches = (
                any(fnmatch(path, f"*/{name}/*") for name in level) for level in levels
            )
            return {path} if all(matches) else set()
        partition_glob = "".join(f"{{{','.join(level)}}}/" for level in levels)
        files = self.folder.glob(f"{table.home}/{path}/{partition_glob}part-*")
        return {name.removeprefix(f"{table.home}/") for name in files}


def _get_index_path(table: Table, path: str) -> str:
    """Return the key index directory of the write that a manifest entry belongs to."""
    return f"{table.home}/keys/{path.partition('/')[0].removeprefix('write=')}"


def _is_in_manifest(name: str, paths: set[str]) -> bool:
    return name in paths or name.partition("/")[0] in paths


def _collect_file_names(locations_df: DataFrame) -> set[str]:
    """Collect distinct file names, which takes less memory than planning a scan of the files."""
    return {row.file for row in locations_df.select("file").distinct().collect()}
