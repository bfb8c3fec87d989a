"""Bucketed copies of stored tables, which let joins and window functions avoid a shuffle."""

import json
import math
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from geoloom.functions.expressions import literal
from geoloom.storage.tables import Table
from geoloom.storage.warehouse import Warehouse

ROWS_PER_BUCKET = 4_000_000

_MAX_BUCKETS_CONF = "spark.sql.sources.bucketing.maxBuckets"


class BucketedCopy:
    """Bucketed data derived from ``source_tables``, invalidated when any of them changes.

    Spark only reads bucketing metadata from its catalog, so the folder is temporarily registered
    as an external table while it is written or opened.
    """

    def __init__(
        self,
        spark: SparkSession,
        warehouse: Warehouse,
        name: str,
        source_tables: Sequence[Table],
    ):
        self._spark = spark
        self._folder = warehouse.folder
        self._home = f"bucketed/{name}"
        versions = "-".join(str(warehouse.version(table)) for table in source_tables)
        self._marker = f"{self._home}/{versions}.json"

    def exists(self) -> bool:
        """Return whether a copy exists for the current versions of the source tables."""
        return self._folder.exists(self._marker)

    def write(
        self,
        df: DataFrame,
        key: Sequence[str],
        sort_cols: Sequence[str],
        row_count: int,
    ) -> None:
        """Write one file per bucket, bucketed by ``key`` and sorted by it, then ``sort_cols``."""
        spark = self._spark
        data_dir = f"{self._home}/write-{uuid.uuid4().hex}"
        num_buckets = max(
            spark.sparkContext.defaultParallelism,
            math.ceil(row_count / ROWS_PER_BUCKET),
        )
        num_buckets = min(num_buckets, int(spark.conf.get(_MAX_BUCKETS_CONF)))
        with self._declared() as table_name:
            writer = df.repartition(num_buckets, *key).write.bucketBy(num_buckets, *key)
            writer = writer.sortBy(*key, *sort_cols).option(
                "path", self._folder.locate(data_dir)
            )
            writer.saveAsTable(table_name, "parquet")
        table_ddl = (
            f"({df.schema.toNullable().toDDL()}) USING parquet CLUSTERED BY ({', '.join(key)}) "
            f"SORTED BY ({', '.join([*key, *sort_cols])}) INTO {num_buckets} BUCKETS"
        )
        self._folder.create_text(self._marker, json.dumps([data_dir, table_ddl]))

    def read(self) -> DataFrame:
        """Read the copy with its bucketing metadata, so Spark knows how it is partitioned."""
        data_dir, table_ddl = json.loads(self._folder.read_text(self._marker))
        with self._declared() as table_name:
            path = literal(self._folder.locate(data_dir))
            self._spark.sql(
                f"CREATE TABLE {table_name} {table_ddl} OPTIONS (path {path})"
            )
            return self._spark.table(table_name)

    def unused_files(self) -> list[str]:
        """List the data files of stale or incomplete copies."""
        active_dir = (
            json.loads(self._folder.read_text(self._marker))[0]
            if self.exists()
            else None
        )
        files = self._folder.glob(f"{self._home}/write-*/part-*")
        return [
            self._folder.locate(name)
            for name in files
            if name.rpartition("/")[0] != active_dir
        ]

    @contextmanager
    def _declared(self) -> Iterator[str]:
        table_name = f"geoloom_{uuid.uuid4().hex}"
        try:
            yield table_name
        finally:
            self._spark.sql(f"DROP TABLE IF EXISTS {table_name}")
