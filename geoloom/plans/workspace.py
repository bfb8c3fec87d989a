"""Job I/O context: a landing directory to read from and a warehouse to write to."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from geoloom.operators.drawing import Layer
from geoloom.session import tune_shuffle_partitions, enable_skew_join
from geoloom.sinks.kml import with_file_path, write_kml
from geoloom.sources.landing import LandingReader
from geoloom.storage.scratch import materialize, new_scratch_path
from geoloom.storage.tables import Table
from geoloom.storage.warehouse import Warehouse


@dataclass(frozen=True)
class TableDefinition:
    """A table and the function that derives its rows from landed data or upstream tables."""

    table: Table
    derive: Callable[["Workspace"], DataFrame]


def table_definition(
    table: Table,
) -> Callable[[Callable[["Workspace"], DataFrame]], TableDefinition]:
    """Return a decorator that wraps a function in a :class:`TableDefinition` for ``table``."""
    return partial(TableDefinition, table)


class Workspace:
    """Reads a job's input tables and writes its output.

    Existing warehouse tables are read as last written; the load jobs are responsible for
    refreshing them. Missing tables are derived from the landing directory, so any job can run on
    raw data alone. Without ``warehouse_dir``, a new scratch warehouse is used.
    """

    def __init__(
        self, spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
    ):
        enable_skew_join(spark)
        self.spark = spark
        self.landing = LandingReader(spark, landing_dir)
        self.warehouse = Warehouse(
            spark, warehouse_dir or new_scratch_path(spark, "warehouse")
        )
        self._derived: dict[TableDefinition, DataFrame] = {}
        tune_shuffle_partitions(spark, self.landing.size() + self.warehouse.size())

    def rows(self, definition: TableDefinition, *years: int | None) -> DataFrame:
        """Read the table if it exists, otherwise derive it without writing it.

        ``years`` are the first and last year needed. They are only a pruning hint, so the caller
        must still filter the result.
        """
        if self.warehouse.exists(definition.table):
            return self.warehouse.read(definition.table, *years)
        if definition not in self._derived:
            self._derived[definition] = definition.derive(self)
        return self._derived[definition]

    def settled(self, definition: TableDefinition) -> DataFrame:
        """Like :meth:`rows`, but checkpoint derived rows for jobs that read them more than once."""
        df = self.rows(definition)
        return df if self.warehouse.exists(definition.table) else materialize(df)

    def stored(self, definition: TableDefinition, *years: int | None) -> DataFrame:
        """Read the table from the warehouse, building it first if it does not exist."""
        if not self.warehouse.exists(definition.table):
            self.warehouse.replace(definition.table, definition.derive(self))
        return self.warehouse.read(definition.table, *years)

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` and return the stored result."""
        self.warehouse.replace(table, df)
        return self.warehouse.read(table)

    def rebuild(self, definition: TableDefinition) -> DataFrame:
        """Recompute and overwrite the entire table, and return the stored result."""
        return self.replace(definition.table, definition.derive(self))

    def upsert(self, table: Table, df: DataFrame) -> DataFrame:
        """Upsert ``df`` into the table and return the full updated table."""
        self.warehouse.upsert(table, df)
        return self.warehouse.read(table)

    def export_map(
        self, name: str, df: DataFrame, layer: Layer, zipped: bool = False
    ) -> None:
        """Overwrite the map at ``exports/<name>/current/map.kml`` (``map.kmz`` if zipped)."""
        with self.warehouse.export(name).new_documents() as output_dir:
            write_kml(df, layer, output_dir, zipped=zipped)

    def export_maps(
        self,
        name: str,
        df: DataFrame,
        layer: Layer,
        document: str,
        zipped: bool = False,
    ) -> DataFrame:
        """Overwrite the export with one map per ``document`` value and return the file manifest."""
        export = self.warehouse.export(name)
        with export.new_documents() as output_dir:
            manifest_df = write_kml(
                df, layer, output_dir, zipped=zipped, document=document
            )
        return with_file_path(manifest_df, export.address)

    def export_lines(self, name: str, df: DataFrame, column: str) -> None:
        """Overwrite the export with text files containing one ``column`` value per line."""
        with self.warehouse.export(name).new_run() as output_dir:
            df.select(column).write.mode("append").text(output_dir)
