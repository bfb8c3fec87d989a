"""Read raw data from the landing folder.

A feed is read from the first of these locations that exists::

    daily_records.parquet     a Parquet file or folder, with load_seq and landed_at
    daily_records/            downloaded JSON files (weather and earthquakes)
    gtfs/                     uploaded archives or folders (all seven transit feeds)

Schemas are declared, never inferred.
"""

from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from geoloom.sources import feeds, gtfs_uploads
from geoloom.sources.feeds import GTFS_FEEDS, QUAKE_FEATURES, Feed, with_arrival_order
from geoloom.sources.gtfs_uploads import Uploads
from geoloom.sources.json_files import stream_downloads, list_downloads, read_downloads
from geoloom.storage.files import Folder
from geoloom.storage.scratch import materialize_as_parquet

UPLOADS_FOLDER = "gtfs"
DELETIONS_TABLE = "gtfs_deletions.parquet"

# Spark's minimum input split size, which limits scan parallelism for small tables.
MIN_SPLIT_BYTES = 4 << 20

# Approximate ratio of raw JSON size to compressed size.
_JSON_SIZE_FACTOR = 8

_FEEDS = (
    *(feeds.STATION_INVENTORY, feeds.DAILY_RECORDS, feeds.MONTHLY_RECORDS),
    *(feeds.STATION_OBSERVATIONS, QUAKE_FEATURES, *GTFS_FEEDS.values()),
)


class LandingReader:
    """Reads the feeds of one landing folder."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._unpacking = Lock()
        self._unpacked: Uploads | None = None

    def size(self) -> int:
        """Estimate the compressed size of all landed feeds and uploads, in bytes."""

        def total_bytes(*names: str) -> int:
            return sum(map(self._folder.size, filter(self._folder.exists, names)))

        compressed_bytes = total_bytes(
            UPLOADS_FOLDER, *(f"{feed.name}.parquet" for feed in _FEEDS)
        )
        return (
            compressed_bytes
            + total_bytes(*(feed.name for feed in _FEEDS)) // _JSON_SIZE_FACTOR
        )

    def is_table(self, feed: Feed) -> bool:
        """Return whether the feed has landed as a Parquet table."""
        return self._folder.exists(f"{feed.name}.parquet")

    def has(self, feed: Feed) -> bool:
        """Return whether a weather or earthquake feed has landed in any format."""
        return self.is_table(feed) or self._folder.exists(feed.name)

    def table(self, feed: Feed) -> DataFrame:
        """Read the feed's raw Parquet table."""
        path = self._folder.locate(f"{feed.name}.parquet")
        return self._spark.read.schema(feed.schema).parquet(path)

    def files(self, feed: Feed) -> DataFrame:
        """List the feed's JSON files. Raise an error if their names give an ambiguous order."""
        return list_downloads(self._spark, self._folder.locate(feed.name))

    def downloads(self, feed: Feed) -> DataFrame | None:
        """Return the feed's JSON records with ``skipped_file``, or ``None`` if it has no folder."""
        return (
            read_downloads(self.files(feed), feed)
            if self._folder.exists(feed.name)
            else None
        )

    def read(self, feed: Feed) -> DataFrame:
        """Read all rows of a weather or earthquake feed that have landed so far."""
        table_name = f"{feed.name}.parquet"
        if not self.has(feed):
            raise FileNotFoundError(
                f"{feed.name} has not landed in {self._folder.path}"
            )
        if not self.is_table(feed):
            return self.downloads(feed).drop("skipped_file")
        df = self.table(feed)
        num_cores = self._spark.sparkContext.defaultParallelism
        if (
            feed is QUAKE_FEATURES
            and self._folder.size(table_name) < num_cores * MIN_SPLIT_BYTES
        ):
            # Parsing the JSON costs far more than shuffling it, so repartition across all cores.
            df = df.repartition(num_cores)
        return with_arrival_order(df)

    def stream(self, feed: Feed, files_per_batch: int) -> DataFrame:
        """Stream newly landed data: rows for a Parquet feed, otherwise the files themselves."""
        reader = self._spark.readStream.option("maxFilesPerTrigger", files_per_batch)
        if not self.is_table(feed):
            return stream_downloads(reader, self._folder.locate(feed.name))
        # Spark can only stream from a single file if the path is a glob pattern.
        pattern = self._folder.locate(f"{{{feed.name}.parquet}}")
        return with_arrival_order(reader.schema(feed.schema).parquet(pattern))

    def gtfs_lines(self, file_name: str) -> DataFrame:
        """Read the records of one GTFS file, such as ``stops``, across all feeds."""
        if self.is_table(GTFS_FEEDS[file_name]):
            return self.read(GTFS_FEEDS[file_name])
        return gtfs_uploads.select_file_records(
            self.unpacked_uploads().records, file_name
        )

    def deletions(self) -> DataFrame:
        """Read the agencies and stops to delete from the transit tables."""
        reader = self._spark.read.schema(
            "feed_id bigint, agency_id string, stop_id string"
        )
        return reader.parquet(self._folder.locate(DELETIONS_TABLE))

    def has_uploads(self) -> bool:
        """Return whether any GTFS records are read from uploads rather than Parquet tables."""
        has_all_tables = all(map(self.is_table, GTFS_FEEDS.values()))
        return self._folder.exists(UPLOADS_FOLDER) and not has_all_tables

    def uploads(self) -> Uploads:
        """Read the uploaded GTFS feeds, for jobs that scan the records only once."""
        path = self._folder.locate(UPLOADS_FOLDER)
        if not self._folder.exists(UPLOADS_FOLDER):
            raise FileNotFoundError(
                f"transit feeds have landed neither as tables nor in {path}"
            )
        return gtfs_uploads.read_uploads(self._spark, path)

    def unpacked_uploads(self) -> Uploads:
        """Return the uploads, parsed once into a scratch table partitioned by file for pruning."""
        with self._unpacking:
            if self._unpacked is None:
                outcomes_df, records_df = self.uploads()
                self._unpacked = Uploads(
                    outcomes_df,
                    materialize_as_parquet(records_df, "records", "file_name"),
                )
            return self._unpacked
