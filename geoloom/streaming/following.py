"""Run a job's streaming queries, checkpointing their progress and state in the warehouse."""

from collections.abc import Callable
from functools import partial
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from geoloom.plans.workspace import Workspace
from geoloom.sources.feeds import ARRIVAL_COLUMNS, ARRIVAL_ORDER, Feed, to_ddl_schema
from geoloom.sources.json_files import read_downloads

type Load = Callable[[DataFrame], None]


class StreamingQueryGroup:
    """Context manager that runs streaming queries, then awaits and stops them on exit.

    By default, each query processes the available files and terminates. With ``every_seconds``,
    all queries keep polling for new files at that interval until one fails or is stopped.
    """

    def __init__(
        self, workspace: Workspace, files_per_batch: int, every_seconds: int | None
    ):
        self._work = workspace
        self._files_per_batch = files_per_batch
        self._every_seconds = every_seconds
        self._queries: list[StreamingQuery] = []

    def __enter__(self) -> Self:
        return self

    def __exit__(self, exc_type, *_) -> None:
        try:
            while not exc_type and not any(
                query.awaitTermination(1) for query in self._queries
            ):
                pass
        finally:
            for query in self._queries:
                query.stop()

    def load_batches(self, name: str, feed: Feed, process_batch: Load) -> None:
        """Call ``process_batch`` with the rows of each micro-batch of new files."""
        landing = self._work.landing
        if not landing.is_table(feed):
            landing.files(feed)
            process_batch = partial(self._load_files, feed, process_batch)
        self.publish_changes(
            name, landing.stream(feed, self._files_per_batch), process_batch
        )

    def rows(self, name: str, feed: Feed) -> DataFrame:
        """Return a feed as a streaming DataFrame for use in a stateful query.

        A stream cannot split a JSON file across tasks, so a separate query parses each micro-batch
        and stages it as Parquet. If that query replays a batch, its rows are duplicated.
        """
        if self._work.landing.is_table(feed):
            return self._work.landing.stream(feed, self._files_per_batch)
        self._work.warehouse.folder.create_folder(f"streams/{name}_rows")
        staging_path = self._work.warehouse.folder.locate(f"streams/{name}_rows")
        self.load_batches(
            name, feed, lambda df: df.write.parquet(staging_path, "append")
        )
        schema = to_ddl_schema(
            {**ARRIVAL_COLUMNS, "load_seq": ARRIVAL_ORDER, **feed.fields}
        )
        reader = self._work.spark.readStream.option(
            "maxFilesPerTrigger", self._files_per_batch
        )
        return reader.schema(schema).parquet(staging_path)

    def publish_changes(
        self, name: str, stream_df: DataFrame, process_batch: Load
    ) -> None:
        """Call ``process_batch`` with the new or updated result rows of each micro-batch."""
        writer = (
            stream_df.writeStream.outputMode("update")
            .foreachBatch(lambda batch_df, batch_id: process_batch(batch_df))
            .option(
                "checkpointLocation",
                self._work.warehouse.folder.locate(f"streams/{name}"),
            )
        )
        if self._every_seconds is None:
            self._queries.append(writer.trigger(availableNow=True).start())
            self._queries[-1].awaitTermination()
        else:
            interval = f"{int(self._every_seconds)} seconds"
            self._queries.append(writer.trigger(processingTime=interval).start())

    def _load_files(self, feed: Feed, process_batch: Load, files_df: DataFrame) -> None:
        if self._every_seconds is not None:
            # Revalidate file names, since these files may have arrived after the last check.
            self._work.landing.files(feed)
        process_batch(read_downloads(files_df, feed).drop("skipped_file"))
