"""Stream files from a source folder, and replay a stored table into such a folder."""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ebbline.session import get_fixed_partition_count, session_settings
from ebbline.sources.folders import Folder
from ebbline.sources.saved import SavedTable
from ebbline.sources.tables import get_schema_ddl

DEFAULT_DELIVERIES = 2

# Keep query state off-heap and checkpoint only the changes from each micro-batch.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# Run a no-data micro-batch whenever the watermark advances, for queries that emit the rows it finalizes.
NO_DATA_BATCH_SETTINGS = {"spark.sql.streaming.noDataMicroBatches.enabled": "true"}


class StreamingJob(ABC):
    """A streaming query that reads one input table's feed and writes result tables under `out`.

    Spark logs which files make up each micro-batch, and every write is either idempotent or
    versioned by batch number. A batch that is retried after a failure therefore completes
    the missing writes without creating duplicates.
    """

    feed_table: str
    output_mode = "append"
    settings: Mapping[str, str] = {}

    def __init__(self, out: Folder) -> None:
        self.out = out

    @property
    def feed_schema(self) -> str:
        """The schema of the feed files, as a DDL string."""
        return get_schema_ddl(self.feed_table)

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Add the streaming transformations that run before rows reach `apply`."""
        return stream

    @abstractmethod
    def apply(self, batch: DataFrame, version: int) -> None:
        """Write the changes from one micro-batch. `version` is the 1-based batch number."""

    def start(
        self, feed: Folder, files_per_batch: int | None = None, **trigger: str | bool
    ) -> StreamingQuery:
        """Start or resume the query. `trigger` options, such as `processingTime="1 minute"`, are passed to Spark."""
        reader = feed.spark.readStream.schema(self.feed_schema).option(
            "recursiveFileLookup", "true"
        )
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        writer = (
            self.prepare(reader.parquet(str(feed)))
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(lambda batch, batch_id: self.apply(batch, batch_id + 1))
            .option("checkpointLocation", str(self.out / "stream_progress"))
        )
        # A query keeps the settings that it starts with. Most jobs emit nothing in no-data micro-batches.
        settings = {
            "spark.sql.shuffle.partitions": str(get_fixed_partition_count(feed.spark)),
            "spark.sql.streaming.noDataMicroBatches.enabled": "false",
            **self.settings,
        }
        with session_settings(feed.spark, settings):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, feed: Folder, files_per_batch: int | None = None) -> None:
        """Process everything that has arrived since the last run, then stop."""
        self.start(feed, files_per_batch, availableNow=True).awaitTermination()


def drop_nearby_duplicates(stream: DataFrame, *key_columns: str) -> DataFrame:
    """Deduplicate rows by `key_columns` within each Arrow batch.

    Unlike the batch version, streaming `dropDuplicates` does no partial aggregation before the
    shuffle, so a heavily duplicated row would skew a single task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(
                ~batch.select(key_columns).to_pandas().duplicated().to_numpy()
            )

    return stream.mapInArrow(deduplicate_batches, stream.schema)


def replay_feed(
    df: DataFrame, arrival_column: str, out: Folder, deliveries: int
) -> Iterator[Folder]:
    """Replay rows into a feed folder in roughly equal deliveries ordered by `arrival_column`, yielding after each.

    Rows with the same arrival time stay in the same delivery, and each delivery is published
    atomically. An interrupted replay resumes with the remaining deliveries.
    """
    staging_table = SavedTable(out / "deliveries", partition_by=["delivery"])
    if not staging_table.exists():
        arrivals_df = df.withColumn("delivery", F.col(arrival_column).cast("double"))
        boundaries = arrivals_df.approxQuantile(
            "delivery", [i / deliveries for i in range(1, deliveries)], 0.01
        )
        delivery_index = sum(
            ((F.col("delivery") > boundary).cast("int") for boundary in boundaries),
            F.lit(0),
        )
        staging_table.replace(arrivals_df.withColumn("delivery", delivery_index))
    staging_dir = staging_table.newest().folder
    feed = out / "feed"
    pending_partitions = [
        name for name in staging_dir.names() if name.startswith("delivery=")
    ]
    for name in sorted(
        pending_partitions, key=lambda name: int(name.partition("=")[2])
    ):
        (staging_dir / name).move_into(feed)
        yield feed
    if not pending_partitions:
        df.limit(0).write.mode("ignore").parquet(str(feed / "empty"))
        yield feed
