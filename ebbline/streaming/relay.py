"""Prepare a tick feed for stateful operators that use exchange time as event time.

With a watermark on exchange time, one bad timestamp could cause all other ticks to be dropped, and a hot symbol
would skew a single task. An upstream query therefore tracks arrival time instead. It validates the ticks,
pre-aggregates them into a few rows per symbol and minute, and buffers rows dated after the latest arrival.
It passes the rest through a folder to a downstream query, where an event-time watermark is reliable.
"""

import uuid
from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ebbline.sources.folders import Folder, PathLike, checkpoint
from ebbline.sources.saved import SavedTable, run_concurrently
from ebbline.sources.tables import read_table
from ebbline.streaming.feeds import NO_DATA_BATCH_SETTINGS, StreamingJob, replay_feed
from ebbline.streaming.minutes import MAX_DELAY_SECONDS, validate_ticks

# The start of the year 9999, in epoch seconds.
_MAX_EPOCH_SECONDS = 253_370_764_800
_CLOCK_FILE = "_clock"


class DownstreamQuery(StreamingJob):
    """Reads a `TickValidator`'s output and appends rows finalized by the watermark to `table`, excluding heartbeats."""

    settings = NO_DATA_BATCH_SETTINGS
    table_name: str
    is_heartbeat: str

    def __init__(self, out: Folder) -> None:
        super().__init__(out / "follower")
        self.table = SavedTable(out / self.table_name)

    def apply(self, batch: DataFrame, version: int) -> None:
        # State only advances if the batch is computed, so materialize it even when the write is skipped.
        self.table.append(
            checkpoint(batch).filter(f"NOT ({self.is_heartbeat})"), version
        )


class TickValidator(StreamingJob):
    """Validates a tick feed ordered by `received_at` for a downstream query, quarantining late and invalid ticks."""

    feed_table = "ticks"

    def __init__(
        self,
        out: Folder,
        downstream: DownstreamQuery,
        max_delay_seconds: int = MAX_DELAY_SECONDS,
    ) -> None:
        super().__init__(out)
        self.follower = downstream
        self.max_delay_seconds = max_delay_seconds
        self.set_aside = SavedTable(out / "ticks_set_aside")
        self._relay = out / "relay"
        self._closings = out / "closings"

    @abstractmethod
    def release(self, ticks: DataFrame, max_arrival: int, version: int) -> DataFrame:
        """Save pending rows and return those ready for the downstream query, plus a heartbeat to advance its watermark.

        Args:
            max_arrival: The latest arrival time seen so far, in epoch seconds.
        """

    def start_both(self, feed: Folder, **trigger: str | bool) -> list[StreamingQuery]:
        """Start or resume this query and its downstream query, running them concurrently."""
        return [
            self.start(feed, **trigger),
            self.follower.start(self._relay, **trigger),
        ]

    def catch_up(self, feed: Folder, files_per_batch: int | None = None) -> None:
        super().catch_up(feed, files_per_batch)
        self.follower.catch_up(self._relay)

    def close(self, feed: Folder) -> None:
        """Drain a feed that has ended permanently and flush all pending results. Later ticks are quarantined."""
        end_marker = self.out.spark.sql(
            f"SELECT timestamp_seconds({_MAX_EPOCH_SECONDS}) AS received_at"
        )
        end_marker.write.mode("append").parquet(str(self._closings))
        self.catch_up(feed)

    def prepare(self, stream: DataFrame) -> DataFrame:
        for folder in (self._closings, self._relay):
            folder.mark("_watched")
        end_markers = stream.sparkSession.readStream.schema(
            "received_at timestamp"
        ).parquet(str(self._closings))
        return validate_ticks(stream, self.max_delay_seconds).unionByName(
            end_markers, allowMissingColumns=True
        )

    def apply(self, batch: DataFrame, version: int) -> None:
        df = checkpoint(batch)
        prev_max_arrival = (
            int((self._delivery(version - 1) / _CLOCK_FILE).read_text())
            if version > 1
            else 0
        )
        (max_arrival,) = df.agg(
            F.greatest(F.unix_seconds(F.max("received_at")), F.lit(prev_max_arrival))
        ).first()
        ticks = df.filter("symbol IS NOT NULL")
        if prev_max_arrival >= _MAX_EPOCH_SECONDS:
            ticks = ticks.fillna({"reason": "feed_closed"})
        run_concurrently(
            df.sparkSession,
            lambda: self.set_aside.append(ticks.filter("reason IS NOT NULL"), version),
            lambda: self._hand_on(
                self.release(ticks.filter("reason IS NULL"), max_arrival, version),
                max_arrival,
                version,
            ),
        )

    def _delivery(self, version: int) -> Folder:
        return self._relay / f"{version:010d}"

    def _hand_on(self, df: DataFrame, max_arrival: int, version: int) -> None:
        """Publish a batch to the relay folder atomically and idempotently."""
        if not self._delivery(version).exists():
            staging_dir = (
                self.out / "staging" / uuid.uuid4().hex / self._delivery(version).name
            )
            df.write.parquet(str(staging_dir))
            (staging_dir / _CLOCK_FILE).write_text(str(max_arrival))
            staging_dir.move_into(self._relay)


def replay_ticks(
    spark: SparkSession, data_dir: PathLike, validator: TickValidator, deliveries: int
) -> DataFrame:
    """Replay all stored ticks through a validator and its downstream query, close the feed, and return the output."""
    for feed in replay_feed(
        read_table(spark, data_dir, "ticks"), "received_at", validator.out, deliveries
    ):
        validator.catch_up(feed)
    validator.close(feed)
    return validator.follower.table.read()
