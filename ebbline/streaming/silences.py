"""Alerts for symbols whose live tick feed has gone silent.

Gaps are measured in event time: the feed clock is the latest arrival across all symbols. The state of each
symbol is its last arrival time, with a watermark-based timeout. An alert therefore fires without a new tick
from the silent symbol, and replaying historical ticks raises the same alerts as the live feed did.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ebbline.sources.folders import Folder, PathLike, checkpoint, get_output_folder
from ebbline.sources.keyed import KeyedTable
from ebbline.sources.saved import SavedTable, run_concurrently
from ebbline.sources.tables import read_table
from ebbline.streaming.feeds import (
    DEFAULT_DELIVERIES,
    NO_DATA_BATCH_SETTINGS,
    StreamingJob,
    replay_feed,
)

SILENCE_THRESHOLD_SECONDS = 1800

# Timeouts have millisecond precision, and the watermark lags by 1 ms so that equal arrival times can span batches.
# Timeouts are therefore set this many microseconds early, and `silences` applies the exact threshold.
_EARLY = 3_000


class LiveSilenceAlerts(StreamingJob):
    """Opens an alert when a symbol has no ticks for more than `limit_seconds`, and closes it when they resume.

    The feed must be ordered by `received_at`. Every row counts as an arrival, regardless of its price.
    """

    feed_table = "ticks"
    output_mode = "update"
    settings = NO_DATA_BATCH_SETTINGS

    def __init__(
        self, out: Folder, limit_seconds: int = SILENCE_THRESHOLD_SECONDS
    ) -> None:
        if limit_seconds < 1:
            raise ValueError(f"limit_seconds must be at least 1, not {limit_seconds}")
        super().__init__(out)
        self.limit_seconds = limit_seconds
        self.alerts = KeyedTable(
            out / "alerts", "symbol", "last_seen", time="last_seen"
        )
        self.clock = SavedTable(out / "feed_clock")

    def prepare(self, stream: DataFrame) -> DataFrame:
        detector = _SilenceDetector(self.limit_seconds * 1_000_000 - _EARLY)
        arrivals = stream.select(
            "symbol", F.unix_micros("received_at").alias("arrival")
        )
        return (
            arrivals.mapInArrow(detector.thin, arrivals.schema)
            .withColumn("received_at", F.timestamp_micros("arrival"))
            .withWatermark("received_at", "1 millisecond")
            .groupBy("symbol")
            .applyInPandasWithState(
                detector.follow,
                "symbol string, last_seen long, resumed_at long, is_alert boolean",
                "last_seen long",
                self.output_mode,
                GroupStateTimeout.EventTimeTimeout,
            )
        )

    def apply(self, batch: DataFrame, version: int) -> None:
        events = checkpoint(batch).selectExpr(
            "symbol",
            "timestamp_micros(last_seen) AS last_seen",
            "timestamp_micros(nullif(resumed_at, last_seen)) AS resumed_at",
            "is_alert",
        )
        event_times = events.selectExpr("last_seen AS clock")
        if version > 1:
            event_times = event_times.union(self.clock.read(version - 1))
        run_concurrently(
            batch.sparkSession,
            lambda: self.alerts.upsert(
                events.filter("is_alert").drop("is_alert"), version
            ),
            lambda: self.clock.replace(
                event_times.agg(F.max("clock").alias("clock")), version
            ),
        )

    def silences(self) -> DataFrame:
        """Return all gaps longer than the threshold. Ongoing gaps are 'silent' and measured up to the feed clock."""
        (clock_micros,) = self.clock.read().select(F.unix_micros("clock")).first()
        gap_micros = F.coalesce(
            F.unix_micros("resumed_at"), F.lit(clock_micros)
        ) - F.unix_micros("last_seen")
        status = F.expr("if(resumed_at IS NULL, 'silent', 'resumed')")
        alerts = self.alerts.read().withColumns(
            {"status": status, "silent_seconds": gap_micros / 1e6}
        )
        return alerts.filter(F.col("silent_seconds") > self.limit_seconds)


class _SilenceDetector:
    """Executor-side gap detection on arrival times in microseconds."""

    def __init__(self, timeout_micros: int) -> None:
        self.patience = timeout_micros

    def thin(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Keep each symbol's first and last arrival per time bucket before the shuffle. No silence fits in a bucket."""
        for batch in batches:
            bucketed = pa.table(batch).append_column(
                "stretch", pc.divide(batch["arrival"], self.patience)
            )
            grouped = bucketed.group_by(["symbol", "stretch"], use_threads=False)
            bounds = grouped.aggregate([("arrival", "min"), ("arrival", "max")])
            for bound_column in ("arrival_min", "arrival_max"):
                yield from bounds.select(["symbol", bound_column]).rename_columns(
                    batch.column_names
                ).to_batches()

    def follow(
        self, key: tuple[str], pdf_iter: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        """Emit closed gaps, then the last arrival as a zero-length gap, flagged as an alert if the state timed out."""
        arrivals = np.array(state.getOption or [], np.int64)
        for pdf in () if state.hasTimedOut else pdf_iter:
            arrivals = np.union1d(arrivals, pdf["arrival"])
            is_boundary = (
                np.diff(arrivals // self.patience, prepend=-np.inf, append=np.inf) > 0
            )
            arrivals = arrivals[is_boundary[:-1] | is_boundary[1:]]
        last_seen = int(arrivals[-1])
        state.update((last_seen,))
        if not state.hasTimedOut:
            state.setTimeoutTimestamp(
                max(
                    (last_seen + self.patience) // 1000,
                    state.getCurrentWatermarkMs() + 1,
                )
            )
        gap_indices = np.flatnonzero(np.diff(arrivals) > self.patience)
        yield pd.DataFrame(
            {
                "symbol": key[0],
                "last_seen": [*arrivals[gap_indices], last_seen],
                "resumed_at": [*arrivals[gap_indices + 1], last_seen],
                "is_alert": [True] * len(gap_indices) + [state.hasTimedOut],
            }
        )


def stream_feed_silences(
    spark: SparkSession,
    data_dir: PathLike,
    out_dir: PathLike | None = None,
    *,
    limit_seconds: int = SILENCE_THRESHOLD_SECONDS,
    deliveries: int = DEFAULT_DELIVERIES,
) -> DataFrame:
    """Raise an alert when a symbol's live tick feed is silent for too long, and close it when ticks resume.

    Nights and weekends count toward the gap.
    """
    job = LiveSilenceAlerts(get_output_folder(spark, out_dir), limit_seconds)
    ticks = read_table(spark, data_dir, "ticks", "symbol", "received_at")
    for feed in replay_feed(ticks, "received_at", job.out, deliveries):
        job.catch_up(feed)
    return job.silences()
