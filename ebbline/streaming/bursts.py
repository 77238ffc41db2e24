"""Detect bursts of trading in a live tick feed using session windows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbline.sources.folders import Folder, PathLike, checkpoint, get_output_folder
from ebbline.sources.saved import SavedTable
from ebbline.streaming.feeds import DEFAULT_DELIVERIES
from ebbline.streaming.minutes import (
    MAX_DELAY_SECONDS,
    ticks_to_bars,
    bar_merge_aggregates,
)
from ebbline.streaming.relay import DownstreamQuery, TickValidator, replay_ticks

SESSION_GAP_SECONDS = 30


class _BurstWindows(DownstreamQuery):
    """Merges partial bars whose session windows touch or overlap. Each window ends one gap after its last tick."""

    table_name = "tick_bursts"
    is_heartbeat = "symbol IS NULL"
    feed_schema = (
        "symbol string, ts timestamp, high double, low double, volume long, tick_count long,"
        " first_tick struct<ts: timestamp, tick_id: long, price: double>,"
        " last_tick struct<ts: timestamp, tick_id: long, price: double>"
    )

    def __init__(self, out: Folder, pause_seconds: int, wait_seconds: int) -> None:
        super().__init__(out)
        self.pause_seconds = pause_seconds
        self.wait_seconds = wait_seconds

    def prepare(self, stream: DataFrame) -> DataFrame:
        gap_seconds_sql = f"zeroifnull(unix_micros(last_tick.ts) - unix_micros(ts)) * 0.000001 + {self.pause_seconds}"
        session_window = F.session_window(
            "ts", F.make_interval(secs=F.expr(gap_seconds_sql))
        )
        sessions = stream.withWatermark("ts", f"{self.wait_seconds} seconds").groupBy(
            "symbol", session_window
        )
        return sessions.agg(*bar_merge_aggregates(stream)).selectExpr(
            "symbol",
            "first_tick.ts AS start_ts",
            "last_tick.ts AS end_ts",
            "first_tick.price AS open",
            "high",
            "low",
            "last_tick.price AS close",
            "volume",
            "tick_count",
        )


class LiveTickBursts(TickValidator):
    """Appends each burst's bar to `tick_bursts` once no tick can extend it or merge it with another.

    Ticks are pre-aggregated into time buckets one session gap wide. A full gap cannot fit inside a
    bucket, so this does not change the result.
    """

    def __init__(
        self,
        out: Folder,
        pause_seconds: int = SESSION_GAP_SECONDS,
        max_delay_seconds: int = MAX_DELAY_SECONDS,
    ) -> None:
        if pause_seconds < 1:
            raise ValueError(f"pause_seconds must be at least 1, not {pause_seconds}")
        session_query = _BurstWindows(
            out, pause_seconds, wait_seconds=2 * max_delay_seconds + pause_seconds + 1
        )
        super().__init__(out, session_query, max_delay_seconds)
        self.pause_seconds = pause_seconds
        self.bursts = session_query.table
        self.early = SavedTable(out / "cells_ahead_of_the_clock")

    def release(self, ticks: DataFrame, max_arrival: int, version: int) -> DataFrame:
        bars = ticks_to_bars(ticks)
        if version > 1:
            bars = bars.unionByName(self.early.read(version - 1))
        bucket = F.floor(F.unix_seconds("ts") / self.pause_seconds).alias("cell")
        buckets = (
            bars.groupBy("symbol", bucket)
            .agg(*bar_merge_aggregates(bars))
            .withColumn("ts", F.col("first_tick.ts"))
        )
        buckets = checkpoint(buckets.drop("cell"))
        is_future_dated = F.unix_seconds("ts") > max_arrival
        self.early.replace(buckets.filter(is_future_dated), version)
        heartbeat = ticks.sparkSession.sql(
            f"SELECT timestamp_seconds({max_arrival}) AS ts"
        )
        return buckets.filter(~is_future_dated).unionByName(
            heartbeat, allowMissingColumns=True
        )


def stream_tick_bursts(
    spark: SparkSession,
    data_dir: PathLike,
    out_dir: PathLike | None = None,
    *,
    pause_seconds: int = SESSION_GAP_SECONDS,
    deliveries: int = DEFAULT_DELIVERIES,
) -> DataFrame:
    """Sessionize each symbol's live ticks at gaps longer than `pause_seconds` and return one bar per burst.

    An out-of-order tick may extend a burst or merge two. Ticks over ten minutes late are excluded.
    """
    return replay_ticks(
        spark,
        data_dir,
        LiveTickBursts(get_output_folder(spark, out_dir), pause_seconds),
        deliveries,
    )
