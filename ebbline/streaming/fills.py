"""Join live one-minute signals with the trading activity in the following minutes."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ebbline.operators.signals import build_signal_series
from ebbline.settings import DEFAULT_RULE, Rule
from ebbline.sources.folders import Folder, PathLike, checkpoint, get_output_folder
from ebbline.sources.keyed import KeyedTable
from ebbline.sources.saved import SavedTable, run_concurrently
from ebbline.streaming.feeds import DEFAULT_DELIVERIES
from ebbline.streaming.minutes import MAX_DELAY_SECONDS, merge_minute_bars
from ebbline.streaming.relay import DownstreamQuery, TickValidator, replay_ticks

WINDOW_MINUTES = 5

_TICK_ACTIVITY_COLUMNS = ("first_tick", "tick_count", "traded", "turnover")


class _FillMatcher(DownstreamQuery):
    """Interval-joins signals with minute bars, then aggregates per signal.

    Windows are aligned to whole minutes, so a signal matches only a few rows regardless of tick volume.
    It also matches its own minute, so a signal with an empty window still produces a row. Both
    operators evict a signal's state once the watermark has passed its window.
    """

    table_name = "signal_fills"
    is_heartbeat = "tag = 'heartbeat'"
    feed_schema = (
        "symbol string, ts timestamp, tags array<string>, tick_count long, traded double, turnover double,"
        " first_tick struct<ts: timestamp, tick_id: long, price: double>"
    )

    def __init__(self, out: Folder, window_minutes: int) -> None:
        super().__init__(out)
        self.window_minutes = window_minutes

    def prepare(self, stream: DataFrame) -> DataFrame:
        signals = stream.select(
            "symbol", "ts", F.explode("tags").alias("tag")
        ).withWatermark("ts", "0 seconds")
        bars = stream.selectExpr(
            "symbol AS market", "ts AS minute", *_TICK_ACTIVITY_COLUMNS
        ).withWatermark("minute", "0 seconds")
        join_condition = f"symbol = market AND minute >= ts AND minute <= ts + INTERVAL {self.window_minutes} MINUTES"
        return (
            signals.join(bars, F.expr(join_condition))
            .selectExpr(
                "symbol",
                "ts",
                "tag",
                *(
                    f"if(minute > ts, {name}, NULL) AS {name}"
                    for name in _TICK_ACTIVITY_COLUMNS
                ),
            )
            .groupBy("symbol", "ts", "tag")
            .agg(
                F.expr("coalesce(sum(tick_count), 0) AS window_ticks"),
                F.expr("min(first_tick).ts AS fill_ts"),
                F.expr("min(first_tick).price AS fill_price"),
                F.expr("try_divide(sum(turnover), sum(traded)) AS vwap"),
            )
        )


class LiveSignalFills(TickValidator):
    """Appends each signal to `signal_fills`, filled or not, once its window can receive no more ticks.

    State between batches consists of the pending minute bars and each symbol's recent bars for the rolling low.
    """

    def __init__(
        self,
        out: Folder,
        rule: Rule = DEFAULT_RULE,
        window_minutes: int = WINDOW_MINUTES,
        max_delay_seconds: int = MAX_DELAY_SECONDS,
    ) -> None:
        super().__init__(out, _FillMatcher(out, window_minutes), max_delay_seconds)
        self.rule = rule
        self.fills = self.follower.table
        self.unfinished = SavedTable(out / "unfinished_minutes")
        self.remembered = KeyedTable(out / "recent_minutes", "symbol")

    def release(self, ticks: DataFrame, max_arrival: int, version: int) -> DataFrame:
        minute_bars = checkpoint(
            merge_minute_bars(
                ticks, self.unfinished.read(version - 1) if version > 1 else None
            )
        )
        cutoff_sql = f"timestamp_seconds({(max_arrival - 2 * self.max_delay_seconds - 61) // 60 * 60})"
        is_final = F.expr(f"ts <= {cutoff_sql}")
        bars = final_bars = minute_bars.filter(is_final).withColumn(
            "is_new", F.lit(True)
        )
        if version > 1:
            bars = (
                self.remembered.read_for(final_bars, version - 1)
                .withColumn("is_new", F.lit(False))
                .unionByName(final_bars)
            )
        bars = checkpoint(build_signal_series(bars, self.rule).rows)

        rank = F.row_number().over(Window.partitionBy("symbol").orderBy(F.desc("ts")))
        history = (
            bars.withColumn("age", rank)
            .filter(f"age <= {self.rule.min_last_days}")
            .select(*minute_bars.columns)
        )
        run_concurrently(
            ticks.sparkSession,
            lambda: self.remembered.upsert(history, version),
            lambda: self.unfinished.replace(minute_bars.filter(~is_final), version),
        )
        tags_sql = "array_compact(array(if(signal_entry, 'entry', NULL), if(signal_exit, 'exit', NULL))) AS tags"
        heartbeat = ticks.sparkSession.sql(
            f"SELECT '' AS symbol, {cutoff_sql} AS ts, array('heartbeat') AS tags"
        )
        new_bars = bars.filter("is_new").selectExpr(
            "symbol", "ts", tags_sql, *_TICK_ACTIVITY_COLUMNS
        )
        return new_bars.unionByName(heartbeat, allowMissingColumns=True)


def stream_signal_fills(
    spark: SparkSession,
    data_dir: PathLike,
    out_dir: PathLike | None = None,
    *,
    rule: Rule = DEFAULT_RULE,
    window_minutes: int = WINDOW_MINUTES,
    deliveries: int = DEFAULT_DELIVERIES,
) -> DataFrame:
    """Match live one-minute signals with subsequent ticks to show whether and at what price each could be filled.

    A signal's window starts when its bar ends. The fill is the window's first tick, and `vwap` is the
    volume-weighted average price of its ticks, counting only positive quantities.
    """
    job = LiveSignalFills(get_output_folder(spark, out_dir), rule, window_minutes)
    return replay_ticks(spark, data_dir, job, deliveries)
