"""Aggregate a live tick feed into one-minute bars."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbline.functions.strength import trading_ibs
from ebbline.functions.utc import add_seconds, utc_minute
from ebbline.operators.ticks import HAS_VALID_PRICE
from ebbline.sources.folders import Folder, PathLike, checkpoint, get_output_folder
from ebbline.sources.saved import SavedTable, run_concurrently
from ebbline.sources.tables import PRICE_COLUMNS, read_table
from ebbline.streaming.feeds import (
    DEFAULT_DELIVERIES,
    StreamingJob,
    replay_feed,
    drop_nearby_duplicates,
)

MAX_DELAY_SECONDS = 600

_BAR_COLUMNS = ("symbol", "ts", *PRICE_COLUMNS, "volume", "tick_count", "ibs")
# The aggregate function for each column when merging partial bars.
_MERGE_FUNCTIONS = {
    **dict.fromkeys(("first_tick", "low"), F.min),
    **dict.fromkeys(("last_tick", "high"), F.max),
    **dict.fromkeys(("volume", "tick_count", "traded", "turnover"), F.sum),
}


def validate_ticks(stream: DataFrame, max_delay_seconds: int) -> DataFrame:
    """Deduplicate a tick stream and add a rejection `reason`: 'invalid_price', 'late', or null for valid ticks."""
    is_invalid = F.expr(f"({HAS_VALID_PRICE}) IS NOT TRUE")
    is_late = F.col("received_at") > add_seconds("ts", max_delay_seconds)
    return (
        drop_nearby_duplicates(stream, "tick_id")
        .withWatermark("received_at", f"{max_delay_seconds + 1} seconds")
        .dropDuplicates(["tick_id", "received_at"])
        .withColumn("reason", F.when(is_invalid, "invalid_price").when(is_late, "late"))
    )


def ticks_to_bars(ticks: DataFrame) -> DataFrame:
    """Convert each tick to a single-tick partial bar. `traded` and `turnover` count only positive quantities."""
    return ticks.selectExpr(
        "symbol",
        "ts",
        "struct(ts, tick_id, price) AS first_tick",
        "struct(ts, tick_id, price) AS last_tick",
        "price AS high",
        "price AS low",
        "coalesce(quantity, 0) AS volume",
        "1L AS tick_count",
        "double(greatest(quantity, 0)) AS traded",
        "greatest(quantity, 0) * price AS turnover",
    )


def bar_merge_aggregates(partial_bars: DataFrame) -> list[Column]:
    """Return the aggregate expressions that merge a group of partial bars into one bar."""
    return [
        agg_func(name).alias(name)
        for name, agg_func in _MERGE_FUNCTIONS.items()
        if name in partial_bars.columns
    ]


def merge_minute_bars(ticks: DataFrame, pending_bars: DataFrame | None) -> DataFrame:
    """Aggregate new ticks into one-minute bars, merging in `pending_bars` from an earlier call."""
    partial_bars = ticks_to_bars(ticks).withColumn("ts", utc_minute("ts"))
    if pending_bars is not None:
        partial_bars = partial_bars.union(pending_bars.select(*partial_bars.columns))
    derived_columns = {
        "open": F.col("first_tick.price"),
        "close": F.col("last_tick.price"),
        "ibs": trading_ibs(),
    }
    return (
        partial_bars.groupBy("symbol", "ts")
        .agg(*bar_merge_aggregates(partial_bars))
        .withColumns(derived_columns)
    )


class LiveMinuteBars(StreamingJob):
    """Appends each minute bar once it is final, and quarantines late and invalid ticks with a reason.

    The feed must be ordered by `received_at`, within the allowed delay. The watermark is defined on
    that column, which duplicates of a tick share, so a bad exchange timestamp cannot cause other
    ticks to be dropped, and whether a tick is late does not depend on batch boundaries.

    Attributes:
        finished: Finalized bars that no on-time tick can change.
        unfinished: Pending bars for the most recent minutes, which may still change.
    """

    feed_table = "ticks"

    def __init__(self, out: Folder, max_delay_seconds: int = MAX_DELAY_SECONDS) -> None:
        super().__init__(out)
        self.max_delay_seconds = max_delay_seconds
        self.finished = SavedTable(out / "live_minute_bars")
        self.unfinished = SavedTable(out / "unfinished_minutes")
        self.set_aside = SavedTable(out / "ticks_set_aside")

    def prepare(self, stream: DataFrame) -> DataFrame:
        return validate_ticks(stream, self.max_delay_seconds)

    def apply(self, batch: DataFrame, version: int) -> None:
        ticks = checkpoint(batch)
        pending_bars = (
            self.unfinished.read(through=version - 1) if version > 1 else None
        )
        bars, (max_arrival,) = run_concurrently(
            ticks.sparkSession,
            lambda: checkpoint(
                merge_minute_bars(ticks.filter("reason IS NULL"), pending_bars)
            ),
            ticks.agg(F.unix_seconds(F.max("received_at"))).first,
        )
        arrival_deadline = F.unix_seconds("ts") + 60 + 2 * self.max_delay_seconds
        is_final = F.coalesce(arrival_deadline < max_arrival, F.lit(False))
        run_concurrently(
            ticks.sparkSession,
            lambda: self.finished.append(
                bars.filter(is_final).select(*_BAR_COLUMNS), version
            ),
            lambda: self.unfinished.replace(bars.filter(~is_final), version),
            lambda: self.set_aside.append(ticks.filter("reason IS NOT NULL"), version),
        )

    def bars(self) -> DataFrame:
        """Return all finalized and pending bars, as of the last batch committed to both tables."""
        version = min(
            table.newest().number for table in (self.finished, self.unfinished)
        )
        return self.finished.read(version).union(
            self.unfinished.read(version).select(*_BAR_COLUMNS)
        )


def stream_minute_bars(
    spark: SparkSession,
    data_dir: PathLike,
    out_dir: PathLike | None = None,
    *,
    deliveries: int = DEFAULT_DELIVERIES,
) -> DataFrame:
    """Build one-minute bars from a tick feed, excluding duplicates and ticks over ten minutes late."""
    job = LiveMinuteBars(get_output_folder(spark, out_dir))
    for feed in replay_feed(
        read_table(spark, data_dir, "ticks"), "received_at", job.out, deliveries
    ):
        job.catch_up(feed)
    return job.bars()
