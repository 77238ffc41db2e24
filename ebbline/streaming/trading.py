"""Live signals and positions from a feed of bars ordered by `fetched_at`.

Signals and fills cannot be retracted, so a bar is accepted only if it advances its symbol's series;
corrections and late bars are quarantined. Only each symbol's most recent bars are kept as state
between batches. Each batch is prepended with the state of its symbols and then runs through the same
operators as a backfill. A backfill of one skewed symbol is therefore distributed across the cluster
like any other long series, and the buckets of symbols without new data are left untouched.
"""

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbline.operators.bars import BAR_KEY, drop_late_bars
from ebbline.operators.instruments import with_instrument
from ebbline.operators.joins import attach
from ebbline.operators.series import highest
from ebbline.operators.signals import explode_signals, build_tradable_series
from ebbline.operators.trades import (
    ENTRY_FILL_COLUMNS,
    exit_fill_columns,
    settle_positions,
    apply_position_cap,
)
from ebbline.settings import DEFAULT_RULE, Rule
from ebbline.sources.folders import Folder, PathLike, checkpoint, get_output_folder
from ebbline.sources.keyed import KeyedTable
from ebbline.sources.saved import SavedTable, run_concurrently
from ebbline.sources.tables import (
    PRICE_COLUMNS,
    TRADE_COLUMNS,
    clean_prices,
    read_instruments,
    read_table,
)
from ebbline.streaming.feeds import DEFAULT_DELIVERIES, StreamingJob, replay_feed

_FEED_COLUMNS = (*BAR_KEY, *PRICE_COLUMNS, "fetched_at")
_MAX_TIMESTAMP_SQL = "TIMESTAMP'9999-12-31 00:00:00Z'"


class LiveSeries(StreamingJob):
    """Appends the accepted bars of each batch to their symbol's series and passes the result to `act`.

    Rows with the same `fetched_at` may be split across batches in any order, so the latest fetch
    is buffered until a later fetch or a call to `flush` marks it as complete.
    """

    feed_table = "price_bars"
    acts_on = "signal_entry OR signal_exit"

    def __init__(self, out: Folder, rule: Rule = DEFAULT_RULE) -> None:
        super().__init__(out)
        self.rule = rule
        self.remembered = KeyedTable(out / "recent_bars", "symbol")
        self.waiting = SavedTable(out / "newest_fetch")
        self.set_aside = SavedTable(out / "bars_set_aside")
        self._flushes = out / "flushes"

    def flush(self, feed: Folder) -> None:
        """Process all pending rows of a feed whose latest fetch is known to be complete, such as one that has ended.

        A sentinel row with a later `fetched_at` is added to the stream, so a flush is as fault-tolerant as any batch.
        """
        self.out.spark.sql(f"SELECT {_MAX_TIMESTAMP_SQL} AS fetched_at").write.mode(
            "append"
        ).parquet(str(self._flushes))
        self.catch_up(feed)

    @abstractmethod
    def act(self, bars: DataFrame, version: int) -> None:
        """Write the output for rows from `build_tradable_series`, each with its next exit fill in `sale`.

        Bars with a `bar_index` up to `last_known` belong to earlier batches. The last of those and all
        bars matching `acts_on` are included; others may be omitted.
        """

    def prepare(self, stream: DataFrame) -> DataFrame:
        self._flushes.mark("_watched")
        sentinels = stream.sparkSession.readStream.schema(
            "fetched_at timestamp"
        ).parquet(str(self._flushes))
        return clean_prices(stream.select(*_FEED_COLUMNS)).unionByName(
            sentinels, allowMissingColumns=True
        )

    def apply(self, batch: DataFrame, version: int) -> None:
        pending = (
            self.waiting.read(through=version - 1).union(batch)
            if version > 1
            else batch
        )
        max_fetched_at = pending.agg(F.unix_micros(F.max("fetched_at"))).first()[0]
        pending, is_latest = pending.filter("symbol IS NOT NULL"), F.unix_micros(
            "fetched_at"
        ).eqNullSafe(max_fetched_at)
        input_bars = ready_bars = pending.filter(~is_latest).withColumn(
            "known_index", F.lit(None).cast("long")
        )
        if version > 1:
            symbols = checkpoint(ready_bars.select("symbol").distinct())
            input_bars = checkpoint(
                self.remembered.read_for(symbols, through=version - 1)
            ).unionByName(ready_bars)
        accepted_bars = drop_late_bars(input_bars, "known_index IS NOT NULL")
        is_recent = f"bar_index > last_index - {self.rule.min_last_days}"
        is_needed = f"{self.acts_on} OR bar_index = last_known OR {is_recent}"
        bars = checkpoint(
            self._extended_series(accepted_bars, input_bars).filter(is_needed)
        )
        recent_bars = bars.filter(is_recent)
        run_concurrently(
            bars.sparkSession,
            lambda: self.remembered.upsert(
                recent_bars.selectExpr(*_FEED_COLUMNS, "bar_index AS known_index"),
                version,
            ),
            lambda: self.waiting.replace(pending.filter(is_latest), version),
            lambda: self.set_aside.append(
                _get_rejected_bars(ready_bars, accepted_bars), version
            ),
            lambda: self.act(bars, version),
        )

    def _extended_series(
        self, accepted_bars: DataFrame, sized_by: DataFrame
    ) -> DataFrame:
        """Compute signals for retained and newly accepted bars, offsetting indices by the number of evicted bars."""
        return (
            build_tradable_series(accepted_bars, self.rule, sized_by=sized_by)
            .overall(
                forgotten=highest("coalesce(known_index - bar_index, 0)"),
                last_known=highest("coalesce(known_index, -1)"),
                last_index=highest("bar_index"),
            )
            .with_columns(
                bar_index=F.expr("bar_index + forgotten"),
                last_index=F.expr("last_index + forgotten"),
            )
            .upcoming(**exit_fill_columns(F.col("signal_exit")))
            .rows
        )


class LiveSignals(LiveSeries):
    """Appends the signals of newly accepted bars to `live_signals`."""

    def __init__(self, out: Folder, rule: Rule = DEFAULT_RULE) -> None:
        super().__init__(out, rule)
        self.signals = SavedTable(out / "live_signals")

    def act(self, bars: DataFrame, version: int) -> None:
        new_signals = explode_signals(bars.filter("bar_index > last_known"))
        self.signals.append(
            new_signals.select(*BAR_KEY, "tag", "ibs", "fetched_at"), version
        )


class LivePositions(LiveSeries):
    """Maintains a `ledger` in which a position is inserted when it opens and updated when it closes.

    Open positions are also stored with their unrounded prices. A signal on a symbol's last bar
    needs no separate state: that bar is retained, and the signal is filled on the next one.
    """

    acts_on = "signal_entry"

    def __init__(
        self, out: Folder, instruments: DataFrame, rule: Rule = DEFAULT_RULE
    ) -> None:
        super().__init__(out, rule)
        self.instruments = instruments
        self.ledger = KeyedTable(
            out / "ledger", "symbol", "entry_index", time="entry_date"
        )
        self.still_open = KeyedTable(out / "open_positions", "symbol")

    def act(self, bars: DataFrame, version: int) -> None:
        filled_signals = bars.filter(
            "signal_entry AND next_ts IS NOT NULL AND bar_index >= last_known"
        )
        entries = filled_signals.selectExpr(
            "symbol", *ENTRY_FILL_COLUMNS, "sale", "exit_index", "true AS is_new"
        )
        if version > 1:
            first_exit = (
                F.coalesce(fill, name).alias(name)
                for name, fill in exit_fill_columns(F.col("signal_exit")).items()
            )
            exits = bars.filter("bar_index = last_known").select(
                "symbol", *first_exit, F.lit(False).alias("is_new")
            )
            exits = checkpoint(exits)
            entries = entries.unionByName(
                self.still_open.read_for(exits, through=version - 1).join(
                    exits, "symbol"
                )
            )
        positions = apply_position_cap(
            entries.select("*", "sale.*").drop("sale"),
            ["symbol"],
            self.rule.max_open_positions,
        )
        positions = checkpoint(positions)
        still_open = positions.filter("exit_index IS NULL").select(
            "symbol", "entry_date", "entry_price", "entry_index"
        )

        def update_ledger() -> None:
            updates = with_instrument(
                positions.filter("is_new OR exit_index IS NOT NULL"),
                self.instruments,
                "point_value",
            )
            status_expr = "if(exit_index IS NULL, 'open', 'closed') AS status"
            self.ledger.upsert(
                settle_positions(updates).selectExpr(
                    "symbol", *TRADE_COLUMNS, status_expr
                ),
                version,
            )

        symbols = checkpoint(positions.select("symbol").distinct())
        run_concurrently(
            bars.sparkSession,
            update_ledger,
            lambda: self.still_open.upsert(still_open, version, cleared=symbols),
        )


def _get_rejected_bars(fetched: DataFrame, accepted: DataFrame) -> DataFrame:
    """Return the fetched bars that were not accepted, deduplicated by bar key and `fetched_at`."""
    join_keys = [*BAR_KEY, "fetched_at"]
    # Lead with a hash, since sorting is fastest when the first key is nearly unique.
    key_hash = F.xxhash64(*join_keys).alias("digest")
    rejected = attach(
        fetched.select("*", key_hash),
        accepted.select(key_hash, *join_keys),
        ["digest", *join_keys],
        "left_anti",
    )
    return rejected.dropDuplicates(join_keys).select(*_FEED_COLUMNS)


def _replay_bars(
    spark: SparkSession, data_dir: PathLike, job: LiveSeries, deliveries: int
) -> None:
    for feed in replay_feed(
        read_table(spark, data_dir, "price_bars", *_FEED_COLUMNS),
        "fetched_at",
        job.out,
        deliveries,
    ):
        job.catch_up(feed)
    job.flush(feed)


def stream_signals(
    spark: SparkSession,
    data_dir: PathLike,
    out_dir: PathLike | None = None,
    *,
    rule: Rule = DEFAULT_RULE,
    deliveries: int = DEFAULT_DELIVERIES,
) -> DataFrame:
    """Emit entry and exit signals as bars arrive. Signals are never retracted."""
    job = LiveSignals(get_output_folder(spark, out_dir), rule)
    _replay_bars(spark, data_dir, job, deliveries)
    return job.signals.read()


def stream_positions(
    spark: SparkSession,
    data_dir: PathLike,
    out_dir: PathLike | None = None,
    *,
    rule: Rule = DEFAULT_RULE,
    deliveries: int = DEFAULT_DELIVERIES,
) -> DataFrame:
    """Maintain a ledger of open and closed positions as bars arrive. Closed positions are never updated."""
    job = LivePositions(
        get_output_folder(spark, out_dir), read_instruments(spark, data_dir), rule
    )
    _replay_bars(spark, data_dir, job, deliveries)
    return job.ledger.read()
