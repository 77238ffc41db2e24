"""Per-run summary metrics, aggregated from a stream of trade records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbline.functions.money import cents, cents_to_dollars
from ebbline.operators.performance import deduplicate_trades, profit_factor
from ebbline.sources.folders import Folder, PathLike, checkpoint, get_output_folder
from ebbline.sources.keyed import KeyedTable
from ebbline.sources.tables import clean_amounts, read_table
from ebbline.streaming.feeds import (
    DEFAULT_DELIVERIES,
    ROCKSDB_STATE_SETTINGS,
    StreamingJob,
    replay_feed,
    drop_nearby_duplicates,
)


class LiveRunTotals(StreamingJob):
    """Upserts the totals of the runs affected by each micro-batch.

    Duplicate trades can arrive arbitrarily late, so there is no watermark and the state store
    retains every trade key. RocksDB is used because this state is unbounded.
    """

    feed_table = "trade_records"
    output_mode = "update"
    settings = ROCKSDB_STATE_SETTINGS

    def __init__(self, out: Folder) -> None:
        super().__init__(out)
        self.totals = KeyedTable(out / "run_totals", "run_id")

    def prepare(self, stream: DataFrame) -> DataFrame:
        trades = clean_amounts(stream).select(
            "run_id", "entry_index", "exit_date", cents("pnl_dollars").alias("cents")
        )
        trades_by_run = deduplicate_trades(
            drop_nearby_duplicates(trades, "run_id", "entry_index")
        ).groupBy("run_id")
        return trades_by_run.agg(
            F.expr("count(*) AS trades"),
            F.expr("count_if(cents > 0) AS winners"),
            F.expr("count_if(cents <= 0) AS losers"),
            cents_to_dollars("sum(coalesce(cents, 0))").alias("total_pnl"),
            profit_factor("sum(greatest(cents, 0))", "sum(least(cents, 0))").alias(
                "profit_factor"
            ),
            F.expr("max(exit_date) AS last_exit"),
        )

    def apply(self, batch: DataFrame, version: int) -> None:
        # State advances only when the batch is evaluated, so materialize it even if the write is skipped.
        self.totals.upsert(checkpoint(batch), version)


def stream_run_totals(
    spark: SparkSession,
    data_dir: PathLike,
    out_dir: PathLike | None = None,
    *,
    deliveries: int = DEFAULT_DELIVERIES
) -> DataFrame:
    """Update each run's trade count, PnL and profit factor as its trade records arrive."""
    job = LiveRunTotals(get_output_folder(spark, out_dir))
    for feed in replay_feed(
        read_table(spark, data_dir, "trade_records"), "exit_date", job.out, deliveries
    ):
        job.catch_up(feed)
    return job.totals.read()
