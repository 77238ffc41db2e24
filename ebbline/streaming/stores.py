"""Streaming jobs that update the stored bar tables from live feeds, regardless of arrival order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbline.operators.bars import BAR_KEY
from ebbline.sources.folders import Folder, PathLike, get_output_folder
from ebbline.sources.stores import BarStore, DownloadStore
from ebbline.sources.tables import (
    EXTRA_BAR_COLUMNS,
    PRICE_COLUMNS,
    clean_prices,
    read_bars,
    read_table,
)
from ebbline.streaming.feeds import DEFAULT_DELIVERIES, StreamingJob, replay_feed


class LiveImport(StreamingJob):
    """Ingests downloaded files into a `DownloadStore` as they arrive."""

    feed_table = "bar_files"

    def __init__(self, out: Folder) -> None:
        super().__init__(out)
        self.store = DownloadStore(out)

    def apply(self, batch: DataFrame, version: int) -> None:
        self.store.load(batch)


class LiveBarStore(StreamingJob):
    """Merges corrections and withdrawals into an initialized `BarStore`."""

    feed_table = "bar_updates"

    def __init__(self, out: Folder) -> None:
        super().__init__(out)
        self.store = BarStore(out)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return clean_prices(stream)

    def apply(self, batch: DataFrame, version: int) -> None:
        self.store.merge(batch)


def stream_file_import(
    spark: SparkSession,
    data_dir: PathLike,
    out_dir: PathLike | None = None,
    *,
    deliveries: int = DEFAULT_DELIVERIES,
) -> DataFrame:
    """Ingest files as they arrive, keeping the bars from each symbol's latest valid file. Return one row per symbol."""
    job = LiveImport(get_output_folder(spark, out_dir))
    for feed in replay_feed(
        read_table(spark, data_dir, "bar_files"), "file_id", job.out, deliveries
    ):
        job.catch_up(feed)
    files_by_symbol = job.store.files.read().groupBy("symbol")
    file_counts = files_by_symbol.agg(
        F.count("*").alias("files"), F.count("fault").alias("rejected")
    )
    return file_counts.join(job.store.coverage(), "symbol", "left").fillna({"bars": 0})


def stream_bar_store(
    spark: SparkSession,
    data_dir: PathLike,
    out_dir: PathLike | None = None,
    *,
    deliveries: int = DEFAULT_DELIVERIES,
) -> DataFrame:
    """Apply a feed of corrections and withdrawals to the stored bars. Return one row per bar key in the feed.

    `state` is 'applied', 'withdrawn', or 'stale' if the stored row is newer than every update.
    """
    updates = read_table(spark, data_dir, "bar_updates")
    job = LiveBarStore(get_output_folder(spark, out_dir))
    job.store.start_from(read_bars(spark, data_dir, *EXTRA_BAR_COLUMNS))
    for feed in replay_feed(updates, "fetched_at", job.out, deliveries):
        job.catch_up(feed)
    matched_bars = job.store.table.read().join(
        updates.select(*BAR_KEY).distinct(), list(BAR_KEY), "left_semi"
    )
    return matched_bars.selectExpr(
        *BAR_KEY,
        "CASE WHEN origin = 'kept' THEN 'stale' WHEN withdrawn THEN 'withdrawn' ELSE 'applied' END AS state",
        *(f"if(withdrawn, NULL, {column}) AS {column}" for column in PRICE_COLUMNS),
        "fetched_at",
    )
