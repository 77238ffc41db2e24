"""Jobs that export requested price history as CSV, from the stored bars or a market-data provider."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbline.operators.bars import BAR_KEY, latest_bars
from ebbline.operators.joins import attach
from ebbline.operators.ranges import join_rows_in_ranges
from ebbline.operators.requests import resolve_requests, with_effective_lookback
from ebbline.sources.exports import history_csv
from ebbline.sources.folders import Folder, PathLike, checkpoint, get_output_folder
from ebbline.sources.keyed import KeyedTable
from ebbline.sources.provider import CALL_COLUMNS, Provider, fetch_bars, yahoo_history
from ebbline.sources.saved import run_concurrently
from ebbline.sources.tables import EXTRA_BAR_COLUMNS, read_bars, read_table

log = logging.getLogger(__name__)


def _save(
    output_folder: Folder, bars: DataFrame, statuses: DataFrame, report_name: str
) -> DataFrame:
    """Upsert bars into `history` and statuses into `report_name`, keyed by `config_id`.

    Existing history is preserved for requests with no bars and for requests from earlier batches.
    If the bars have a `fetched_at` column, they are deduplicated to the most recently fetched version.
    """
    history = history_csv(output_folder)
    report = KeyedTable(output_folder / report_name, "config_id")

    def save_report() -> DataFrame:
        checkpointed_statuses = checkpoint(statuses)
        report.upsert(checkpointed_statuses)
        if unsaved_count := checkpointed_statuses.filter("status != 'saved'").count():
            log.warning(
                "%d requests have no data, and nothing is written for them; see %s",
                unsaved_count,
                report.folder,
            )
        return checkpointed_statuses

    is_versioned = "fetched_at" in bars.columns
    updates = (
        history.newest_lines(bars, "fetched_at")
        if is_versioned
        else bars.select(*history.columns)
    )
    return run_concurrently(
        output_folder.spark, save_report, lambda: history.upsert(updates)
    )[0]


def extract_requested_history(
    spark: SparkSession, data_dir: PathLike, out_dir: PathLike | None = None
) -> DataFrame:
    """Extract each requested history from the stored bars. Return one status row per request.

    A lookback such as '5d', '6mo', '1y' or 'max' is relative to the symbol's last bar.
    """
    versions = read_bars(spark, data_dir, *EXTRA_BAR_COLUMNS)
    configs = read_table(spark, data_dir, "run_configs")
    requests = checkpoint(resolve_requests(configs, versions))
    matched_bars, matched_keys = (
        join_rows_in_ranges(bars, "ts", requests, ["symbol"], measure=True)
        for bars in (versions, latest_bars(versions.select(*BAR_KEY)))
    )
    coverage = matched_keys.groupBy("config_id").agg(
        F.count("*").alias("bars"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    statuses = requests.join(coverage, "config_id", "left").selectExpr(
        "config_id",
        "symbol",
        "CASE WHEN bad_lookback THEN 'bad_lookback' WHEN bars IS NULL THEN 'no_data' ELSE 'saved' END AS status",
        "coalesce(bars, 0) AS bars",
        "first_ts",
        "last_ts",
    )
    return _save(
        get_output_folder(spark, out_dir), matched_bars, statuses, "history_status"
    )


def download_provider_history(
    spark: SparkSession,
    data_dir: PathLike,
    out_dir: PathLike | None = None,
    *,
    provider: Provider = yahoo_history,
    interval: str = "1d",
    connections: int = 8,
) -> DataFrame:
    """Fetch each requested history from a market-data provider. Return one status row per request.

    Identical requests are deduplicated into one call, and empty responses are skipped. A call that
    exhausts its retries is reported with its `error` and does not abort the others.
    """
    requests = with_effective_lookback(read_table(spark, data_dir, "run_configs"))
    calls = (
        requests.filter("NOT bad_lookback")
        .groupBy(*CALL_COLUMNS)
        .agg(F.min("config_id").alias("call_id"))
    )
    responses = fetch_bars(calls, provider, interval, connections)
    requests = attach(requests, calls, CALL_COLUMNS)
    call_results = responses.groupBy("call_id").agg(
        F.count("ts").alias("bars"), F.max("error").alias("error")
    )
    statuses = attach(requests, call_results, ["call_id"]).selectExpr(
        "config_id",
        "symbol",
        """CASE WHEN bad_lookback THEN 'bad_lookback' WHEN error IS NOT NULL THEN 'failed'
                WHEN bars > 0 THEN 'saved' ELSE 'no_data' END AS status""",
        "coalesce(bars, 0) AS bars",
        "error",
    )
    matched_bars = attach(
        responses.filter("ts IS NOT NULL"), requests, ["call_id"], "inner"
    )
    return _save(
        get_output_folder(spark, out_dir), matched_bars, statuses, "download_status"
    )


def read_history(spark: SparkSession, out_dir: PathLike, config_id: int) -> DataFrame:
    """Read one request's saved bars in time order, scanning only the partition that contains them."""
    request = spark.range(1).select(F.lit(config_id).cast("long").alias("config_id"))
    return history_csv(Folder(spark, out_dir)).read_for(request).orderBy("ts")
