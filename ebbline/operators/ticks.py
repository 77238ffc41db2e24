"""Aggregation of market ticks into bars."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbline.functions.utc import add_seconds, local_date, local_midnight, utc_minute
from ebbline.operators.instruments import with_instrument
from ebbline.sources.tables import PRICE_COLUMNS

HAS_VALID_PRICE = "price > 0 AND price < double('Infinity')"


def _ohlc_aggregates() -> list[Column]:
    """Return the OHLC aggregate expressions for a group of ticks. Duplicate ticks do not affect the result."""
    return [
        F.expr("min_by(price, struct(ts, tick_id)) AS open"),
        F.expr("max(price) AS high"),
        F.expr("min(price) AS low"),
        F.expr("max_by(price, struct(ts, tick_id)) AS close"),
    ]


def minute_bars(ticks: DataFrame) -> DataFrame:
    """Aggregate valid ticks into one OHLC bar per symbol and UTC minute."""
    ticks_by_minute = ticks.filter(HAS_VALID_PRICE).groupBy(
        "symbol", utc_minute("ts").alias("minute")
    )
    return ticks_by_minute.agg(*_ohlc_aggregates()).withColumnRenamed("minute", "ts")


def with_session_date(df: DataFrame, instruments: DataFrame) -> DataFrame:
    """Add the instrument's `time_zone` and `session_date`, the date of `ts` in that time zone."""
    with_time_zone = with_instrument(df, instruments, "time_zone")
    return with_time_zone.withColumn(
        "session_date", local_date("ts", F.col("time_zone"))
    )


def build_session_bars(ticks: DataFrame, instruments: DataFrame) -> DataFrame:
    """Build one bar per symbol and exchange-local date, timestamped at the start of that day."""
    deduplicated = with_session_date(
        ticks.filter(HAS_VALID_PRICE).dropDuplicates(["tick_id", "symbol"]), instruments
    )
    sessions = deduplicated.groupBy("symbol", "session_date", "time_zone").agg(
        *_ohlc_aggregates(),
        F.expr("sum(coalesce(quantity, 0)) AS volume"),
        F.count("*").alias("tick_count"),
    )
    session_start = local_midnight("session_date", F.col("time_zone")).alias("ts")
    return sessions.select(
        "symbol", "session_date", session_start, *PRICE_COLUMNS, "volume", "tick_count"
    )


def get_first_prices_after_delays(ticks: DataFrame, delays: Sequence[int]) -> DataFrame:
    """Return the candidate fill prices for orders sent `delays` seconds after a minute boundary.

    Each minute is split into buckets at those offsets, and each bucket's first `price` is timestamped
    at the bucket start. This leaves a few rows per minute regardless of the tick count.
    """
    offsets = sorted({0, *(delay % 60 for delay in delays)}, reverse=True)
    bucket_cases = " ".join(
        f"WHEN pmod(unix_seconds(ts), 60) >= {offset} THEN {offset}"
        for offset in offsets
    )
    bucket_start = add_seconds(utc_minute("ts"), F.expr(f"CASE {bucket_cases} END"))
    buckets = ticks.filter(HAS_VALID_PRICE).groupBy(
        "symbol", bucket_start.alias("start")
    )
    return buckets.agg(
        F.expr("min_by(price, struct(ts, tick_id)) AS price")
    ).withColumnRenamed("start", "ts")
