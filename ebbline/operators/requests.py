"""Requests for a symbol's history, given as a date range or as a lookback from its last bar."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbline.functions.utc import add_utc_days, add_utc_months, utc_midnight
from ebbline.operators.joins import attach

DEFAULT_LOOKBACK = "1y"

_LOOKBACK_PATTERN = r"\A(?:max|([1-9][0-9]{0,2})(d|mo|y))\z"


def with_effective_lookback(requests: DataFrame) -> DataFrame:
    """Normalize each request to either a `lookback` or a date range, and flag invalid lookbacks as `bad_lookback`.

    A lookback takes precedence over dates, and dates are used only if both are set.
    """
    lookback = F.expr(
        f"""CASE WHEN lookback != '' THEN lookback
                 WHEN start_date IS NULL OR end_date IS NULL THEN '{DEFAULT_LOOKBACK}' END"""
    )
    is_invalid = F.coalesce(~F.col("lookback").rlike(_LOOKBACK_PATTERN), F.lit(False))
    dates = {
        name: F.expr(f"if(lookback IS NULL, {name}, NULL)")
        for name in ("start_date", "end_date")
    }
    return requests.withColumn("lookback", lookback).withColumns(
        {**dates, "bad_lookback": is_invalid}
    )


def resolve_requests(requests: DataFrame, bars: DataFrame) -> DataFrame:
    """Resolve each request to `start` (inclusive) and `end` (exclusive) timestamps, clamped to its symbol's bars.

    `start` is null for a request with a `bad_lookback` and for a symbol without bars.
    """
    symbol_bounds = bars.groupBy("symbol").agg(
        F.min("ts").alias("first_bar"), F.max("ts").alias("last_bar")
    )
    amount = F.regexp_extract("lookback", _LOOKBACK_PATTERN, 1).try_cast("int")
    unit = F.regexp_extract("lookback", _LOOKBACK_PATTERN, 2)
    is_date_range = F.col("lookback").isNull()
    requested_start = (
        F.when(is_date_range, utc_midnight("start_date"))
        .when(F.col("lookback") == "max", F.col("first_bar"))
        .when(unit == "d", add_utc_days("last_bar", -amount))
        .when(unit == "mo", add_utc_months("last_bar", -amount))
        .when(unit == "y", add_utc_months("last_bar", -12 * amount))
    )
    return (
        attach(with_effective_lookback(requests), symbol_bounds, ["symbol"])
        .withColumns(
            {
                "asked_start": requested_start,
                "asked_end": F.when(is_date_range, utc_midnight("end_date")),
            }
        )
        .selectExpr(
            "config_id",
            "symbol",
            "set_id",
            "bad_lookback",
            "if(asked_start IS NULL OR first_bar IS NULL, NULL, greatest(asked_start, first_bar)) AS start",
            "least(asked_end, timestamp_micros(unix_micros(last_bar) + 1)) AS end",
        )
    )
