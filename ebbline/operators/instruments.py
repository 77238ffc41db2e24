"""Enrich rows with instrument attributes, using defaults for missing symbols or values."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbline.operators.joins import look_up
from ebbline.settings import DEFAULT_POINT_VALUE, DEFAULT_TICK_SIZE

DEFAULTS = {
    "point_value": DEFAULT_POINT_VALUE,
    "tick_size": DEFAULT_TICK_SIZE,
    "asset_class": "unknown",
    "exchange": "unknown",
    "time_zone": "UTC",
}

# Fixed-offset IANA zones that Spark accepts although Java does not list them.
_UNLISTED_ZONES = ("EST", "HST", "MST")


def with_instrument(
    rows: DataFrame, instruments: DataFrame, *attributes: str
) -> DataFrame:
    """Join the given instrument attributes on symbol. Unrecognized time zones are treated as missing."""
    lookup = instruments.select("symbol", *dict.fromkeys(attributes))
    if "time_zone" in attributes:
        lookup = lookup.withColumn(
            "time_zone", F.when(_is_known_zone(rows.sparkSession), F.col("time_zone"))
        )
    return look_up(rows, lookup, ["symbol"]).fillna(
        {name: DEFAULTS[name] for name in attributes}
    )


def _is_known_zone(spark: SparkSession) -> Column:
    """Check `time_zone` against the JVM's zone IDs, since Spark's conversions fail on unrecognized zones."""
    java = spark._jvm.java
    zone_ids = " ".join(
        [
            java.lang.String.join(" ", java.time.ZoneId.getAvailableZoneIds()),
            *_UNLISTED_ZONES,
        ]
    )
    return F.array_contains(F.split(F.lit(zone_ids), " "), F.col("time_zone"))
