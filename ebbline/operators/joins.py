"""Joins that tolerate skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, NumericType, TimestampType

from ebbline.operators.series import build_series

# Maximum row count and data size in bytes for broadcasting a lookup table.
BROADCAST_ROWS_SETTING = "spark.ebbline.lookup.maxBroadcastRows"
BROADCAST_BYTES_SETTING = "spark.ebbline.lookup.maxBroadcastBytes"
_BROADCAST_LIMITS = {
    BROADCAST_ROWS_SETTING: 1_000_000,
    BROADCAST_BYTES_SETTING: 64 << 20,
}
_FIXED_WIDTH_TYPES = (BooleanType, DateType, NumericType, TimestampType)


def _join_with_hint(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str, strategy: str
) -> DataFrame:
    renamed = table.withColumnsRenamed({key: f"_other_{key}" for key in keys})
    join_condition = F.expr(" AND ".join(f"{key} <=> _other_{key}" for key in keys))
    return rows.join(renamed.hint(strategy), join_condition, how).drop(
        *(f"_other_{key}" for key in keys)
    )


def attach(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a table of unknown size to potentially skewed rows using a null-safe sort-merge join.

    Neither side is broadcast, because Spark's size estimates do not account for `explode`.
    Adaptive query execution splits skewed partitions, but only if no later step relies on the join's
    partitioning; a null-safe condition hashes on derived values, which no later grouping can reuse.
    """
    return _join_with_hint(rows, table, keys, how, "merge")


def look_up(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Like `attach`, but broadcast `table` if it is small enough, to avoid shuffling `rows`.

    Measuring `table` triggers a Spark job, so it should be cheap to compute.
    """
    limits = (
        int(table.sparkSession.conf.get(name, str(default)))
        for name, default in _BROADCAST_LIMITS.items()
    )
    can_broadcast = all(
        size <= limit for size, limit in zip(_measured(table), limits, strict=True)
    )
    return _join_with_hint(
        rows, table, keys, how, "broadcast" if can_broadcast else "merge"
    )


def _measured(table: DataFrame) -> tuple[int, int]:
    """Return a table's row count and estimated size in bytes. Nested values are measured as strings."""
    size_exprs = (
        (
            "8"
            if isinstance(field.dataType, _FIXED_WIDTH_TYPES)
            else f"bigint(zeroifnull(octet_length(string(`{field.name}`))))"
        )
        for field in table.schema
    )
    return tuple(
        table.selectExpr(
            "count(*)", f"zeroifnull(sum({' + '.join(size_exprs)}))"
        ).collect()[0]
    )


def asof_join_forward(probes: DataFrame, rows: DataFrame, value_col: str) -> DataFrame:
    """Forward as-of join: add to each probe the `value_col` of its symbol's first row at or after its `ts`.

    Both inputs are unioned into one series per symbol, so the cost scales with the sum of their sizes
    rather than the product. `rows` must be unique by symbol and ts, with a non-null `value_col`.
    """
    position = F.expr("unix_micros(ts) * 2")
    probes = probes.withColumn("_position", position)
    merged = rows.select(
        "symbol", (position + 1).alias("_position"), value_col
    ).unionByName(probes.select("symbol", "_position"), allowMissingColumns=True)
    series = build_series(merged, ["symbol"], "_position", version="_position")
    matches = series.upcoming(_found=F.col(value_col)).rows.filter(
        F.col(value_col).isNull()
    )
    matches = matches.select("symbol", "_position", F.col("_found").alias(value_col))
    return attach(probes, matches, ["symbol", "_position"]).drop("_position")
