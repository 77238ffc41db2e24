"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ebbline.operators.joins import look_up
from ebbline.sources.folders import checkpoint, get_shared_folder


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once. Inside a lambda, Spark would re-evaluate it for every element."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def stored(df: DataFrame) -> DataFrame:
    """Materialize `df` as Parquet in shared scratch space and read it back. Far more compact than a checkpoint."""
    path = str(get_shared_folder(df.sparkSession).new_scratch() / "rows")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def exclusive_running_sum(value: Column | str, window: Window) -> Column:
    """Sum `value` over the preceding rows of an ordered window, excluding the current row."""
    return F.coalesce(
        F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    )


def with_exclusive_running_sum(
    df: DataFrame, output_col: str, value: Column, *order_by: Column | str
) -> DataFrame:
    """Add the sum of `value` over all preceding rows. Only per-partition subtotals are shuffled to a single task."""
    partitioned = checkpoint(
        df.repartitionByRange(*order_by).withColumn("_range", F.spark_partition_id())
    )
    subtotals = partitioned.groupBy("_range").agg(F.sum(value).alias("subtotal"))
    offsets = subtotals.select(
        "_range",
        exclusive_running_sum("subtotal", Window.orderBy("_range")).alias("_base"),
    )
    local_sum = exclusive_running_sum(
        value, Window.partitionBy("_range").orderBy(*order_by)
    )
    return partitioned.join(F.broadcast(offsets), "_range").select(
        *df.columns, (F.col("_base") + local_sum).alias(output_col)
    )


def lookup_rows(df: DataFrame, join_key: Column, lookup_keys: DataFrame) -> DataFrame:
    """Join each `identity` in `lookup_keys` to one matching row of `df`, returned as the struct `row`.

    `lookup_keys` must be unique on `identity` and hold the number of matching rows in `n_rows`, so that
    only rows with duplicate keys are shuffled for deduplication.
    """
    matched = look_up(
        df.select(F.struct("*").alias("row"), join_key.alias("identity")),
        lookup_keys,
        ["identity"],
        "inner",
    )
    if lookup_keys.filter("n_rows > 1").isEmpty():
        return matched
    deterministic_row = F.min_by("row", F.xxhash64(F.to_json("row"))).alias("row")
    deduplicated = (
        matched.filter("n_rows > 1")
        .groupBy(*lookup_keys.columns)
        .agg(deterministic_row)
    )
    return matched.filter("n_rows = 1").unionByName(deduplicated)
