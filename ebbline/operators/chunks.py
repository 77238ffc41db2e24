"""Detect skewed series and split them into contiguous chunks.

A series is skewed if it holds more than one task's share of the rows. There is one task per shuffle
partition, or more for large inputs. Session settings bound the number of skewed series, and there
are only a few chunks per task, so the collected and broadcast metadata stays small.
Chunk boundaries affect only the distribution of work, never the results.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

CHUNK_COL = "_chunk"
IS_OWN_COL = "_is_own"

# A series with at most this many rows is never split, regardless of its share of the data.
MIN_ROWS_SETTING = "spark.ebbline.series.minRows"
# Parallelism used to compute the skew threshold; defaults to the number of shuffle partitions.
SHARES_SETTING = "spark.ebbline.series.shares"
# Approximate maximum number of rows sorted per task, regardless of the shuffle partition count.
TASK_ROWS_SETTING = "spark.ebbline.series.rowsPerTask"

_DEFAULT_MIN_ROWS = 50_000
_DEFAULT_ROWS_PER_TASK = 500_000
_CHUNKS_PER_SHARE = 4
# Hash partitioning is uneven with few chunks, so target at most 1 / _MIN_CHUNKS of the rows per chunk,
# even on a small cluster.
_MIN_CHUNKS = 256
_SAMPLES_PER_OVERLAP_ROW = 32


@dataclass(frozen=True)
class SkewedSeries:
    """A key predicate matching the skewed series, with the per-task row limit and the target rows per chunk."""

    condition: Column
    fair_share: int
    chunk_rows: int


@dataclass(frozen=True)
class ChunkBoundaries:
    """Split points for the skewed series.

    Attributes:
        position: SQL expression for a row's integer position.
        cuts: One row per split point, sorted, with the series keys and `bounds`: the overlap start,
            the split point and the overlap end.
        is_crowded: Whether rows with duplicate positions would still overload a chunk.
    """

    keys: list[str]
    position: str
    cuts: pa.Table
    is_crowded: bool

    def deal(self, df: DataFrame) -> DataFrame:
        """Assign each row to a chunk, replicating rows in an overlap to the adjacent chunk.

        Chunk IDs are consecutive within a series. A row's `_zone`, the number of bounds below it,
        is found by a binary search that is unrolled so that it stays in generated code.
        """
        bounds = [
            bound
            for split_bounds in self.cuts["bounds"].to_pylist()
            for bound in split_bounds
        ]
        indexed_splits = self.cuts.append_column(
            "_cut", pa.array(range(len(self.cuts)), pa.int32())
        )
        split_ranges = indexed_splits.group_by(self.keys).aggregate(
            [("_cut", "min"), ("_cut", "max")]
        )
        with_zone = df.join(
            F.broadcast(df.sparkSession.createDataFrame(split_ranges)),
            self.keys,
            "left",
        )
        with_zone = with_zone.withColumn("_zone", F.lit(0))
        for height in reversed(range(len(bounds).bit_length())):
            level_bounds = f"from_json('{bounds[(1 << height) - 1 :: 2 << height]}', 'array<long>')"
            split_index = f"(shiftleft(2 * _zone + 1, {height}) - 1) DIV 3"
            is_below = f"{split_index} < _cut_min OR {split_index} <= _cut_max AND get({level_bounds}, _zone) < {self.position}"
            with_zone = with_zone.withColumn(
                "_zone", F.expr(f"2 * _zone + if({is_below}, 1, 0)")
            )
        return with_zone.withColumn(
            "_across", F.expr("explode(if(_zone % 3 = 0, array(0), array(0, 1)))")
        ).selectExpr(
            *df.columns,
            f"_zone DIV 3 + _across AS {CHUNK_COL}",
            f"_across = _zone % 3 DIV 2 AS {IS_OWN_COL}",
        )


def spread(df: DataFrame, n_rows: int, *keys: str) -> DataFrame:
    """Repartition by `keys`, scaling the partition count with the estimated `n_rows` to bound per-task memory."""
    spark = df.sparkSession
    n_tasks = _estimate_task_count(spark, n_rows)
    default_tasks = min(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
    return (
        df.repartition(n_tasks, *keys)
        if n_tasks > default_tasks
        else df.repartition(*keys)
    )


def find_skewed_series(
    df: DataFrame, keys: Sequence[str]
) -> tuple[SkewedSeries | None, int]:
    """Return the skewed series (or None) and the total row count, using a single scan of the key columns."""
    spark = df.sparkSession
    min_rows = int(spark.conf.get(MIN_ROWS_SETTING, str(_DEFAULT_MIN_ROWS)))
    # Leave a single key unhashed so that predicate pushdown can skip the files of other series.
    series_key = F.col(keys[0]) if len(keys) == 1 else F.xxhash64(*keys)
    top_counts = (
        df.groupBy(series_key.alias("key"))
        .count()
        .rollup("key")
        .agg(
            F.sum("count").alias("size"),
            F.grouping("key").cast("boolean").alias("is_total"),
        )
        .filter(f"is_total OR size > {min_rows}")
        .orderBy(F.desc("is_total"), F.desc("size"))
        .limit(1 + max(_get_parallelism(spark), _MIN_CHUNKS))
        .collect()
    )
    total_rows = top_counts[0].size if top_counts else 0
    n_tasks = max(_get_parallelism(spark), _estimate_task_count(spark, total_rows))
    skew_threshold = max(min_rows, total_rows // n_tasks)
    chunk_rows = max(
        min_rows // _CHUNKS_PER_SHARE,
        total_rows // max(_MIN_CHUNKS, n_tasks * _CHUNKS_PER_SHARE),
    )
    skewed_keys = [
        series.key for series in top_counts[1:] if series.size > skew_threshold
    ]
    return (
        SkewedSeries(series_key.isin(skewed_keys), skew_threshold, chunk_rows)
        if skewed_keys
        else None
    ), total_rows


def plan_chunk_boundaries(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    skewed: SkewedSeries,
    lookback: int,
    lookahead: int,
) -> ChunkBoundaries:
    """Plan chunks of the skewed series that overlap by at least `lookback` and `lookahead` distinct positions.

    Positions are sampled at random from each series, so boundaries adapt to its bursts and gaps.
    Each chunk spans a fixed number of samples. Overlaps are also measured in samples, which guarantees
    that they are wide enough. A position that is sampled repeatedly indicates many duplicate rows.
    """
    overlap_rows = max(1, lookback + lookahead)
    chunk_rows = max(overlap_rows, skewed.chunk_rows)
    samples_per_chunk = min(chunk_rows, _SAMPLES_PER_OVERLAP_ROW * overlap_rows)
    sample_fraction = samples_per_chunk / chunk_rows

    position = (
        f"unix_micros({order_col})"
        if isinstance(df.schema[order_col].dataType, TimestampType)
        else order_col
    )
    window = Window.partitionBy(*keys).orderBy("_at")
    overlap = F.array(
        F.lag("_at", lookback).over(window),
        "_at",
        F.lead("_at", lookahead).over(window),
    )
    chunks = (
        df.filter(skewed.condition)
        .sample(sample_fraction, seed=0)
        .groupBy(*keys, F.expr(f"{position} AS _at"))
        .count()
        .withColumns({"marker": F.row_number().over(window), "overlap": overlap})
        .groupBy(*keys, F.expr(f"(marker - 1) DIV {samples_per_chunk} AS {CHUNK_COL}"))
        .agg(
            F.expr("sum(count) AS draws"),
            F.expr("max_by(overlap, marker) AS bounds"),
            F.expr(
                f"count(overlap[2]) = {samples_per_chunk} AND max(marker) > {lookback} AS is_complete"
            ),
        )
        .toArrow()
    )
    split_points = chunks.filter(chunks["is_complete"]).sort_by(
        [(name, "ascending") for name in (*keys, CHUNK_COL)]
    )
    has_oversized_chunk = any(
        n_samples / sample_fraction > skewed.fair_share
        for n_samples in chunks["draws"].to_pylist()
    )
    return ChunkBoundaries(
        list(keys),
        position,
        split_points.select([*keys, "bounds"]),
        has_oversized_chunk,
    )


def _estimate_task_count(spark: SparkSession, n_rows: int) -> int:
    return math.ceil(
        n_rows / int(spark.conf.get(TASK_ROWS_SETTING, str(_DEFAULT_ROWS_PER_TASK)))
    )


def _get_parallelism(spark: SparkSession) -> int:
    if configured := spark.conf.get(SHARES_SETTING, None):
        return int(configured)
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return max(
        int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
