"""Bootstrap confidence intervals for the mean profit of each run.

A run's trades are split into shards. Each resample has exactly as many draws as the run has
trades. Draws are allocated to shards multinomially, and each shard samples from its own values.
Seeds and shard assignments are derived from the data, so the result does not depend on row order,
partitioning or retries.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbline.functions.money import cents
from ebbline.operators.series import count, build_series, total
from ebbline.session import get_fixed_partition_count
from ebbline.sources.folders import checkpoint

TRADES_PER_SHARD = 10_000

_MAX_DRAWS_PER_BATCH = 1_000_000
_RUN_COLUMNS = ["run_id", "trades", "pnl_cents"]


def bootstrap_mean_intervals(
    trades: DataFrame,
    confidence: float,
    n_resamples: int,
    min_trades: int,
    shard_size: int = TRADES_PER_SHARD,
) -> DataFrame:
    """Compute `trades`, `avg_pnl`, `ci_low` and `ci_high` per `run_id`.

    Expects trades with a non-null profit. Duplicate trades are counted once.
    """
    profits = trades.select(
        "run_id", "entry_index", cents("pnl_dollars").alias("profit")
    )
    indexed_trades = build_series(
        profits, ["run_id"], "entry_index", version="entry_index", index="trade_no"
    )
    # Shards are small but CPU-intensive, so their partitions must not be coalesced.
    shards = checkpoint(
        indexed_trades.overall(trades=count(), pnl_cents=total("profit"))
        .rows.filter(f"trades >= {min_trades}")
        .withColumn("shard", F.expr(f"trade_no DIV {shard_size}"))
        .repartition(get_fixed_partition_count(trades.sparkSession), "run_id", "shard")
        .groupBy(*_RUN_COLUMNS, "shard")
        .agg(F.expr("sort_array(collect_list(profit)) AS profits"))
    )

    def resample_shards(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sums = []
            for row in batch.itertuples():
                draw_counts = sample_shard_draw_counts(
                    row.run_id, row.trades, row.shard, shard_size, n_resamples
                )
                sums.append(
                    _compute_resample_sums(
                        row.profits,
                        draw_counts,
                        _make_rng(row.run_id, row.shard, row.shard + 1),
                    )
                )
            yield batch[_RUN_COLUMNS].assign(sums=sums)

    schema = "run_id long, trades long, pnl_cents double, sums array<double>"
    # Single-shard runs need no further aggregation.
    single_shard_sums = shards.filter(f"trades <= {shard_size}").mapInPandas(
        resample_shards, schema
    )
    multi_shard_sums = (
        shards.filter(f"trades > {shard_size}")
        .mapInPandas(resample_shards, schema)
        .selectExpr(*_RUN_COLUMNS, "posexplode(sums) AS (resample, drawn)")
        .groupBy(*_RUN_COLUMNS, "resample")
        .agg(F.sum("drawn").alias("drawn"))
        .groupBy(*_RUN_COLUMNS)
        .agg(F.collect_list("drawn").alias("sums"))
    )
    low_rank = int(n_resamples * (1 - confidence) / 2)
    return single_shard_sums.unionByName(multi_shard_sums).selectExpr(
        "run_id",
        "trades",
        "pnl_cents / trades / 100 AS avg_pnl",
        f"sort_array(sums)[{low_rank}] / trades / 100 AS ci_low",
        f"sort_array(sums)[{n_resamples - 1 - low_rank}] / trades / 100 AS ci_high",
    )


def sample_shard_draw_counts(
    run_id: int, n_trades: int, shard: int, shard_size: int, n_resamples: int
) -> np.ndarray:
    """Return one shard's draw count for each resample. Counts sum to `n_trades` across all shards.

    The shard range is bisected repeatedly, and each step splits its draws binomially using its own
    seed. This lets every shard compute its counts independently.
    """
    draw_counts = np.full(n_resamples, n_trades)
    start = 0
    end = -(-n_trades // shard_size)
    while end - start > 1:
        mid = (start + end) // 2
        left_fraction = (
            (mid - start)
            * shard_size
            / (min(n_trades, end * shard_size) - start * shard_size)
        )
        left_counts = _make_rng(run_id, start, end).binomial(draw_counts, left_fraction)
        draw_counts, start, end = (
            (left_counts, start, mid)
            if shard < mid
            else (draw_counts - left_counts, mid, end)
        )
    return draw_counts


def _make_rng(run_id: int, start_shard: int, end_shard: int) -> np.random.Generator:
    return np.random.default_rng([start_shard, end_shard, run_id % 2**64])


def _compute_resample_sums(
    values: np.ndarray, draw_counts: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """For each entry in `draw_counts`, sum that many values sampled with replacement."""
    sums = []
    for batch_counts in np.array_split(
        draw_counts, 1 + draw_counts.sum() // _MAX_DRAWS_PER_BATCH
    ):
        samples = np.append(
            values[rng.integers(len(values), size=batch_counts.sum())], 0
        )
        sums.append(
            np.where(
                batch_counts > 0,
                np.add.reduceat(samples, np.cumsum(batch_counts) - batch_counts),
                0,
            )
        )
    return np.concatenate(sums)
