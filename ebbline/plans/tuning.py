"""Parameter tuning and overfitting checks for the trading rule."""

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ebbline.functions.money import total_cents
from ebbline.functions.utc import utc_month, utc_year
from ebbline.operators.instruments import with_instrument
from ebbline.operators.overlap import DEFAULT_PRECISION, estimate_set_overlaps
from ebbline.operators.performance import summarize_performance, with_drawdown
from ebbline.operators.quantiles import compute_profit_distribution
from ebbline.operators.sweeps import run_parameter_sweep
from ebbline.operators.thresholds import (
    GRID_STEPS,
    hill_climb,
    nearest_grid_point,
    compute_grid_scores,
    densify_grid,
)
from ebbline.settings import DEFAULT_RULE, Rule
from ebbline.sources.folders import PathLike
from ebbline.sources.tables import read_bars, read_instruments, read_parameter_sets

_GRID_OUTPUT_COLUMNS = (
    f"entry_step / {GRID_STEPS} AS entry_threshold",
    f"exit_step / {GRID_STEPS} AS exit_threshold",
    "trades",
    "total_cents / 100 AS total_pnl",
)


class _Sweep:
    """Inputs and backtest results for every combination of parameter set and symbol."""

    def __init__(self, spark: SparkSession, data_dir: PathLike) -> None:
        self.sets = read_parameter_sets(spark, data_dir)
        self.bars = read_bars(spark, data_dir)
        self.instruments = read_instruments(spark, data_dir)
        self.backtest = run_parameter_sweep(self.bars, self.instruments, self.sets)
        self.priced_trades = self.backtest.trades.filter(
            "entry_price IS NOT NULL AND exit_price IS NOT NULL"
        )

    def for_each_set(self, df: DataFrame) -> DataFrame:
        """Repeat rows for every `set_id`, so that sets without trades are reported too."""
        set_ids = self.sets.agg(F.collect_list("set_id")).scalar()
        return df.withColumn("set_id", set_ids).withColumn(
            "set_id", F.explode("set_id")
        )


def parameter_sweep(spark: SparkSession, data_dir: PathLike) -> DataFrame:
    """Backtest every parameter set on every symbol, shuffling the bars only once for all sets."""
    sweep = _Sweep(spark, data_dir)
    return (
        sweep.for_each_set(sweep.bars.select("symbol").distinct())
        .join(
            summarize_performance(with_drawdown(sweep.backtest.in_entry_order())),
            ["symbol", "set_id"],
            "left",
        )
        .select(
            "set_id",
            "symbol",
            "trades",
            "winners",
            "total_pnl",
            "profit_factor",
            "max_drawdown",
            "sharpe",
        )
        .fillna(0, ["trades", "winners", "total_pnl"])
    )


def parameter_entry_overlap(
    spark: SparkSession, data_dir: PathLike, *, precision: int = DEFAULT_PRECISION
) -> DataFrame:
    """Estimate the entries shared by each pair of parameter sets, to identify equivalent strategies.

    An entry is the symbol and entry time of a closed trade. `overlap` is the Jaccard similarity of the
    two sets' entries, or null if neither has any.

    Args:
        precision: Log2 of the number of entries a sketch retains. The default gives an error of about
            0.4% of the larger set.
    """
    sweep = _Sweep(spark, data_dir)
    return estimate_set_overlaps(
        sweep.backtest.trades, ["symbol", "entry_date"], sweep.sets, precision
    ).selectExpr(
        "set_a",
        "set_b",
        "size_a AS entries_a",
        "size_b AS entries_b",
        "shared AS shared_entries",
        "try_divide(shared, size_a + size_b - shared) AS overlap",
    )


def parameter_ranking(spark: SparkSession, data_dir: PathLike) -> DataFrame:
    """Rank the parameter sets within each asset class by their number of profitable symbols."""
    sweep = _Sweep(spark, data_dir)
    group_keys = ["asset_class", "set_id"]
    pnl = sweep.backtest.trades.groupBy("symbol", "set_id").agg(
        total_cents("pnl_dollars").alias("cents")
    )
    pairs = sweep.for_each_set(
        with_instrument(
            sweep.bars.select("symbol").distinct(), sweep.instruments, "asset_class"
        )
    )
    metrics = compute_profit_distribution(
        pairs.join(pnl, ["symbol", "set_id"], "left"), group_keys
    ).selectExpr(
        *group_keys,
        "known AS traded_symbols",
        "winners AS profitable_symbols",
        "total_pnl",
        "median_pnl",
    )
    rank_window = Window.partitionBy("asset_class").orderBy(
        F.desc("profitable_symbols"), F.desc("total_pnl"), "set_id"
    )
    return metrics.withColumn("place", F.row_number().over(rank_window))


def walk_forward(
    spark: SparkSession,
    data_dir: PathLike,
    *,
    train_years: int = 3,
    min_trades: int = 10,
) -> DataFrame:
    """For each symbol and year, select the best parameter set on the preceding years and test it on that year.

    Training uses only trades closed in those preceding years, which avoids look-ahead bias.
    """
    sweep = _Sweep(spark, data_dir)
    yearly_totals = sweep.priced_trades.groupBy(
        "symbol",
        "set_id",
        utc_year("entry_date").alias("entry_year"),
        utc_year("exit_date").alias("exit_year"),
    ).agg(F.count("*").alias("trades"), total_cents("pnl_dollars").alias("cents"))
    fold_years_sql = f"posexplode(concat(array(entry_year), sequence(exit_year + 1, exit_year + {train_years})))"
    scores = (
        yearly_totals.selectExpr("*", f"{fold_years_sql} AS (years_later, year)")
        .groupBy("symbol", "year", "set_id")
        .agg(
            F.expr("sum(if(years_later > 0, trades, 0)) AS train_trades"),
            F.expr("sum(if(years_later > 0, cents, 0)) / 100 AS train_pnl"),
            F.expr("sum(if(years_later = 0, trades, 0)) AS test_trades"),
            F.expr("sum(if(years_later = 0, cents, 0)) / 100 AS test_pnl"),
        )
    )
    rank = F.row_number().over(
        Window.partitionBy("symbol", "year").orderBy(F.desc("train_pnl"), "set_id")
    )
    best = (
        scores.filter(f"train_trades >= {min_trades}")
        .withColumn("place", rank)
        .filter("place = 1")
        .drop("place")
    )
    years_with_bars = sweep.bars.select(
        "symbol", utc_year("ts").alias("year")
    ).distinct()
    return best.join(years_with_bars, ["symbol", "year"])


def sweep_overfit_check(
    spark: SparkSession, data_dir: PathLike, *, blocks: int = 8
) -> DataFrame:
    """Test whether the best in-sample parameter set ranks in the top half out of sample.

    Months with exits are split into `blocks` consecutive blocks. The result has one row per train/test
    split that trains on half of them. The first aggregation reduces the data to one row per set and month.
    """
    if not 2 <= blocks <= 10:
        raise ValueError(
            f"blocks must lie from 2 to 10, as each is named by one digit, not {blocks}"
        )
    sweep = _Sweep(spark, data_dir)
    trades_by_month = sweep.priced_trades.groupBy(
        "set_id", utc_month("exit_date").alias("month")
    )
    block_pnl = (
        trades_by_month.agg(total_cents("pnl_dollars").alias("cents"))
        .withColumn("month_number", F.dense_rank().over(Window.orderBy("month")))
        .selectExpr(
            "set_id",
            f"{blocks} * (month_number - 1) DIV max(month_number) OVER () AS block",
            "cents",
        )
        .unionByName(
            sweep.for_each_set(spark.range(1).selectExpr("0L AS block", "0L AS cents"))
        )
    )
    splits_sql = ", ".join(
        f"'{''.join(map(str, split))}'"
        for split in combinations(range(blocks), blocks // 2)
    )
    scores = (
        block_pnl.selectExpr("*", f"explode(array({splits_sql})) AS train_blocks")
        .groupBy("train_blocks", "set_id")
        .agg(
            F.expr(
                "sum(if(contains(train_blocks, string(block)), cents, 0)) / 100 AS train_pnl"
            ),
            F.expr(
                "sum(if(contains(train_blocks, string(block)), 0, cents)) / 100 AS test_pnl"
            ),
        )
    )
    split_window = Window.partitionBy("train_blocks")
    return (
        scores.withColumn(
            "test_rank", F.rank().over(split_window.orderBy(F.desc("test_pnl")))
        )
        .withColumn(
            "train_rank",
            F.row_number().over(split_window.orderBy(F.desc("train_pnl"), "set_id")),
        )
        .filter("train_rank = 1")
        .selectExpr(
            *scores.columns,
            "test_rank",
            f"2 * test_rank > {sweep.sets.count()} AS overfit",
        )
    )


def threshold_surface(
    spark: SparkSession, data_dir: PathLike, *, rule: Rule = DEFAULT_RULE
) -> DataFrame:
    """Return the trade count and P&L per asset class for every threshold pair, in steps of 0.05.

    A broad plateau around the selected pair suggests a more robust choice than an isolated peak. Pairs
    without trades are zero-filled. Only the lookback window and position limit of `rule` are used.
    """
    return _build_scored_grid(spark, data_dir, rule).selectExpr(
        "asset_class", *_GRID_OUTPUT_COLUMNS
    )


def threshold_search(
    spark: SparkSession, data_dir: PathLike, *, rule: Rule = DEFAULT_RULE
) -> DataFrame:
    """Hill-climb from the rule's thresholds to a local P&L maximum per asset class, in steps of 0.05."""
    search_path = hill_climb(
        _build_scored_grid(spark, data_dir, rule), nearest_grid_point(rule)
    )
    return search_path.selectExpr(
        "asset_class", "step", *_GRID_OUTPUT_COLUMNS, "is_final"
    )


def _build_scored_grid(
    spark: SparkSession, data_dir: PathLike, rule: Rule
) -> DataFrame:
    bars = read_bars(spark, data_dir)
    instruments = read_instruments(spark, data_dir)
    asset_classes = with_instrument(
        bars.select("symbol").distinct(), instruments, "asset_class"
    ).select("asset_class")
    return densify_grid(
        compute_grid_scores(bars, instruments, rule), asset_classes.distinct()
    )
