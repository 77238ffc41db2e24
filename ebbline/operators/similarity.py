"""Approximate nearest neighbour search over earlier shapes in the unit cube, using an inverted index of grid cells.

Every shape is indexed by its cell. The grid gets finer as the data grows, so a cell holds about a
dozen shapes. A query looks for matches within a radius, but scans only the cells that extend well
inside that ball: in high dimensions most cells barely intersect it, and those rarely contain a match.
This pruning makes the search approximate. A query with too few matches increases its radius until it
has enough or has scanned every cell.

An early query has few candidates and would need a large radius, so the oldest quarter, sixteenth, ...
of the shapes are each indexed again on their own coarser grid. A query searches the smallest
such history prefix (the `era` column) that contains all earlier shapes.
"""

import math
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ebbline.functions.utc import utc_date
from ebbline.operators.joins import look_up
from ebbline.sources.folders import checkpoint

SHAPES_PER_CELL = 8
# Cells within this fraction of the radius are scanned. At 1 the search is exact.
DEFAULT_RADIUS_FACTOR = 0.7

_ERA_GROWTH = 4
_RADIUS_GROWTH = 1.3
# Much of a search ball near the boundary lies outside the cube, so the initial radius is oversized.
_EXTRA_MATCHES = 10
# Prevents rounding error from excluding a shape on the boundary of the search ball.
_BOUNDARY_TOLERANCE = 1e-9


class _HistoryPrefix(NamedTuple):
    last_day: int
    shapes: int


def find_nearest_earlier_shapes(
    queries: DataFrame,
    shapes: DataFrame,
    axes: Sequence[str],
    k: int,
    radius_factor: float = DEFAULT_RADIUS_FACTOR,
) -> DataFrame:
    """Find each query's approximate `k` nearest shapes from other symbols with an earlier `ts`, or all if fewer exist.

    Args:
        queries: At most one row of `shapes` per symbol.
        shapes: `symbol`, `ts` and one column in [0, 1] per axis. The last axis is not part of the grid.
    """
    day = F.unix_date(utc_date("ts"))
    shapes = checkpoint(_limit_duplicate_shapes(shapes, axes, k).withColumn("day", day))
    prefixes = _build_history_prefixes(shapes)
    grid_axes = axes[:-1]
    prefix_id_sql = " + ".join(
        ["0", *(f"int(day <= {prefix.last_day})" for prefix in prefixes[1:])]
    )
    bits = F.lit(
        [(prefix.shapes // SHAPES_PER_CELL // 2).bit_length() for prefix in prefixes]
    )[F.col("era")]
    radius = F.lit(
        [
            _estimate_initial_radius(prefix.shapes, len(grid_axes), k)
            for prefix in prefixes
        ]
    )[F.col("era")]

    grid_index = shapes.selectExpr(
        "*", f"explode(sequence(0, {prefix_id_sql})) AS era"
    ).withColumn("bits", bits)
    match_columns = (f"{name} AS match_{name}" for name in ("symbol", "ts", *axes))
    grid_index = grid_index.selectExpr("era", _cell_id_sql(grid_axes), *match_columns)
    pending = queries.withColumn("day", day).withColumn("era", F.expr(prefix_id_sql))
    pending = pending.withColumns(
        {"bits": bits, "radius": radius, "reach": F.lit(radius_factor)}
    )
    full_scan_radius = math.sqrt(len(axes)) / radius_factor
    results = []
    while not results or not pending.isEmpty():
        matches = checkpoint(_find_nearest_within_radius(pending, grid_index, axes, k))
        resolved = matches.filter(f"found = {k} OR radius > {full_scan_radius}")
        results.append(
            resolved.select(
                "symbol", "place", "ts", "match_symbol", "match_ts", "distance"
            )
        )
        unresolved = pending.filter(f"radius <= {full_scan_radius}").join(
            resolved, "symbol", "left_anti"
        )
        pending = checkpoint(
            unresolved.withColumn(
                "radius", F.col("radius") * _RADIUS_GROWTH ** len(results)
            )
        )
    return reduce(DataFrame.union, results)


def _limit_duplicate_shapes(
    shapes: DataFrame, axes: Sequence[str], k: int
) -> DataFrame:
    """Keep only as many duplicates of a shape as any query can use.

    An earlier duplicate has the same distance as a later one and is a candidate whenever the later one is.
    With at most `k` duplicates per symbol, the earliest `2 * k` include enough from other symbols.
    """
    for partition_keys, limit in (([*axes, "symbol"], k), (axes, 2 * k)):
        duplicate_rank = F.row_number().over(
            Window.partitionBy(*partition_keys).orderBy("ts", "symbol")
        )
        shapes = (
            shapes.withColumn("copy", duplicate_rank)
            .filter(f"copy <= {limit}")
            .drop("copy")
        )
    return shapes


def _build_history_prefixes(shapes: DataFrame) -> list[_HistoryPrefix]:
    """Build successively shorter history prefixes from daily shape counts, starting with the full history."""
    daily_counts = sorted(shapes.groupBy("day").count().collect(), reverse=True)
    remaining = sum(count for _, count in daily_counts)
    prefixes = [_HistoryPrefix(daily_counts[0][0] if daily_counts else 0, remaining)]
    for day, count in daily_counts:
        if (
            prefixes[-1].shapes > SHAPES_PER_CELL
            and remaining * _ERA_GROWTH <= prefixes[-1].shapes
        ):
            prefixes.append(_HistoryPrefix(day, remaining))
        remaining -= count
    return prefixes


def _estimate_initial_radius(n_shapes: int, n_dims: int, k: int) -> float:
    """Estimate the radius that contains `_EXTRA_MATCHES * k` shapes, assuming a uniform distribution."""
    unit_ball_volume = math.pi ** (n_dims / 2) / math.gamma(n_dims / 2 + 1)
    return (_EXTRA_MATCHES * k / max(n_shapes, 1) / unit_ball_volume) ** (1 / n_dims)


def _bin_count_sql(axis_index: int, grid_axes: Sequence[str]) -> str:
    """Return SQL for an axis's bin count, with the `bits` of the cell ID assigned to the axes round-robin."""
    return f"shiftleft(1L, int((bits + {len(grid_axes) - 1 - axis_index}) DIV {len(grid_axes)}))"


def _bin_index_sql(value: str, n_bins: str) -> str:
    return f"greatest(0, least({n_bins} - 1, floor(({value}) * {n_bins})))"


def _cell_id_sql(grid_axes: Sequence[str]) -> str:
    cell_id = "0"
    for i, axis in enumerate(grid_axes):
        cell_id = f"({cell_id}) * {_bin_count_sql(i, grid_axes)} + {_bin_index_sql(axis, _bin_count_sql(i, grid_axes))}"
    return f"{cell_id} AS cell"


def _explode_cells_within_radius(
    queries: DataFrame, grid_axes: Sequence[str]
) -> DataFrame:
    """Return one row per query and cell to scan. Each axis subtracts its squared distance from the squared scan radius."""
    cells = queries.selectExpr(
        "*", "0L AS cell", f"pow(radius * reach, 2) + {_BOUNDARY_TOLERANCE} AS budget"
    )
    for i, axis in enumerate(grid_axes):
        n_bins = _bin_count_sql(i, grid_axes)
        min_bin, max_bin = (
            _bin_index_sql(f"{axis} {sign} sqrt(budget)", n_bins) for sign in "-+"
        )
        bin_distance = (
            f"greatest(0, bin / {n_bins} - {axis}, {axis} - (bin + 1) / {n_bins})"
        )
        cells = cells.selectExpr(
            "*", f"explode(sequence({min_bin}, {max_bin})) AS bin"
        ).selectExpr(
            *queries.columns,
            f"cell * {n_bins} + bin AS cell",
            f"greatest(0, budget - pow({bin_distance}, 2)) AS budget",
        )
    return cells


def _find_nearest_within_radius(
    queries: DataFrame, grid_index: DataFrame, axes: Sequence[str], k: int
) -> DataFrame:
    squared_distance = " + ".join(
        f"({axis} - match_{axis}) * ({axis} - match_{axis})" for axis in axes
    )
    query_window = Window.partitionBy("symbol")
    return (
        look_up(
            grid_index,
            checkpoint(_explode_cells_within_radius(queries, axes[:-1])),
            ["era", "cell"],
            "inner",
        )
        .selectExpr(
            "symbol",
            "ts",
            "radius",
            "match_symbol",
            "match_ts",
            f"sqrt({squared_distance}) AS distance",
        )
        .filter("match_ts < ts AND distance <= radius AND match_symbol != symbol")
        .withColumn(
            "place",
            F.row_number().over(
                query_window.orderBy("distance", "match_symbol", "match_ts")
            ),
        )
        .filter(f"place <= {k}")
        .withColumn("found", F.count("*").over(query_window))
    )
