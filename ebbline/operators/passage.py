"""First-passage search: find where a series first falls to a barrier, for many start positions and barriers.

Joining each probe to every row in its range would cost O(probes * rows). Instead, the series is
grouped into blocks and each probe scans its starting block. If there is no hit, the search recurses
on the block minima to find the one other block to scan. A probe therefore reads at most two blocks
per level regardless of its range, and each level is a small fraction of the size of the one below.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbline.operators.joins import attach
from ebbline.sources.folders import checkpoint

_BLOCK_ROWS = 128


def find_first_passage(
    probes: DataFrame, series: DataFrame, block_rows: int = _BLOCK_ROWS
) -> DataFrame:
    """Add `hit` to each probe: its symbol's first row at or below the barrier, or null if there is none.

    Args:
        probes: `symbol`, `barrier`, and the position range [`start`, `end`) to search.
        series: `symbol`, a unique zero-based `position` that may have gaps, `value`, and any other columns
            to include in `hit`. A null value or barrier never matches.
    """
    row_struct = F.struct(
        "position",
        *(name for name in series.columns if name not in ("symbol", "position")),
    )
    by_block = series.groupBy("symbol", F.expr(f"position DIV {block_rows} AS block"))
    blocks = checkpoint(
        by_block.agg(
            F.sort_array(F.collect_list(row_struct)).alias("cells"),
            F.min("value").alias("value"),
        )
    )

    def scan_block(block_probes: DataFrame) -> DataFrame:
        is_hit = (
            "cell.position >= start AND cell.position < end AND cell.value <= barrier"
        )
        joined = attach(block_probes, blocks.drop("value"), ["symbol", "block"])
        return joined.selectExpr(
            *probes.columns, f"get(filter(cells, cell -> {is_hit}), 0) AS hit"
        )

    first_block = f"start DIV {block_rows}"
    last_block = f"(end - 1) DIV {block_rows}"
    first_scan = checkpoint(scan_block(probes.withColumn("block", F.expr(first_block))))
    is_unresolved = F.expr(
        f"hit IS NULL AND barrier IS NOT NULL AND {first_block} < {last_block}"
    )
    unresolved = first_scan.filter(is_unresolved).withColumn(
        "probe", F.struct(*probes.columns)
    )
    if unresolved.isEmpty():
        return first_scan
    coarse_probes = unresolved.selectExpr(
        "symbol",
        "barrier",
        f"{first_block} + 1 AS start",
        f"{last_block} + 1 AS end",
        "probe",
    )
    block_hits = find_first_passage(
        coarse_probes,
        blocks.selectExpr("symbol", "block AS position", "value"),
        block_rows,
    )
    return first_scan.filter(~is_unresolved).union(
        scan_block(block_hits.selectExpr("probe.*", "hit.position AS block"))
    )
