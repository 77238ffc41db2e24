"""Score every circular shift of a weight series against a return series using FFT cross-correlation.

A series that fits into one block is transformed whole. A longer one is transformed in two dimensions,
so that no task holds more than a few blocks of data: first an FFT within each block, then a correlation across
blocks for each frequency band, and finally an inverse FFT for each block of shifts. The cost is O(m log m) for m shifts.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbline.sources.folders import checkpoint

_BLOCK_ROWS = 1 << 15
# Scores within this fraction of the summed absolute returns count as equal. Rounding error stays far below it.
_SCORE_TOLERANCE = 1e-9


def run_shift_test(returns: DataFrame, block_rows: int = _BLOCK_ROWS) -> DataFrame:
    """Count how many of each symbol's `shifts` score at least as high as the unshifted weights (`as_good`).

    `returns` is the output of `compute_bar_returns`. Symbols that never have a weight are excluded.
    A score is the dot product of the returns and the shifted weights.
    """
    sorted_bars = F.sort_array(
        F.collect_list(F.struct("position", "market_return", "weight"))
    )
    sum_terms = {
        "shifts": "1L",
        "rule_score": "market_return * weight",
        "all_returns": "market_return",
        "all_moves": "abs(market_return)",
        "all_weights": "weight",
    }
    by_block = returns.groupBy("symbol", F.expr(f"position DIV {block_rows} AS block"))
    subtotals = (F.expr(f"sum({term}) AS {name}") for name, term in sum_terms.items())
    blocks = checkpoint(
        by_block.agg(
            sorted_bars.market_return.alias("returns"),
            sorted_bars.weight.alias("weights"),
            *subtotals,
        )
    )
    symbol_totals = blocks.groupBy("symbol").agg(
        *(F.sum(name).alias(name) for name in sum_terms)
    )
    symbol_totals = checkpoint(symbol_totals.filter("all_weights > 0"))
    blocks = blocks.drop(*sum_terms).join(
        symbol_totals.select("symbol", "shifts").hint("merge"), "symbol"
    )

    fits_one_block = F.col("shifts") <= block_rows
    scores = _score_full_series(blocks.filter(fits_one_block)).union(
        _score_in_blocks(blocks.filter(~fits_one_block), block_rows)
    )
    meets_rule_score = (
        f"score >= rule_score - {_SCORE_TOLERANCE} * greatest(all_moves, 1)"
    )
    return (
        scores.join(symbol_totals.hint("merge"), "symbol")
        .groupBy(
            "symbol",
            "shifts",
            "rule_score",
            F.expr("all_returns * all_weights / shifts AS mean_score"),
        )
        .agg(
            F.expr(f"sum(size(filter(scores, score -> {meets_rule_score}))) AS as_good")
        )
        .withColumn("p_value", F.expr("as_good / shifts"))
    )


def _score_full_series(series: DataFrame) -> DataFrame:
    def correlate(returns: pa.Array, weights: pa.Array) -> pa.Array:
        pairs = (
            (r.values.to_numpy(), w.values.to_numpy())
            for r, w in zip(returns, weights, strict=True)
        )
        scores = [
            np.fft.irfft(np.fft.rfft(r).conj() * np.fft.rfft(w), len(r))
            for r, w in pairs
        ]
        return pa.array(scores, pa.list_(pa.float64()))

    return series.select(
        "symbol",
        F.arrow_udf(correlate, "array<double>")("returns", "weights").alias("scores"),
    )


def _score_in_blocks(blocks: DataFrame, block_rows: int) -> DataFrame:
    """Score multi-block series. Shift block k correlates return block i with weight blocks i + k and i + k + 1."""

    def get_group_metadata(group: pa.Table) -> tuple[int, int, int]:
        n_shifts = group["shifts"][0].as_py()
        return group["to"][0].as_py(), n_shifts, -(-n_shifts // block_rows)

    def pack_spectra(group: pa.Table, spectra: list[np.ndarray]) -> pa.Table:
        metadata = (
            group.select(["symbol", "shifts", "to"])
            .rename_columns({"to": "sender"})
            .take([0] * len(spectra))
        )
        payloads = pa.array([spectrum.tobytes() for spectrum in spectra])
        return metadata.append_column(
            "to", pa.array(range(len(spectra)))
        ).append_column("spectrum", payloads)

    def unpack_spectra(group: pa.Table) -> np.ndarray:
        return np.frombuffer(
            b"".join(group.sort_by("sender")["spectrum"].to_pylist()), complex
        )

    def compute_block_fft(group: pa.Table) -> pa.Table:
        block, _, n_blocks = get_group_metadata(group)
        buffer = np.zeros((2, 4 * block_rows))
        for offset, *columns in zip(
            group["offset"].to_pylist(), group["returns"], group["weights"], strict=True
        ):
            for row, column in zip(buffer, columns, strict=True):
                row[offset - (block - 1) * block_rows :][
                    : len(column)
                ] = column.values.to_numpy()
        return pack_spectra(
            group,
            np.array_split(
                np.fft.rfft(buffer[:, block_rows : 3 * block_rows]),
                min(n_blocks, block_rows),
                axis=1,
            ),
        )

    def correlate_across_blocks(group: pa.Table) -> pa.Table:
        *_, n_blocks = get_group_metadata(group)
        returns, weights = np.fft.fft(
            unpack_spectra(group).reshape(len(group), 2, -1), 2 * n_blocks, axis=0
        ).swapaxes(0, 1)
        return pack_spectra(
            group, list(np.fft.ifft(returns.conj() * weights, axis=0)[:n_blocks])
        )

    def invert_block_fft(group: pa.Table) -> pa.Table:
        block, n_shifts, _ = get_group_metadata(group)
        scores = np.fft.irfft(unpack_spectra(group))[
            : min(block_rows, n_shifts - block * block_rows)
        ]
        return pa.table({"symbol": group["symbol"][:1], "scores": [scores]})

    # Concatenate two copies of the weights so that a shift never has to wrap around.
    target_blocks_sql = f"sequence(greatest(offset DIV {block_rows} - 1, 0), (offset + size(weights) - 1) DIV {block_rows})"
    spectrum_schema = (
        "symbol string, shifts long, sender long, to long, spectrum binary"
    )
    return (
        blocks.withColumn(
            "offset",
            F.expr(
                f"explode(array(block * {block_rows}, block * {block_rows} + shifts))"
            ),
        )
        .withColumn("to", F.expr(f"explode({target_blocks_sql})"))
        .withColumn(
            "returns", F.expr("if(to = block AND offset < shifts, returns, array())")
        )
        .groupBy("symbol", "to")
        .applyInArrow(compute_block_fft, spectrum_schema)
        .groupBy("symbol", "to")
        .applyInArrow(correlate_across_blocks, spectrum_schema)
        .groupBy("symbol", "to")
        .applyInArrow(invert_block_fft, "symbol string, scores array<double>")
    )
