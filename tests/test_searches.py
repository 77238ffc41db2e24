"""Test similarity and correlation searches against brute-force pairwise comparison."""

from collections import defaultdict
from random import Random

import numpy as np
import pandas as pd
import pytest

from ebbline.operators.components import connected_components
from tests.compare import query_expected_rows, collect_values


def _extract_price_patterns(tables):
    ibs_history, patterns = defaultdict(list), {}
    for row in sorted(
        query_expected_rows(tables, "signal_flags"), key=lambda row: row["ts"]
    ):
        ibs_history[row["symbol"]].append(min(max(row["ibs"], 0), 1))
        if row["signal_entry"]:
            patterns[row["symbol"], row["ts"]] = np.array(
                ibs_history[row["symbol"]][-10:]
            )
    return patterns


def _groups(edges):
    groups = []
    for edge in map(frozenset, edges):
        groups = [group for group in groups if not group & edge] + [
            edge.union(*(g for g in groups if g & edge))
        ]
    return set(groups)


def test_connected_components_on_chain_star_and_random_edges(spark):
    rng = Random(8)
    edges = [(n, n + 1) for n in range(300)] + [(1000, 1001 + n) for n in range(200)]
    edges += [tuple(rng.sample(range(2000, 2200), 2)) for _ in range(80)]
    members = defaultdict(set)
    for node, component in collect_values(
        connected_components(spark.createDataFrame(edges, "a long, b long")), "*"
    ):
        members[component].add(node)
    assert set(map(frozenset, members.values())) == _groups(edges)


def _generate_synthetic_returns():
    """Generate return series with varying start dates, lengths and gaps.

    Includes clusters correlated near the threshold, duplicate series, constant series and shared jumps.
    """
    rng = np.random.default_rng(3)
    factors = rng.normal(0, 0.01, (12, 400))
    returns = pd.DataFrame(
        {f"S{n}": factors[n % 12] + rng.normal(0, 0.0036, 400) for n in range(72)}
    )
    for symbol in returns:
        start = rng.integers(0, 300)
        is_listed = (returns.index >= start) & (
            returns.index < start + rng.integers(50, 300)
        )
        returns[symbol] = returns[symbol].where(is_listed & (rng.random(400) > 0.05))
    jump = np.where(returns.index == 200, 0.7, 0)
    return returns.assign(
        **{f"copy{n}": factors[0][::-1] for n in range(20)},
        **{f"still{n}": np.where(returns.index < 399, 0.1, n) for n in range(2)},
        **{f"split{n}": rng.normal(0, 0.005, 400) + jump for n in range(2)},
        constant=np.where(returns.index < 390, 0.1, np.nan),
        spiked=factors[1][::-1] + np.roll(jump, 50),
        missed_the_spike=np.where(returns.index == 250, np.nan, factors[1][::-1]),
    )
