"""Distributed logistic regression on hashed binary features, using FTRL-Proximal (McMahan et al., KDD 2013).

All shards share one set of accumulators. In each epoch, every shard makes one pass of online updates
from that state, and Spark merges the resulting deltas by feature range.

A feature's z accumulator has two components. The component within the L1 threshold (clipped z) has not
affected the weight yet. It is summed across shards, as are the squared gradients, so a feature that is rare
in every shard can still get a nonzero weight. The component beyond the threshold determines the weight.
Summing it would correct the same error once per shard and diverge, so the weight deltas are averaged instead,
weighted by each shard's squared gradients. The L1 threshold is then applied to the merged z.

Deltas are exchanged as fixed-point integers, so the model does not depend on summation order.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from ebbline.llm.exchange import pack_ints, unpack_ints
from ebbline.llm.pieces import broadcast_with_worker_cache

Example = tuple[np.ndarray, float]

EXAMPLE_BATCH_SCHEMA = (
    "shard long, labels array<double>, lengths array<long>, steps binary"
)

_FEATURES_PER_RANGE = 1 << 18
# Fixed-point scale factors for clipped z, the sum of squared gradients and the weight.
_FIXED_POINT_SCALES = np.array([[64], [64], [1 << 16]])
# `pull` is the paper's z and `root` is sqrt(n). They are interleaved because memory access dominates the cost.
_ACCUMULATOR_DTYPE = np.dtype([("pull", np.float32), ("root", np.float32)])
_RANGE_SCHEMA = "range long, columns array<binary>"


@dataclass(frozen=True)
class FtrlConfig:
    """Training configuration for FTRL-Proximal.

    Attributes:
        alpha, beta: The per-coordinate learning rate is `alpha / (beta + sqrt(sum of squared gradients))`.
        shard_bytes: Approximate bytes of labelled text per training task. All labelled texts are used.
    """

    alpha: float = 2.0
    beta: float = 1.0
    l1: float = 8.0
    l2: float = 0.01
    epochs: int = 6
    shard_bytes: int = 24 << 20

    def stiffness(self, sqrt_n: np.ndarray) -> np.ndarray:
        """Return the denominator of the weight formula: the inverse learning rate plus the L2 penalty."""
        return (self.beta + sqrt_n) / self.alpha + self.l2

    def weights(self, z: np.ndarray, sqrt_n: np.ndarray) -> np.ndarray:
        """Compute weights from the accumulators. A weight is exactly zero while `abs(z) <= l1`."""
        return (z.clip(-self.l1, self.l1) - z) / self.stiffness(sqrt_n)


def sigmoid(margin: np.ndarray) -> np.ndarray:
    """Convert a margin (logit) to a probability."""
    return 0.5 + 0.5 * np.tanh(margin / 2)


def apply_ftrl_updates(
    examples: Iterable[Example], accumulators: np.ndarray, config: FtrlConfig
) -> None:
    """Update the accumulators in place for each (distinct features, label) example, in order."""
    for features, label in examples:
        active = accumulators.take(features)
        z = active["pull"].copy()
        sqrt_n = active["root"].copy()
        weights = config.weights(z, sqrt_n)
        gradient = sigmoid(weights.sum()) - label
        active["root"] = new_sqrt_n = np.sqrt(sqrt_n * sqrt_n + gradient * gradient)
        active["pull"] = z + gradient - (new_sqrt_n - sqrt_n) / config.alpha * weights
        accumulators.put(features, active)


def pack_examples(
    shard: int, features: list[np.ndarray], labels: list[float]
) -> pa.RecordBatch:
    """Delta-encode consecutive examples into one `EXAMPLE_BATCH_SCHEMA` row. Each example's features must be sorted."""
    packed_deltas = pack_ints(
        np.concatenate([np.diff(indices, prepend=0) for indices in features])
    )
    return pa.record_batch(
        {
            "shard": [shard],
            "labels": [labels],
            "lengths": [[*map(len, features)]],
            "steps": [packed_deltas],
        }
    )


def fit_shards(
    shards_df: DataFrame, n_features: int, config: FtrlConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Train on `EXAMPLE_BATCH_SCHEMA` rows, stored in order as one small file per shard that a single task streams.

    Returns the sorted indices of the features with nonzero weights, and those weights.
    The packed accumulators are collected and broadcast once per epoch. `n_features` bounds their size.
    """
    shape = (-(-n_features // _FEATURES_PER_RANGE), _FEATURES_PER_RANGE)
    get_buffer = broadcast_with_worker_cache(
        shards_df.sparkSession, shape, lambda shape: np.empty(shape, _ACCUMULATOR_DTYPE)
    )
    state: dict[int, list[bytes]] = {}
    for _ in range(config.epochs):
        broadcast_state = shards_df.sparkSession.sparkContext.broadcast(state)
        deltas_df = shards_df.mapInArrow(
            _make_train_fn(broadcast_state, get_buffer, config), _RANGE_SCHEMA
        )
        state = dict(
            deltas_df.groupBy("range")
            .applyInArrow(_make_merge_fn(broadcast_state, config), _RANGE_SCHEMA)
            .collect()
        )
        broadcast_state.unpersist()
    ranges = (
        _unpack_range(state[range_id])
        + [[range_id * _FEATURES_PER_RANGE], [0], [0], [0]]
        for range_id in sorted(state)
    )
    features, *_, weights = np.hstack(
        [np.zeros((4, 0), np.int64), *(table[:, table[3] != 0] for table in ranges)]
    )
    return features, (weights / _FIXED_POINT_SCALES[2]).astype(np.float32)


def _make_train_fn(
    state: Broadcast, get_buffer: Callable[[], np.ndarray], config: FtrlConfig
) -> Callable:
    """Build a `mapInArrow` function that trains each shard for one epoch.

    For each shard and feature range, it emits the deltas of clipped z, the squared gradients and the
    weights. Weight deltas are multiplied by the squared-gradient deltas for weighted averaging.
    """

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, shard_rows in groupby(
            (row for batch in batches for row in batch.to_pylist()), itemgetter("shard")
        ):
            accumulators = get_buffer()
            accumulators.view(np.uint8).fill(0)
            for range_id, columns in state.value.items():
                previous = _unpack_range(columns)
                range_acc = accumulators[range_id]
                range_acc["pull"][previous[0]], range_acc["root"][previous[0]] = (
                    _dequantize_state(previous[1:], config)
                )
            apply_ftrl_updates(_unpack_examples(shard_rows), accumulators, config)
            for range_id, range_acc in enumerate(accumulators):
                previous = _unpack_range(state.value.get(range_id))
                # Most features are new and have changed by less than half a fixed-point unit, so skip them.
                keep_mask = (
                    np.maximum(abs(range_acc["pull"]), range_acc["root"] ** 2)
                    * _FIXED_POINT_SCALES[0, 0].item()
                    >= 0.5
                )
                keep_mask[previous[0]] = True
                indices = np.flatnonzero(keep_mask)
                deltas = _quantize_state(
                    range_acc["pull"][indices],
                    range_acc["root"][indices].astype(np.float64),
                    config,
                )
                deltas[:, indices.searchsorted(previous[0])] -= previous[1:]
                delta_z, delta_n, delta_w = np.rint(deltas).astype(np.int64)
                yield _pack_range(
                    range_id,
                    np.array(
                        [indices, delta_z, delta_n.clip(0), delta_w * delta_n.clip(0)]
                    ),
                )

    return train_partition


def _make_merge_fn(state: Broadcast, config: FtrlConfig) -> Callable:
    def merge_deltas(
        key: tuple[pa.Scalar], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        range_id = key[0].as_py()
        base_state, delta_sums = np.zeros((2, 3, _FEATURES_PER_RANGE), np.int64)
        previous = _unpack_range(state.value.get(range_id))
        base_state[:, previous[0]] = previous[1:]
        for deltas in (
            _unpack_range(columns)
            for batch in batches
            for columns in batch["columns"].to_pylist()
        ):
            delta_sums[:, deltas[0]] += deltas[1:]
        indices = np.flatnonzero(base_state.any(axis=0) | delta_sums.any(axis=0))
        base_state = base_state[:, indices]
        delta_sums = delta_sums[:, indices]
        merged = base_state + [
            delta_sums[0],
            delta_sums[1],
            delta_sums[2] / delta_sums[1].clip(1),
        ]
        new_state = np.rint(
            _quantize_state(*_dequantize_state(merged, config), config)
        ).astype(np.int64)
        yield _pack_range(range_id, np.array([indices, *new_state]))

    return merge_deltas


def _quantize_state(
    z: np.ndarray, sqrt_n: np.ndarray, config: FtrlConfig
) -> np.ndarray:
    """Return clipped z, the sum of squared gradients and the weight, scaled by `_FIXED_POINT_SCALES`."""
    return _FIXED_POINT_SCALES * [
        z.clip(-config.l1, config.l1),
        sqrt_n * sqrt_n,
        config.weights(z, sqrt_n),
    ]


def _dequantize_state(
    quantized: np.ndarray, config: FtrlConfig
) -> tuple[np.ndarray, np.ndarray]:
    clipped_z, squared_gradients, weights = quantized / _FIXED_POINT_SCALES
    sqrt_n = np.sqrt(squared_gradients)
    return (
        clipped_z.clip(-config.l1, config.l1) - weights * config.stiffness(sqrt_n),
        sqrt_n,
    )


def _unpack_examples(rows: Iterable[dict]) -> Iterator[Example]:
    for row in rows:
        index_deltas = np.split(
            unpack_ints(row["steps"]).view(np.int64), np.cumsum(row["lengths"])[:-1]
        )
        yield from zip(map(np.cumsum, index_deltas), row["labels"], strict=True)


def _pack_range(range_id: int, table: np.ndarray) -> pa.RecordBatch:
    """Pack sorted feature offsets, with three signed values each, into one `_RANGE_SCHEMA` row.

    Features whose values are all zero are dropped. Offsets are delta-encoded, then everything is zigzag-encoded.
    """
    table = table.compress(table[1:].any(axis=0), axis=1)
    table[0] = np.diff(table[0], prepend=0)
    return pa.record_batch(
        {
            "range": [range_id],
            "columns": [[pack_ints(row << 1 ^ row >> 63) for row in table]],
        }
    )


def _unpack_range(columns: list[bytes] | None) -> np.ndarray:
    table = np.array(
        [unpack_ints(column) for column in columns] if columns else [[]] * 4, np.int64
    )
    table = table >> 1 ^ -(table & 1)
    table[0] = np.cumsum(table[0])
    return table
