"""Count 64-bit keys across a corpus and return to each block of texts the results for its own keys.

Shuffling one row per occurrence would cost many times the size of the text. Instead, a block sends each
distinct key once, in a single packed request to the partition that owns its key range (the `owner`). The
owner sums the counts and responds in request order, so responses need no keys. Even the hottest key
reaches its owner only once per block, and nothing is broadcast or dropped.

A large corpus has so many owners that a block would send only a key or two to each. Requests are then
routed to fewer, wider key ranges, where relays pre-aggregate many blocks and query the next hop as a block
would. This keeps requests efficiently batched at any scale without changing the results.

Every block belongs to one of two folds (the `half` column), and counts are tracked separately per fold.
"""

import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REQUEST_SCHEMA = "block long, half int, owner int, keys binary, counts binary"
_RESPONSE_SCHEMA = "block long, owner int, answer binary, census array<long>"

_KEYS_PER_OWNER = 1_500_000
_MAX_FANOUT = 8_192

# Maps the totals (indexed by fold, counter and key) and the requesting fold to the rows of that fold's response.
ResponseFn = Callable[[np.ndarray, int], np.ndarray]


class RoutingPlan(NamedTuple):
    """A route of `hops` stages, each of which splits a key range into `fanout` subranges."""

    fanout: int
    hops: int


def plan_routing(n_keys: int) -> RoutingPlan:
    """Return the plan with the fewest hops that bounds each owner's share of the `n_keys` keys sent."""
    n_owners = 1 + n_keys // _KEYS_PER_OWNER
    hops = max(1, math.ceil(math.log(n_owners, _MAX_FANOUT)))
    return RoutingPlan(math.ceil(n_owners ** (1 / hops)), hops)


def pack_ints(values: np.ndarray) -> bytes:
    """Compress non-negative integers. Bytes are first grouped into planes by significance, since most are zero."""
    width = max(1, (int(values.max(initial=0)).bit_length() + 7) // 8)
    planes = (
        np.ascontiguousarray(values, "<u8")
        .reshape(-1, 1)
        .view(np.uint8)[:, :width]
        .T.copy()
    )
    return zstandard.compress(bytes([width]) + planes.tobytes(), 1)


def unpack_ints(packed: bytes) -> np.ndarray:
    """Decode the output of `pack_ints` into a flat array."""
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8)
    planes = planes[1:].reshape(planes[0], -1)
    values = np.zeros((planes.shape[1], 8), np.uint8)
    values[:, : len(planes)] = planes.T
    return values.view("<u8").ravel()


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and the inverse indices that map each input key to them.

    A value sort is much faster than an argsort, so each key's low bits are replaced with its index.
    Hashes rarely collide on all remaining bits, so the fallback sort has almost no work to do.
    """
    index_mask = np.uint64((1 << len(keys).bit_length()) - 1)
    tagged_keys = keys & ~index_mask
    tagged_keys |= np.arange(len(keys), dtype=np.uint32)
    tagged_keys.sort()
    order = np.bitwise_and(tagged_keys, index_mask, out=tagged_keys).view(np.int64)
    sorted_keys = keys.take(order)
    if (sorted_keys[1:] < sorted_keys[:-1]).any():
        order = order.take(sorted_keys.argsort(kind="stable"))
        sorted_keys = keys.take(order)
    is_first = np.ones(len(keys), bool)
    inverse = np.empty(len(keys), np.int32)
    is_first[1:] = sorted_keys[1:] != sorted_keys[:-1]
    inverse[order] = np.cumsum(is_first, dtype=np.int32) - 1
    return sorted_keys.compress(is_first), inverse


def build_requests(
    block_id: int,
    fold: int,
    keys: np.ndarray,
    counters: Sequence[np.ndarray],
    n_owners: int,
) -> pa.RecordBatch:
    """Range-partition a block's sorted `keys`, with their counts from each counter, into one request per owner."""
    owners = ((keys >> 32) * n_owners >> 32).astype(np.int32)
    starts = np.flatnonzero(np.diff(owners, prepend=-1))
    deltas = np.diff(keys, prepend=keys[:1])
    deltas[starts] = keys[starts]
    payloads = np.split(np.array([deltas, *counters], np.uint64), starts, axis=1)[1:]
    return pa.record_batch(
        {
            "block": np.full(len(starts), block_id),
            "half": np.full(len(starts), fold, np.int32),
            "owner": owners[starts],
            "keys": pa.array(
                [pack_ints(payload[0]) for payload in payloads], pa.binary()
            ),
            "counts": pa.array(
                [pack_ints(payload[1:]) for payload in payloads], pa.binary()
            ),
        }
    )


def answer(
    requests: DataFrame, response_fn: ResponseFn, plan: RoutingPlan, hop: int = 1
) -> DataFrame:
    """Aggregate requests and return each `owner`'s packed `answer` to each requesting `block`.

    The requests must come from `build_requests` with `plan.fanout` owners.

    Some rows also carry partial sums in `census`. Added together, these give for each fold the sum of
    the first row of its response over all keys in the corpus.
    """

    def serve_requests(messages: pa.Table) -> pa.Table:
        key_counts = _KeyCounts(messages)
        fold_responses = [response_fn(key_counts.totals, fold) for fold in range(2)]
        return key_counts.answers(
            fold_responses, [int(response[0].sum()) for response in fold_responses]
        )

    def forward_requests(group_key: tuple[pa.Scalar], messages: pa.Table) -> pa.Table:
        key_counts = _KeyCounts(messages)
        relay_id = group_key[0].as_py()
        return pa.table(
            build_requests(
                relay_id,
                relay_id % 2,
                key_counts.keys,
                key_counts.totals[relay_id % 2],
                plan.fanout ** (hop + 1),
            )
        )

    def relay_responses(messages: pa.Table, next_hop_responses: pa.Table) -> pa.Table:
        key_counts = _KeyCounts(messages)
        response = opened(
            next_hop_responses.sort_by("owner")["answer"].to_pylist(),
            len(response_fn(key_counts.totals[..., :0], 0)),
        )
        return key_counts.answers(
            [response, response],
            np.sum(
                [[0, 0], *next_hop_responses["census"].drop_null().to_pylist()], 0
            ).tolist(),
        )

    if hop == plan.hops:
        return requests.groupBy("owner").applyInArrow(serve_requests, _RESPONSE_SCHEMA)
    n_relays = plan.fanout ** (plan.hops - hop)
    relay_id = F.expr(
        f"(owner * {n_relays}L + pmod(xxhash64(block), {n_relays})) * 2 + half"
    )
    requests_by_relay = requests.withColumn("relay", relay_id).groupBy("relay")
    next_hop_responses = answer(
        requests_by_relay.applyInArrow(forward_requests, REQUEST_SCHEMA),
        response_fn,
        plan,
        hop + 1,
    )
    return requests_by_relay.cogroup(next_hop_responses.groupBy("block")).applyInArrow(
        relay_responses, _RESPONSE_SCHEMA
    )


class _KeyCounts:
    """Aggregated counts for a group of requests: the distinct `keys` and their `totals` by fold and counter."""

    def __init__(self, requests: pa.Table) -> None:
        self._senders = requests.select(["block", "owner"])
        self._halves = requests["half"].to_pylist()
        keys = [
            np.cumsum(unpack_ints(packed)) for packed in requests["keys"].to_pylist()
        ]
        self.keys, inverse = distinct(np.concatenate(keys))
        self._places = np.split(
            inverse,
            np.cumsum([len(request_keys) for request_keys in keys[:-1]], dtype=int),
        )
        counts = [
            unpack_ints(packed).reshape(-1, len(request_keys))
            for packed, request_keys in zip(requests["counts"].to_pylist(), keys)
        ]
        self.totals = np.zeros((2, len(counts[0]), len(self.keys)), np.uint64)
        for fold, key_indices, request_counts in zip(
            self._halves, self._places, counts, strict=True
        ):
            for total, count in zip(self.totals[fold], request_counts, strict=True):
                total[key_indices] += count

    def answers(
        self, fold_responses: Sequence[np.ndarray], fold_sums: list[int]
    ) -> pa.Table:
        """Build each request's response from its fold's response matrix, which has one column per key."""
        packed = [
            pack_ints(fold_responses[fold].take(key_indices, axis=1))
            for fold, key_indices in zip(self._halves, self._places, strict=True)
        ]
        sums_column = pa.array([fold_sums, *[None] * (len(packed) - 1)])
        return self._senders.append_column("answer", pa.array(packed)).append_column(
            "census", sums_column
        )


def attach_responses(
    blocks: DataFrame, responses: DataFrame, output_col: str
) -> DataFrame:
    """Left-join each block's responses, in key order, as an array column that `opened` can decode."""
    sorted_responses = F.sort_array(F.collect_list(F.struct("owner", "answer")))[
        "answer"
    ].alias(output_col)
    return blocks.join(
        responses.groupBy("block").agg(sorted_responses).hint("merge"), "block", "left"
    )


def opened(responses: Sequence[bytes] | None, n_rows: int) -> np.ndarray:
    """Unpack a block's responses into a matrix with one column per key."""
    return np.hstack(
        [
            np.zeros((n_rows, 0), np.uint64),
            *(unpack_ints(packed).reshape(n_rows, -1) for packed in responses or []),
        ]
    )
