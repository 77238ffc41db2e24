"""Corpus sharding that minimises the largest shard while keeping identical texts together.

Identical texts form one atomic group. Groups are laid out contiguously in digest order, which also
pseudo-randomises the corpus order. A greedy pass that fills shards in sequence checks whether a
capacity is feasible, and a binary search finds the minimum feasible capacity.

Spark computes the group sizes and their running total. Filling a shard then takes a single lookup of
the group at a byte offset, so the search only reads groups near candidate shard boundaries.
"""

from bisect import bisect_left
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbline.llm.frames import stored, with_exclusive_running_sum
from ebbline.llm.pieces import as_numpy, null_to_empty
from ebbline.sources.folders import PathLike

# Per-document overhead, added to the size of its text.
RECORD_OVERHEAD_BYTES = 8

# Offsets are looked up in pages, each of which holds at most `_PAGE_BYTES / RECORD_OVERHEAD_BYTES + 1` groups.
_PAGE_BYTES = 1 << 19
_PAGES_PER_READ = 64
_MAX_CACHED_GROUPS = 4_000_000


@dataclass(frozen=True)
class ShardPlan:
    """The shard boundaries of a corpus. Create one with `plan_shards`.

    Attributes:
        sizes: Size in bytes of each non-empty shard.
        first_digests: SHA-256 digest of the first text in each non-empty shard.
    """

    sizes: list[int]
    first_digests: list[bytes]
    _measured: DataFrame

    def assignments(self) -> DataFrame:
        """Return each row's `doc_id`, `size`, `text_crc32`, `shard` and `slot` (dense, zero-based index in the shard)."""
        ranked_df = with_exclusive_running_sum(
            self._measured, "rank", F.lit(1), "digest", "doc_id", "copy"
        )
        sharded_df = ranked_df.withColumn("shard", self._shard_of(F.col("digest")))
        first_ranks_df = F.broadcast(
            sharded_df.groupBy("shard").agg(F.min("rank").alias("first_rank"))
        )
        columns = ("doc_id", "size", "text_crc32", "shard", "rank - first_rank AS slot")
        return sharded_df.join(first_ranks_df, "shard").selectExpr(*columns)

    def write(self, documents: DataFrame, path: PathLike) -> None:
        """Write the planned documents as Parquet to a new directory, partitioned as `shard=<n>`.

        Reading a shard's files in name order yields its rows in slot order. Large shards are written by multiple tasks.
        """
        keyed_df = documents.select(
            F.struct("*").dropFields("shard").alias("row"),
            "doc_id",
            _text_digest().alias("digest"),
        )
        sharded_df = keyed_df.withColumn(
            "shard", self._shard_of(F.col("digest"))
        ).orderBy("shard", "digest", "doc_id")
        sharded_df.select("row.*", "shard").write.parquet(
            str(path), partitionBy="shard"
        )

    def _shard_of(self, digest: Column) -> Column:
        lower_bounds = F.lit(self.first_digests).cast("array<binary>")

        def binary_search_step(index: Column, step: Column) -> Column:
            return F.when(
                F.get(lower_bounds, index + step) <= digest, index + step
            ).otherwise(index)

        steps = [
            1 << exponent
            for exponent in range(len(self.first_digests).bit_length(), -1, -1)
        ]
        return F.aggregate(F.lit(steps), F.lit(0), binary_search_step)


def plan_shards(documents: DataFrame, n_shards: int) -> ShardPlan:
    """Plan size-balanced shards for rows of `doc_id` and `text`. Row size is text bytes plus `RECORD_OVERHEAD_BYTES`.

    Null text is treated as empty. Duplicate rows and rows with a null id each get a slot; within a group,
    slots are ordered by `doc_id`, nulls first. An oversized group, such as a very long text, gets its own
    shard, and the remaining groups are balanced separately. Trailing shards are empty only if there are
    fewer groups than shards, including on empty input. Extra columns are ignored.
    """
    if n_shards < 1:
        raise ValueError(f"n_shards must be at least 1, not {n_shards}")
    sizes_df = stored(
        documents.select(
            "doc_id",
            (
                F.octet_length(null_to_empty("text")).cast("long")
                + RECORD_OVERHEAD_BYTES
            ).alias("size"),
            F.crc32(null_to_empty("text")).alias("text_crc32"),
            _text_digest().alias("digest"),
            F.monotonically_increasing_id().alias("copy"),
        )
    )
    groups_df = sizes_df.groupBy("digest").agg(F.sum("size").alias("size"))
    groups_df = with_exclusive_running_sum(groups_df, "start", F.col("size"), "digest")
    groups_df = stored(groups_df.selectExpr("digest", "start", "start + size AS end"))
    index = GroupOffsetIndex(groups_df)
    start_offsets = find_balanced_boundaries(
        index, n_shards, find_min_capacity(index, n_shards)
    )
    first_digests = (
        groups_df.filter(F.col("start").isin(start_offsets))
        .select("digest")
        .toArrow()["digest"]
        .to_pylist()
    )
    return ShardPlan(
        np.diff([*start_offsets, index.length]).tolist(),
        sorted(first_digests),
        sizes_df,
    )


class GroupOffsetIndex:
    """A paged index of contiguous groups, backed by a table sorted by their `start` and `end` byte offsets."""

    def __init__(self, groups_df: DataFrame) -> None:
        self._groups = groups_df.select("start", "end")
        self._pages: dict[int, np.ndarray] = {}
        self.length, self.largest = groups_df.selectExpr(
            "zeroifnull(max(end))", "zeroifnull(max(end - start))"
        ).first()

    def reach(self, start: int, capacity: int) -> int:
        """Return the end offset of a shard filled from `start`. It takes at least one group, even if oversized."""
        if start + capacity >= self.length:
            return self.length
        group_start, group_end = self._group_at(start + capacity, capacity)
        return group_start if group_start > start else group_end

    def reach_back(self, end: int, capacity: int) -> int:
        """Return the start offset of a shard filled backwards from `end`. It also takes at least one group."""
        if end <= capacity:
            return 0
        group_start, group_end = self._group_at(end - capacity - 1, -capacity)
        return group_end if group_end < end else group_start

    def nearest(self, start: int, size: int) -> int:
        """Return the group boundary closest to `start + size`."""
        return min(
            self._group_at(start + size, size),
            key=lambda boundary: abs(boundary - start - size),
        )

    def _group_at(self, offset: int, stride: int) -> tuple[int, int]:
        """Return the bounds of the group at `offset`, prefetching pages for later lookups about `stride` apart."""
        if offset // _PAGE_BYTES not in self._pages:
            prefetch_offsets = (
                offset + step * stride for step in range(_PAGES_PER_READ)
            )
            self._read(
                {
                    position // _PAGE_BYTES
                    for position in prefetch_offsets
                    if 0 <= position < self.length
                }
                - self._pages.keys()
            )
        boundaries = self._pages[offset // _PAGE_BYTES]
        end_index = boundaries.searchsorted(offset, "right")
        return int(boundaries[end_index - 1]), int(boundaries[end_index])

    def _read(self, pages: set[int]) -> None:
        if sum(map(len, self._pages.values())) > _MAX_CACHED_GROUPS:
            self._pages.clear()
        page_ranges = {
            page: (page * _PAGE_BYTES, (page + 1) * _PAGE_BYTES) for page in pages
        }
        overlapping_df = self._groups.filter(
            " OR ".join(
                f"end > {low} AND start < {high}" for low, high in page_ranges.values()
            )
        )
        boundaries = np.union1d(*map(as_numpy, overlapping_df.toArrow().columns))
        for page, (low, high) in page_ranges.items():
            self._pages[page] = boundaries[
                boundaries.searchsorted(low, "right")
                - 1 : boundaries.searchsorted(high)
                + 1
            ]


def find_min_capacity(index: GroupOffsetIndex, n_shards: int) -> int:
    """Return the minimum capacity that fits all groups in `n_shards`, allowing an oversized group its own shard.

    The greater of this capacity and the largest group's size is a lower bound on the largest shard in any partitioning.
    """

    def is_feasible(capacity: int) -> bool:
        offset = 0
        for _ in range(n_shards):
            offset = index.reach(offset, capacity)
        return offset == index.length

    mean_size = index.length // n_shards
    candidates = range(
        mean_size if index.largest < mean_size else 0, mean_size + index.largest + 1
    )
    return candidates[bisect_left(candidates, True, key=is_feasible)]


def find_balanced_boundaries(
    index: GroupOffsetIndex, n_shards: int, capacity: int
) -> list[int]:
    """Return the start offset of each shard, given a feasible capacity.

    Filling every shard to capacity would leave the last ones undersized. Each boundary is therefore moved
    back towards an even split of the remaining bytes, provided the remaining shards can still hold the rest.
    """
    min_starts = [index.length]
    max_starts = [index.length]
    for _ in range(n_shards - 1):
        min_starts.append(index.reach_back(min_starts[-1], capacity))
        max_starts.append(index.reach_back(max_starts[-1], 0))
    boundaries = [0]
    for n_remaining in range(n_shards - 1, 0, -1):
        if (start := boundaries[-1]) == index.length:
            break
        target_end = index.nearest(start, (index.length - start) // (n_remaining + 1))
        boundaries.append(
            max(
                min_starts[n_remaining],
                index.reach(start, 0),
                min(target_end, max_starts[n_remaining], index.reach(start, capacity)),
            )
        )
    return [boundary for boundary in boundaries if boundary < index.length]


def _text_digest() -> Column:
    return F.unhex(F.sha2(null_to_empty("text"), 256))
