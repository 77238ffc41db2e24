"""Link 64-bit fingerprints within a Hamming distance using the pigeonring principle (Qin and Xiao, VLDB 2018).

Partition the bits into a ring of m segments. If two fingerprints differ in at most d bits, there is a
starting segment from which every chain of l consecutive segments contains at most l * d / m differing bits.
With m = d + 1 the threshold for the first segment is zero, so that segment is an equi-join key. Within
a bucket, longer chains prune the candidate pairs, and only the remaining pairs get the full distance check.

A bucket that is too large for one task is never truncated. Its members can differ only in the bits
that vary within the bucket, so those bits form a new ring that is used to split it. Keys therefore
grow only as long as the corpus size, or a large cluster of near duplicates, requires.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbline.llm.frames import bind
from ebbline.llm.pieces import as_numpy
from ebbline.operators.joins import look_up
from ebbline.sources.folders import checkpoint

MAX_BUCKET_SIZE = 2048

_BUCKET_KEYS = ["free", "start", "key"]
_COMPARISON_BATCH_ROWS = 256


def find_spanning_edges(
    fingerprints_df: DataFrame,
    max_distance: int,
    max_bucket_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return edges (`a`, `b`) that form the same connected components as all pairs within `max_distance`.

    `fingerprint` values must be unique. Each bucket produces fewer edges than it has members, regardless
    of how many of its pairs are within the distance.
    """
    if not 0 <= max_distance < 64 or max_bucket_size < 1:
        raise ValueError(
            "max_distance must lie between 0 and 63, and max_bucket be positive"
        )
    n_segments = max_distance + 1
    full_mask_df = fingerprints_df.sparkSession.range(-1, 0, numPartitions=1).toDF(
        "free"
    )
    initial_ring = full_mask_df.select(
        _build_segment_masks(F.col("free"), n_segments)
    ).first()[0]
    members_df = fingerprints_df.select(
        "fingerprint",
        F.lit(-1).cast("long").alias("free"),
        F.lit(initial_ring).cast("array<long>").alias("ring"),
    )
    bucket_dfs, edge_dfs = [], []
    while True:
        bucketed_df = members_df.select(
            "*", F.posexplode("ring").alias("start", "segment")
        )
        bucketed_df = bucketed_df.withColumn(
            "key", F.expr("fingerprint & (segment | ~free)")
        )
        oversized_df = checkpoint(
            bucketed_df.groupBy(*_BUCKET_KEYS)
            .agg(
                F.count("*").alias("size"),
                F.min("fingerprint").alias("least"),
                F.expr("bit_or(fingerprint) ^ bit_and(fingerprint) AS varying"),
            )
            .filter(F.col("size") > max_bucket_size)
            .withColumn("next_ring", _build_segment_masks(F.col("varying"), n_segments))
        )
        if oversized_df.isEmpty():
            bucket_dfs.append(bucketed_df)
            break
        bucketed_df = look_up(bucketed_df, oversized_df, _BUCKET_KEYS)
        bucket_dfs.append(bucketed_df.filter("size IS NULL"))
        # If at most max_distance bits vary in a bucket, every pair in it is within the distance.
        all_close = F.bit_count("varying") <= max_distance
        edge_dfs.append(
            bucketed_df.filter(all_close).selectExpr("least AS a", "fingerprint AS b")
        )
        to_split_df = bucketed_df.filter(~all_close).selectExpr(
            "fingerprint", "varying AS free", "next_ring AS ring"
        )
        members_df = checkpoint(to_split_df.distinct())

    def build_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            edges = [
                _build_bucket_edges(
                    as_numpy(bucket.values), np.roll(ring, -start), max_distance
                )
                for bucket, ring, start in zip(
                    batch["values"],
                    batch["ring"].to_pylist(),
                    batch["start"].to_pylist(),
                )
            ]
            yield pa.record_batch(list(np.hstack(edges)), ["a", "b"])

    bounded_df = reduce(
        DataFrame.union,
        (df.select(*_BUCKET_KEYS, "ring", "fingerprint") for df in bucket_dfs),
    )
    grouped_df = bounded_df.groupBy(*_BUCKET_KEYS, "ring").agg(
        F.collect_list("fingerprint").alias("values")
    )
    return reduce(
        DataFrame.union,
        edge_dfs,
        grouped_df.filter("size(values) > 1").mapInArrow(build_edges, "a long, b long"),
    )


def find_close_pairs(
    values: np.ndarray, ring: np.ndarray, max_distance: int
) -> np.ndarray:
    """Return a (2, n) array of index pairs within `max_distance` that pass every chain filter starting at `ring[0]`."""
    values = values.view(np.uint64)
    chain_masks = np.bitwise_or.accumulate(ring).view(np.uint64)
    filters = [
        (mask, length * max_distance // len(ring))
        for length, mask in enumerate(chain_masks, 1)
    ]
    # The first segment is the bucket key. The longest chain covers the whole ring, so it is the full distance check.
    (mask, threshold), *remaining_filters = filters[1:] or filters
    matches = []
    for offset in range(0, len(values), _COMPARISON_BATCH_ROWS):
        diff_bits = (
            values[offset : offset + _COMPARISON_BATCH_ROWS, None] ^ values[offset:]
        )
        pairs = (
            np.array(
                np.nonzero(np.triu(np.bitwise_count(diff_bits & mask) <= threshold, 1))
            )
            + offset
        )
        for next_mask, next_threshold in remaining_filters:
            pairs = pairs[
                :,
                np.bitwise_count((values[pairs[0]] ^ values[pairs[1]]) & next_mask)
                <= next_threshold,
            ]
        matches.append(pairs)
    return np.hstack(matches)


def _build_bucket_edges(
    values: np.ndarray, ring: np.ndarray, max_distance: int
) -> np.ndarray:
    """Link each fingerprint to the first member of its connected component within the bucket."""
    pairs = find_close_pairs(values, ring, max_distance)
    roots = np.arange(len(values))
    while pairs.size:
        np.minimum.at(roots, pairs.max(axis=0), pairs.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        pairs = roots[pairs]
        pairs = pairs[:, pairs[0] != pairs[1]]
    non_roots = np.flatnonzero(roots != np.arange(len(values)))
    return np.array([values[roots[non_roots]], values[non_roots]])


def _build_segment_masks(free_mask: Column, n_segments: int) -> Column:
    """Distribute the set bits of `free_mask` round-robin across `n_segments` segment masks."""
    bits = F.expr("transform(sequence(0, 63), place -> shiftleft(1L, place))")

    def build_masks(set_bits: Column) -> Column:
        def build_mask(segment: Column) -> Column:
            segment_bits = F.filter(
                set_bits, lambda _, index: index % n_segments == segment
            )
            return F.aggregate(
                segment_bits, F.lit(0).cast("long"), lambda acc, bit: acc.bitwiseOR(bit)
            )

        return F.transform(F.sequence(F.lit(0), F.lit(n_segments - 1)), build_mask)

    return bind(F.filter(bits, lambda bit: free_mask.bitwiseAND(bit) != 0), build_masks)
