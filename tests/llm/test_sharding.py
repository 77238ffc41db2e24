"""Tests for shard planning, checked against an exhaustive search over shard boundaries."""

import hashlib
import random
import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate

import pyarrow.parquet as pq
import pytest

from ebbline.llm.jobs import balanced_shards
from ebbline.llm.sharding import (
    GroupOffsetIndex,
    find_balanced_boundaries,
    plan_shards,
    find_min_capacity,
)
from ebbline.llm.tables import read_corpus
from tests.llm.corpus import documents, make_edge_case_rows, to_sorted_tuples


def min_max_shard_size(sizes: list[int], n_shards: int) -> int:
    offsets = [0, *accumulate(sizes)]

    @cache
    def solve(start: int, shards_left: int) -> int:
        if shards_left == 1:
            return offsets[-1] - offsets[start]
        return min(
            max(offsets[end] - offsets[start], solve(end, shards_left - 1))
            for end in range(start, len(offsets))
        )

    return solve(0, n_shards)


def assert_optimal_sharding(
    assignments: list, rows: list[tuple], n_shards: int
) -> Counter:
    """Assert digest order, contiguous slots, co-located duplicates and optimal boundaries. Return bytes per shard."""
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    texts.sort(
        key=lambda row: (hashlib.sha256(row[1]).digest(), row[0] is not None, row[0])
    )
    assignments = sorted(assignments, key=lambda row: (row.shard, row.slot))
    assert [row[:3] for row in assignments] == [
        (doc_id, len(text) + 8, zlib.crc32(text)) for doc_id, text in texts
    ]
    shard_sizes = Counter()
    group_sizes = Counter()
    slots_by_shard = defaultdict(list)
    shards_by_text = defaultdict(set)
    for row, (_, text) in zip(assignments, texts):
        shard_sizes[row.shard] += row.size
        group_sizes[text] += row.size
        slots_by_shard[row.shard].append(row.slot)
        shards_by_text[text].add(row.shard)
    assert list(shard_sizes) == list(range(min(n_shards, len(group_sizes))))
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())
    assert all(len(shard_ids) == 1 for shard_ids in shards_by_text.values())
    assert max(shard_sizes.values()) == min_max_shard_size(
        list(group_sizes.values()), n_shards
    )
    return shard_sizes


@pytest.mark.parametrize("seed", range(6))
def test_boundaries_are_optimal_for_any_shard_count(spark, seed):
    rng = random.Random(seed)
    sizes = [8 + int(rng.paretovariate(0.4 + seed / 3)) for _ in range(30)]
    offsets = [0, *accumulate(sizes)]
    index = GroupOffsetIndex(
        spark.createDataFrame(list(zip(offsets, offsets[1:])), "start long, end long")
    )
    for n_shards in range(1, 34):
        boundaries = find_balanced_boundaries(
            index, n_shards, find_min_capacity(index, n_shards)
        )
        assert set(boundaries) <= set(offsets) and len(set(boundaries)) == len(
            boundaries
        ) == min(n_shards, 30)
        max_shard_size = max(
            end - start
            for start, end in zip(boundaries, [*boundaries[1:], offsets[-1]])
        )
        assert max_shard_size == min_max_shard_size(sizes, n_shards)


@pytest.mark.parametrize("n_shards", [1, 5, 40])
def test_assigns_all_edge_case_rows(spark, n_shards):
    rows = make_edge_case_rows()
    assert_optimal_sharding(
        plan_shards(documents(spark, rows), n_shards).assignments().collect(),
        rows,
        n_shards,
    )


def test_isolates_large_duplicate_group_and_balances_remaining_shards(
    spark, as_if_huge
):
    rows = [
        (doc_id, "copied" if doc_id % 3 == 0 else f"own {doc_id:04d}")
        for doc_id in range(600)
    ]
    plan = plan_shards(documents(spark, rows).repartition(5), 9)
    shard_sizes = assert_optimal_sharding(plan.assignments().collect(), rows, 9)
    *other_sizes, max_size = sorted(plan.sizes)
    assert (
        plan.sizes == list(shard_sizes.values())
        and max_size == 200 * 14
        and other_sizes[-1] < sum(other_sizes) / 7 + 16
    )


def test_reads_only_groups_near_boundaries(spark):
    index = GroupOffsetIndex(
        spark.range(200_000).selectExpr("id * 5000 AS start", "id * 5000 + 5000 AS end")
    )
    assert find_balanced_boundaries(index, 4, find_min_capacity(index, 4)) == [
        0,
        250_000_000,
        500_000_000,
        750_000_000,
    ]
    assert sum(map(len, index._pages.values())) < 1000


def test_writes_rows_in_slot_order(spark, tmp_path):
    rows = [(i, f"text {i % 70}", "old") for i in range(100)]
    df = documents(spark, rows, "doc_id long, text string, shard string")
    plan = plan_shards(df, 3)
    plan.write(df, tmp_path / "shards")
    written = [
        (shard, slot, doc_id)
        for shard in range(3)
        for slot, doc_id in enumerate(
            doc_id
            for path in sorted((tmp_path / f"shards/shard={shard}").glob("part-*"))
            for doc_id in pq.ParquetFile(path).read()["doc_id"].to_pylist()
        )
    ]
    assert written == to_sorted_tuples(
        plan.assignments().select("shard", "slot", "doc_id").collect()
    )


def test_empty_input_returns_no_rows(spark):
    plan = plan_shards(documents(spark, []), 4)
    assert plan.sizes == [] and plan.assignments().collect() == []


def test_job_populates_all_shards(spark, data_sets):
    tables_dir = data_sets / "sf0.001"
    rows = read_corpus(spark, tables_dir, "documents", "doc_id", "text").collect()
    assert_optimal_sharding(balanced_shards(spark, tables_dir).collect(), rows, 24)
