"""Tests for SimHash fingerprints, pigeonring edges and near-duplicate groups, checked against brute force."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from ebbline.llm.jobs import simhash_groups
from ebbline.llm.pigeonring import find_close_pairs, find_spanning_edges
from ebbline.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from ebbline.llm.tables import read_corpus
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    to_sorted_tuples,
    prose,
    split_words,
)


def simhash(text: str | None) -> int:
    words = [word.encode().lower() for word in split_words(text)]
    shingle_starts = range(max(1, len(words) - 3) if words else 0)
    hashes = [
        xxhash.xxh64_intdigest(b" ".join(words[start : start + 4]), 42)
        for start in shingle_starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


def connected_components(nodes, edges) -> dict:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return components


def hamming_components(values, max_distance: int = 4) -> dict:
    close_pairs = (
        (a, b)
        for a, b in combinations(set(values), 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    )
    return connected_components(values, close_pairs)


def expected_groups(rows) -> list[tuple]:
    fingerprints = [(doc_id, simhash(text)) for doc_id, text in rows]
    components = hamming_components([fp for _, fp in fingerprints])
    return [
        (
            doc_id,
            fp,
            min(
                (
                    other_id
                    for other_id, other_fp in fingerprints
                    if other_fp in components[fp] and other_id is not None
                ),
                default=None,
            ),
        )
        for doc_id, fp in fingerprints
    ]


def flip_random_bits(
    value: int, rng: random.Random, n_bits: int, among: int = 64
) -> int:
    return value ^ sum(1 << 63 - bit for bit in rng.sample(range(among), n_bits))


def test_ring_rotations_find_all_close_pairs_and_chain_filter_prunes_candidates():
    rng = random.Random(1)
    values = sorted(
        {
            to_signed_int64(flip_random_bits(0, rng, rng.randrange(5)))
            for _ in range(500)
        }
    )
    segment_masks = np.array(
        [
            to_signed_int64(sum(1 << bit for bit in range(segment, 64, 5)))
            for segment in range(5)
        ]
    )
    pairs, n_unpruned_pairs = [], 0
    for start, mask in enumerate(segment_masks.tolist()):
        for key in {value & mask for value in values}:
            bucket = [value for value in values if value & mask == key]
            pairs += [
                (bucket[a], bucket[b])
                for a, b in find_close_pairs(
                    np.array(bucket), np.roll(segment_masks, -start), 4
                ).T
            ]
            n_unpruned_pairs += sum(
                ((a ^ b) % 2**64).bit_count() <= 4 for a, b in combinations(bucket, 2)
            )
    assert set(pairs) == {
        (a, b) for a, b in combinations(values, 2) if ((a ^ b) % 2**64).bit_count() <= 4
    }
    assert len(pairs) < 0.7 * n_unpruned_pairs


@pytest.mark.parametrize(
    ("distance", "max_bucket"), [(4, 2048), (4, 120), (1, 1), (0, 8)]
)
def test_spanning_edges_preserve_connected_components(spark, distance, max_bucket):
    rng = random.Random(distance)
    chain = [rng.getrandbits(64)]
    for _ in range(100):
        chain.append(
            flip_random_bits(
                chain[-1], rng, rng.choice([distance, distance, distance + 1])
            )
        )
    cluster = [
        flip_random_bits(chain[0], rng, rng.randrange(9), among=30)
        for _ in range(800 if distance > 1 else 30)
    ]
    values = {
        to_signed_int64(value) for value in [*chain, *cluster, 0, 2**64 - 1, 2**63]
    }
    df = spark.createDataFrame([(value,) for value in values], "fingerprint long")
    edges = find_spanning_edges(df, distance, max_bucket).collect()
    assert connected_components(values, edges) == hamming_components(values, distance)


def test_groups_edge_case_rows_and_near_duplicates(spark):
    near_duplicates = [(300 + i, prose(7, 3000) + f" tail{i}") for i in range(5)]
    rows = [
        *make_edge_case_rows(60_000),
        *near_duplicates,
        (400, prose(2).upper()),
        (None, prose(3)),
    ]
    groups = (
        find_near_duplicate_groups(documents(spark, rows))
        .select("doc_id", "fingerprint", "component_id")
        .collect()
    )
    assert to_sorted_tuples(groups) == to_sorted_tuples(
        (doc_id, to_signed_int64(fp), component_id)
        for doc_id, fp, component_id in expected_groups(rows)
    )
    assert {row.component_id for row in groups if row.doc_id in (300, 304, 400)} == {
        300,
        100,
    }


def test_deduplication_keeps_one_row_per_group(spark, as_if_huge):
    text_a = prose(1)
    text_b = prose(2)
    text_c = prose(3)
    rows = [
        (5, text_a),
        (5, text_a),
        (9, text_a),
        (None, text_a),
        (5, text_b),
        (None, text_c),
        (None, text_c),
    ]
    df = documents(spark, [*rows, (7, ""), (6, None)])
    deduplicated_df = drop_near_duplicates(df)
    assert deduplicated_df.dtypes == df.dtypes
    assert to_sorted_tuples(
        row[:2] for row in deduplicated_df.collect()
    ) == to_sorted_tuples([(5, text_a), (5, text_b), (None, text_c), (6, None)])


def test_empty_input_returns_no_rows(spark):
    empty_df = documents(spark, [])
    assert (
        find_near_duplicate_groups(empty_df).count()
        == drop_near_duplicates(empty_df).count()
        == 0
    )


def test_job_matches_brute_force(spark, data_sets):
    tables_dir = data_sets / "sf0.001"
    expected = expected_groups(
        read_corpus(spark, tables_dir, "documents", "doc_id", "text").collect()
    )
    expected_output = [
        (doc_id, f"{fp:016x}", component_id) for doc_id, fp, component_id in expected
    ]
    assert to_sorted_tuples(
        simhash_groups(spark, tables_dir).collect()
    ) == to_sorted_tuples(expected_output)
