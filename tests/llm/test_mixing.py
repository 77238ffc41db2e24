"""Tests for source mixing against hand-computed targets and the invariants of pivotal rounding."""

from collections import Counter

import numpy as np
import pytest

from ebbline.llm.jobs import source_mix
from ebbline.llm.mixing import MixConfig, mix_documents, pivot, plan_mix
from tests.llm.corpus import documents, to_sorted_tuples

SCHEMA = "doc_id long, source string, text string"


def test_pivotal_rounding_preserves_weighted_total_and_expected_values():
    probabilities = np.array([0.1, 0.5, 0.9, 0.3, 0.7, 0.4, 1.0, 0.0])
    sizes = np.array([1, 40, 7, 0, 300, 12, 5, 5])
    rng = np.random.default_rng(1)
    samples = np.array([pivot(probabilities, sizes, rng) for _ in range(5000)])
    assert ((samples % 1 != 0).sum(axis=1) <= 1).all()
    assert samples @ sizes == pytest.approx(probabilities @ sizes)
    assert samples.mean(axis=0) == pytest.approx(probabilities, abs=0.025)


def test_excess_is_redistributed_until_no_source_exceeds_cap(spark):
    # In code point order, sources B, a, É and null get weights 5, 2, 1 and 5 and split a 1,500-word budget.
    sizes = {"a": 200, "B": 100, "É": 650, None: 50}
    rows = [
        (doc_id, source, "word " * size)
        for doc_id, (source, size) in enumerate(sizes.items())
    ]
    plan = plan_mix(documents(spark, rows, SCHEMA)).collect()
    assert {row.source: row.target for row in plan} == {
        "B": 200,
        None: 100,
        "a": 400,
        "É": 800,
    }
    assert {row.source: row.taken for row in plan if row.source != "É"} == {
        "B": 200,
        None: 100,
        "a": 400,
    }


def test_named_weights_exclude_unlisted_sources(spark):
    rows = [
        (doc_id, source, "word " * 100)
        for doc_id, source in enumerate(["a", "b", "c", None])
    ]
    plan = plan_mix(
        documents(spark, rows, SCHEMA),
        MixConfig({"a": 1, "b": 2, "absent": 9}, volume=0.75),
    ).collect()
    assert {row.source: row.taken for row in plan} == {
        "a": 100,
        "b": 200,
        "c": 0,
        None: 0,
    }


def test_deep_tree_meets_targets_within_one_document_regardless_of_partitioning(spark):
    rows = [
        (doc_id, "abccc"[doc_id % 5], "word " * (1 + doc_id % 23))
        for doc_id in range(1500)
    ]
    df = documents(spark, rows, SCHEMA)
    config = MixConfig(volume=0.6, fan_in=12)
    plan = plan_mix(df, config).toPandas()
    assert sorted(plan.doc_id) == list(range(1500))
    for _, source_plan in plan.groupby("source"):
        rate = source_plan.target.iloc[0] / source_plan["size"].sum()
        assert abs(source_plan.taken.sum() - source_plan.target.iloc[0]) < 23
        assert set(source_plan.copies) == {int(rate), int(rate) + 1}
    assert to_sorted_tuples(
        plan_mix(df.repartition(9), config).collect()
    ) == to_sorted_tuples(plan.itertuples(index=False))


def test_edge_case_rows_are_deduplicated_and_replicated_as_planned(spark, as_if_huge):
    duplicate = (1, "a", "x y z")
    rows = [
        duplicate,
        duplicate,
        (1, "a", "other"),
        (None, None, "u v"),
        (2, "a", None),
        (3, "b", ""),
        (4, "c", "w " * 50_000),
    ]
    df = documents(spark, rows, SCHEMA)
    plan = (
        plan_mix(df, MixConfig(volume=3))
        .select("doc_id", "source", "size", "copies")
        .collect()
    )
    expected = [
        (1, "a", 1, 2),
        (1, "a", 3, 2),
        (2, "a", 0, 2),
        (3, "b", 0, 0),
        (4, "c", 50_000, 2),
        (None, None, 2, 2),
    ]
    assert to_sorted_tuples(plan) == expected
    mixed_df = mix_documents(df, MixConfig(volume=3))
    assert mixed_df.dtypes == df.dtypes
    assert Counter(row[:3] for row in mixed_df.collect()) == {
        row: 2 for row in rows if row[1] != "b"
    }


def test_empty_input_returns_no_rows(spark):
    assert mix_documents(documents(spark, [], SCHEMA)).count() == 0


def test_source_mix_job_meets_budget(spark, data_sets):
    plan = source_mix(spark, data_sets / "sf0.01").toPandas()
    source_stats = plan.groupby("source").agg(
        {"target": "first", "taken": "sum", "size": "max"}
    )
    assert source_stats.target.sum() == pytest.approx(1.5 * plan["size"].sum())
    assert (
        (source_stats.taken - source_stats.target).abs() < source_stats["size"]
    ).all()
    assert (plan.taken <= 2 * plan["size"]).all()
