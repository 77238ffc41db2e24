"""Tests for the corpus pipeline, where each stage consumes the previous stage's output."""

import hashlib
from collections import Counter
from itertools import pairwise

import pytest

from corpus_pipeline import STAGES, run
from ebbline.llm.tables import read_corpus
from tests.llm.corpus import documents, make_edge_case_rows, prose
from tests.llm.test_simhash import expected_groups


def count_digests(rows) -> Counter:
    return Counter(
        (row.doc_id, hashlib.sha256((row.text or "").encode()).hexdigest())
        for row in rows
    )


def test_pipeline_applies_every_stage(spark, data_sets, out):
    data_dir = data_sets / "sf0.001"
    corpus_df = read_corpus(spark, data_dir, "documents")
    encoded = run(spark, data_dir, str(out)).collect()
    stage_dfs = [spark.read.parquet(str(out / name)) for name, _ in STAGES[:-1]]
    assert all(df.dtypes == corpus_df.dtypes for df in stage_dfs)

    raw, high_quality, safe, deduplicated, mixed = (
        df.collect() for df in [corpus_df, *stage_dfs]
    )
    assert all(
        set(after) < set(before)
        for before, after in pairwise([raw, high_quality, safe, deduplicated])
    )
    assert {row.doc_id for row in deduplicated} == {
        min_id for *_, min_id in expected_groups([row[:2] for row in safe])
    }
    assert (
        set(mixed) <= set(deduplicated)
        and max(Counter(mixed).values()) == 2
        and len(mixed) > len(deduplicated)
    )
    assert Counter(
        (row.doc_id, row.decoded_sha256) for row in encoded
    ) == count_digests(mixed)


@pytest.mark.parametrize(("name", "stage"), STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(spark, data_sets, name, stage):
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    data_dir = data_sets / "sf0.001"
    rows = [
        (doc_id, text, None, None if i % 2 else "a", None)
        for i, (doc_id, text) in enumerate(make_edge_case_rows())
    ]
    input_df = documents(spark, [*rows, (500, prose(500), "en", "B", 1)], schema)
    result_df = stage(spark, input_df, data_dir)
    assert 500 in {row.doc_id for row in result_df.collect()}
    assert name == STAGES[-1][0] or result_df.dtypes == input_df.dtypes
    assert stage(spark, documents(spark, [], schema), data_dir).count() == 0
