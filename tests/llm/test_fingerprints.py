"""Tests for document sketches, using exact shingle sets as the reference."""

import pytest

from ebbline.llm.fingerprints import (
    Sketcher,
    sketch_to_hex,
    estimate_corpus_containment,
    sketch_documents,
)
from tests.llm.corpus import documents, make_edge_case_rows, prose, split_words

SCALED, COMPLETE = Sketcher(), Sketcher(scale=1)


def extract_shingles(text: str | None) -> set[tuple]:
    words = split_words(text)
    return {tuple(words[start : start + 5]) for start in range(max(1, len(words) - 4))}


def compare_sketches(spark, pairs, sketcher):
    df = (
        spark.createDataFrame(pairs, "a string, b string")
        .select(*map(sketcher.sketch, "ab"))
        .toDF("a", "b")
    )
    return df.select(sketcher.similarity(df.a, df.b), sketcher.containment(df.a, df.b))


def test_sketch_contains_all_hashes_below_threshold(spark):
    rows = make_edge_case_rows()
    actual = documents(spark, rows).select(
        "text", COMPLETE.sketch("text"), SCALED.sketch("text").alias("sketch")
    )
    actual = actual.withColumn("hex", sketch_to_hex("sketch")).collect()
    assert len(actual) == len(rows)
    for text, hashes, sketch, sketch_hex in actual:
        assert len(hashes) == len(extract_shingles(text)) and hashes == sorted(hashes)
        assert sketch == ([value for value in hashes if value < 2**60] or hashes[:1])
        assert sketch_hex == "".join(f"{value:016x}" for value in sketch)


def test_unscaled_sketches_give_exact_jaccard_and_containment(spark):
    pairs = [
        (prose(1), prose(1) + " " + prose(2)),
        (prose(3), prose(4)),
        (None, " "),
        ("a b", "a  b"),
        ("a b", "b a"),
    ]
    for (a, b), actual in zip(
        pairs, compare_sketches(spark, pairs, COMPLETE).collect(), strict=True
    ):
        n_shared = len(extract_shingles(a) & extract_shingles(b))
        assert tuple(actual) == pytest.approx(
            (
                n_shared / len(extract_shingles(a) | extract_shingles(b)),
                n_shared / len(extract_shingles(a)),
            )
        )


def test_containment_detects_passage_in_much_longer_text(spark):
    passage = prose(1, 1000)
    long_text = prose(2, 40_000) + " " + prose(1, 1000) + " " + prose(3, 40_000)
    pairs = [
        (passage, long_text),
        (passage + " " + prose(4, 1000), long_text),
        (prose(5, 1000), long_text),
        ("a b", "a c"),
    ]
    contained, half_contained, unrelated, short_pair = compare_sketches(
        spark, pairs, SCALED
    ).collect()
    assert contained[1] == 1 and contained[0] < 0.02
    assert half_contained[1] == pytest.approx(0.5, abs=0.1)
    assert unrelated[1] < 0.02 and short_pair[0] == 0


def test_merged_sketch_equals_scaled_union(spark):
    pairs_df = spark.createDataFrame(
        [(prose(1), prose(2)), ("a", prose(3)), ("a", "b"), (None, None)], ["a", "b"]
    )
    merged_cols = [
        SCALED.merge(sketcher.sketch("a"), sketcher.sketch("b"))
        for sketcher in (SCALED, COMPLETE)
    ]
    assert all(
        from_scaled == from_complete
        for from_scaled, from_complete in pairs_df.select(*merged_cols).collect()
    )


def test_estimates_corpus_containment(spark):
    corpus_df = sketch_documents(
        documents(
            spark,
            [(1, prose(1, 500)), (2, prose(2, 500)), (2, prose(2, 500)), (3, None)],
        )
    )
    query_df = sketch_documents(
        documents(
            spark, [(7, prose(1, 500)), (7, prose(2, 500)), (None, prose(9, 500))]
        )
    )
    assert {
        row.doc_id: row.containment
        for row in estimate_corpus_containment(query_df, corpus_df).collect()
    } == {7: 1, None: 0}


def test_sketching_avoids_python_udfs_and_shuffles(spark, data_sets):
    sketches_df = sketch_documents(
        spark.read.parquet(str(data_sets / "sf0.001" / "documents.parquet"))
    )
    plan = sketches_df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Exchange" not in plan
    assert sketch_documents(documents(spark, [])).count() == 0
