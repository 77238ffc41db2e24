"""Tests for text statistics against a brute-force reference, and the label model against known accuracies and labels."""

import random
import re
from collections import Counter

import pytest

from ebbline.llm.jobs import quality_verdicts
from ebbline.llm.quality import (
    MAX_RULES,
    RULES,
    VotingRule,
    fit_label_model,
    score_quality,
    drop_low_quality,
)
from ebbline.llm.tables import read_corpus
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    to_sorted_tuples,
    prose,
    split_words,
)

BASE_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_base_statistics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    failed = len(words) < 50 or 2 * n_repeat_words > len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_statistics_match_reference_on_edge_case_rows(spark):
    rows = [
        *make_edge_case_rows(),
        (200, "a b\n\n \na b\n \na b \nc <&> a b\na b"),
        (201, "a a a a b"),
        (202, "a b c"),
    ]
    actual = (
        score_quality(documents(spark, rows))
        .select("doc_id", *BASE_COLUMNS, "kept")
        .collect()
    )
    assert to_sorted_tuples(row[:-1] for row in actual) == to_sorted_tuples(
        (doc_id, *reference_base_statistics(text)) for doc_id, text in rows
    )
    assert not any(row.kept for row in actual if row.base_failed)


def test_label_model_recovers_accuracies_from_unlabelled_votes(spark):
    rng = random.Random(1)
    accuracies = [0.95, 0.85, 0.75, 0.6, 0.3]
    true_labels = [1 if rng.random() < 0.8 else -1 for _ in range(8000)]
    votes = [
        [
            0 if rng.random() < 0.3 else label if rng.random() < accuracy else -label
            for accuracy in accuracies
        ]
        for label in true_labels
    ]
    rules = [VotingRule(name, name, bad="< 0", good="> 0") for name in "abcde"]
    model = fit_label_model(spark.createDataFrame(votes, list("abcde")), rules)
    assert model.accuracies == pytest.approx([0.95, 0.85, 0.75, 0.6, 0.5], abs=0.03)
    assert model.good_share == pytest.approx(0.8, abs=0.03)


def test_filter_tolerates_one_failed_rule_and_drops_low_quality_rows(spark):
    clean = [(doc_id, prose(doc_id)) for doc_id in range(30)]
    unpunctuated = (30, prose(30).replace(".", ""))
    # Deliberately corrupted texts.
    corrupted = [
        (40, prose(40).replace(" ", "%%% ")),
        (41, prose(41).upper().replace(" ", "!! ")),
        (42, None),
    ]
    df = documents(spark, [*clean, clean[0], unpunctuated, *corrupted])
    filtered_df = drop_low_quality(df)
    assert filtered_df.dtypes == df.dtypes
    assert to_sorted_tuples(
        row[:2] for row in filtered_df.collect()
    ) == to_sorted_tuples([*clean, clean[0], unpunctuated])


def test_empty_input_returns_no_rows(spark):
    assert (
        score_quality(documents(spark, [])).count()
        == drop_low_quality(documents(spark, [])).count()
        == 0
    )


def test_label_model_rejects_too_many_rules(spark):
    with pytest.raises(ValueError):
        fit_label_model(spark.range(1), RULES[:1] * (MAX_RULES + 1))


def test_quality_verdicts_agree_with_held_out_labels(spark, data_sets):
    data_dir = data_sets / "sf0.01"
    scored_df = quality_verdicts(spark, data_dir).join(
        read_corpus(spark, data_dir, "labels"), "doc_id"
    )
    matches = [
        row.kept == bool(row.quality)
        for row in scored_df.filter("NOT base_failed").collect()
    ]
    assert sum(matches) >= 0.99 * len(matches) > 300
