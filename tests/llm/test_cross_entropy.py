"""Tests for cross-entropy difference scoring against reference n-gram models and held-out labels."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from ebbline.llm.cross_entropy import NgramConfig, cross_entropy_difference
from ebbline.llm.exchange import distinct
from ebbline.llm.jobs import target_likeness
from ebbline.llm.tables import read_corpus
from tests.llm.corpus import documents, make_edge_case_rows, prose, split_words


def half(text: str | None) -> int:
    return xxhash.xxh64_intdigest((text or "").encode(), 42) % 2


def build_reference_scorer(corpus_texts, target_texts, config: NgramConfig):
    """Train target and background models and return a function giving a text's token count and bits under each."""
    target_word_counts = Counter(
        word.lower() for text in target_texts for word in split_words(text)
    )
    vocab = {
        word for word, n in target_word_counts.items() if n >= config.min_word_count
    }

    def extract_ngrams(text):
        words = [
            word.lower() if word.lower() in vocab else "<unknown>"
            for word in split_words(text)
        ]
        tokens = ["<edge>"] * (config.order - 1) + words + ["<edge>"]
        return [
            tuple(tokens[start : start + config.order])
            for start in range(len(words) + 1)
        ]

    def train_model(texts):
        ngrams = [
            gram[start:]
            for text in texts
            for gram in extract_ngrams(text)
            for start in range(config.order)
        ]
        counts = Counter(ngrams)
        context_counts = Counter(gram[:-1] for gram in ngrams)

        def probability(gram):
            if len(gram) == 1:
                return (counts[gram] + 1) / (context_counts[()] + len(vocab) + 2)
            return (counts[gram] + config.prior * probability(gram[1:])) / (
                context_counts[gram[:-1]] + config.prior
            )

        return probability

    models = train_model(target_texts), train_model(corpus_texts)
    return lambda text: (
        len(extract_ngrams(text)),
        *(
            -sum(math.log2(model(gram)) for gram in extract_ngrams(text))
            for model in models
        ),
    )


def assert_matches_reference_models(
    scored_rows, rows, target_texts, config: NgramConfig = NgramConfig()
):
    fold_scorers = [
        build_reference_scorer(
            [t for _, t in rows if half(t) != fold],
            [t for t in target_texts if half(t) != fold],
            config,
        )
        for fold in range(2)
    ]
    expected_by_id = defaultdict(list)
    for doc_id, text in rows:
        expected_by_id[doc_id].append(fold_scorers[half(text)](text))
    assert len(scored_rows) == len(expected_by_id)
    for row in scored_rows:
        n_tokens, target_bits, background_bits = map(
            sum, zip(*expected_by_id[row.doc_id])
        )
        assert row[1:4] == pytest.approx(
            (n_tokens, target_bits / n_tokens, background_bits / n_tokens), abs=1e-5
        )
        assert row.score == row.target_entropy - row.background_entropy


@pytest.mark.parametrize(
    ("models", "n_targets", "fanout"),
    [
        (NgramConfig(), 20, 3),
        (NgramConfig(4, 0.5, 3), 20, 1000),
        (NgramConfig(order=1), 0, 1000),
    ],
)
def test_scores_match_reference_models_on_edge_case_rows(
    spark, monkeypatch, models, n_targets, fanout
):
    monkeypatch.setattr("ebbline.llm.exchange._KEYS_PER_OWNER", 900)
    monkeypatch.setattr("ebbline.llm.exchange._MAX_FANOUT", fanout)
    rows = make_edge_case_rows()
    target_texts = [*map(prose, range(n_targets)), None, ""][: 2 * n_targets]
    target_df = documents(spark, [(None, text) for text in target_texts])
    scored_rows = cross_entropy_difference(
        documents(spark, rows), target_df, models
    ).collect()
    assert_matches_reference_models(scored_rows, rows, target_texts, models)


@pytest.mark.parametrize("keys", [[], [7], [5, 2**64 - 1, 3, 5, 0, 2**64 - 2, 3]])
def test_distinct_preserves_keys_differing_only_in_low_bits(keys):
    unique_keys, inverse_indices = distinct(np.array(keys, np.uint64))
    assert (
        unique_keys.tolist() == sorted(set(keys))
        and unique_keys[inverse_indices].tolist() == keys
    )


def test_word_seen_twice_stays_in_vocabulary_of_large_target(spark):
    text_by_fold = {
        half(text): text
        for text in ("twice twice once" + " " * pad for pad in range(9))
    }
    target_df = documents(
        spark, list(enumerate(["common " * 300_000, *text_by_fold.values()]))
    )
    padded_variants = (
        [word + " " * pad for pad in range(9)] for word in ("twice", "once", "never")
    )
    probes_df = documents(
        spark, list(enumerate(min(texts, key=half) for texts in padded_variants))
    )
    twice, once, never = (
        row.target_entropy
        for row in sorted(cross_entropy_difference(probes_df, target_df).collect())
    )
    assert twice != once == never


def test_unseen_target_language_texts_score_lowest(spark, as_if_huge):
    target_syllables = "ta ne ri so"
    other_syllables = "ta ne bu gol"
    rows = [
        (
            doc_id,
            prose(
                doc_id, syllables=other_syllables if doc_id % 4 else target_syllables
            ),
        )
        for doc_id in range(200)
    ]
    target_df = documents(
        spark,
        [
            (doc_id, prose(doc_id, syllables=target_syllables))
            for doc_id in range(1000, 1100)
        ],
    )
    ranked = sorted(
        cross_entropy_difference(documents(spark, rows), target_df).collect(),
        key=lambda row: row.score,
    )
    assert {row.doc_id for row in ranked[:50]} == set(range(0, 200, 4))


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_handles_empty_input_and_blank_texts(spark, rows):
    assert cross_entropy_difference(documents(spark, rows), F.lit(True)).count() == len(
        rows
    )
    assert cross_entropy_difference(
        documents(spark, rows), documents(spark, [(1, prose(1))])
    ).count() == len(rows)


def test_target_likeness_job_matches_reference_models(spark, market):
    rows = read_corpus(spark, market, "documents", "doc_id", "text").collect()
    high_quality_ids = {
        row.doc_id
        for row in read_corpus(spark, market, "labels").filter("quality = 1").collect()
    }
    target_texts = [text for doc_id, text in rows if doc_id in high_quality_ids]
    assert_matches_reference_models(
        target_likeness(spark, market).collect(), rows, target_texts
    )


def test_held_out_high_quality_documents_outrank_low_quality_and_score_like_target(
    spark, data_sets
):
    data_dir = data_sets / "sf0.1"
    labels_df = read_corpus(spark, data_dir, "labels")
    labelled_df = read_corpus(spark, data_dir, "documents").join(
        labels_df, "doc_id", "left"
    )
    scored_df = cross_entropy_difference(
        labelled_df, F.expr("quality = 1 AND doc_id % 3 > 0")
    ).join(labels_df, "doc_id")
    filters = (
        "quality == 0",
        "quality == 1 and doc_id % 3 == 0",
        "quality == 1 and doc_id % 3 > 0",
    )
    low_quality, held_out, in_target = (
        pdf.score.to_numpy() for pdf in map(scored_df.toPandas().query, filters)
    )
    assert (low_quality[:, None] > held_out).mean() >= 0.85
    assert 0.45 < (in_target[:, None] < held_out).mean() < 0.55
