"""End-to-end job tests against independent Python reference implementations."""

import math
import os
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from tokenizers import Tokenizer

from ebbline.llm.fingerprints import Sketcher
from ebbline.llm.jobs import TOKENIZER_FILE, chat_windows, document_sketches, source_mix
from ebbline.llm.quality import (
    _PRIOR_ACCURACY,
    _PRIOR_SAMPLE_SIZE,
    RULES,
    score_quality,
)
from ebbline.llm.tables import read_corpus
from tests.llm.corpus import reference_sketch, split_words


@pytest.fixture(scope="module")
def corpus(spark, market):
    return read_corpus(spark, market, "documents").collect()


def test_quality_probabilities_match_per_document_em(spark, market):
    scored_df = score_quality(read_corpus(spark, market, "documents"))
    rows = scored_df.select(
        "quality_probability", "kept", "base_failed", *(rule.vote() for rule in RULES)
    ).collect()
    votes, accuracies, prior = (
        np.array([row[3:] for row in rows]),
        np.full(len(RULES), _PRIOR_ACCURACY),
        0.5,
    )
    for _ in range(2000):
        p_given_good, p_given_bad = (
            np.select([votes == s, votes == -s], [accuracies, 1 - accuracies], 1)
            for s in (1, -1)
        )
        posteriors = (
            prior
            * p_given_good.prod(axis=1)
            / (
                prior * p_given_good.prod(axis=1)
                + (1 - prior) * p_given_bad.prod(axis=1)
            )
        )
        n_correct = np.select(
            [votes == 1, votes == -1], [posteriors[:, None], 1 - posteriors[:, None]]
        ).sum(axis=0)
        accuracies = np.maximum(
            (n_correct + _PRIOR_SAMPLE_SIZE * _PRIOR_ACCURACY)
            / (abs(votes).sum(axis=0) + _PRIOR_SAMPLE_SIZE),
            0.5,
        )
        prior = (posteriors.sum() + _PRIOR_SAMPLE_SIZE / 2) / (
            len(posteriors) + _PRIOR_SAMPLE_SIZE
        )
    assert [row.quality_probability for row in rows] == pytest.approx(
        posteriors, abs=1e-4
    )
    assert [row.kept for row in rows] == [
        posterior >= 0.5 and not row.base_failed
        for row, posterior in zip(rows, posteriors)
    ]


def test_document_sketches_match_reference(spark, market, corpus):
    actual = dict(document_sketches(spark, market).collect())
    assert actual == {
        row.doc_id: reference_sketch(row.text, Sketcher().scale) for row in corpus
    }


def test_source_mix_targets_match_exact_redistribution(spark, market, corpus):
    sizes = {row.doc_id: len(split_words(row.text)) for row in corpus}
    totals = Counter()
    for row in corpus:
        totals[row.source] += sizes[row.doc_id]
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted(totals))}
    targets, excess = dict.fromkeys(totals, 0), Fraction(3, 2) * totals.total()
    while excess:
        below_cap = [
            source for source in totals if targets[source] < 2 * totals[source]
        ]
        for source in below_cap:
            targets[source] += (
                excess * weights[source] / sum(map(weights.get, below_cap))
            )
        excess = sum(max(0, targets[source] - 2 * totals[source]) for source in totals)
        targets = {
            source: min(targets[source], 2 * totals[source]) for source in totals
        }

    plan = source_mix(spark, market).collect()
    assert {row.doc_id: row.size for row in plan} == sizes
    for row in plan:
        rate = targets[row.source] / totals[row.source]
        assert (row.source_size, row.target) == pytest.approx(
            (totals[row.source], float(targets[row.source]))
        )
        assert row.taken in (math.floor(rate) * row.size, math.ceil(rate) * row.size)


def test_chat_windows_respect_token_budget_with_real_tokenizer(spark, market):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
    windows = chat_windows(spark, market).collect()
    assert (
        sum(window.n_turns for window in windows)
        == read_corpus(spark, market, "conversations").count()
    )
    for window in windows:
        assert window.n_tokens == len(
            tokenizer.encode(window.text, add_special_tokens=False)
        )
        assert window.n_tokens <= 1024 or window.n_turns == 1
