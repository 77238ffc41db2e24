"""Tests that check FTRL against the published update rule and toxicity scores against held-out labels."""

import math
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from ebbline.llm.ftrl import FtrlConfig, apply_ftrl_updates
from ebbline.llm.jobs import toxicity_scores
from ebbline.llm.tables import read_corpus
from ebbline.llm.toxicity import (
    N_FEATURES,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
    extract_text_features,
)
from tests.llm.corpus import documents, make_edge_case_rows, to_sorted_tuples, prose

EXAMPLES_SCHEMA = "text string, label int"


def example(number: int) -> tuple[str, int]:
    """Return a synthetic (text, label) pair. The skip-gram "you <word> grok" is toxic, but neither word is alone."""
    label = number % 4 == 0
    phrase = f"you filler{number} grok" if label else f"grok filler{number} you"
    return f"{prose(number, 20)} {phrase} {prose(-number, 20)}", int(label)


@pytest.fixture(scope="module")
def model(spark):
    rows = [*map(example, range(600)), *[example(0)] * 300, (None, 0), (prose(1), None)]
    return fit_toxicity(
        documents(spark, rows, EXAMPLES_SCHEMA), FtrlConfig(shard_bytes=80_000)
    )


def test_ftrl_matches_published_update_rule():
    rng = random.Random(2)
    config = FtrlConfig(alpha=0.5, l1=2.0, l2=0.1, epochs=2)
    feature_sets = [
        sorted({int(300 * rng.random() ** 3) for _ in range(8)}) for _ in range(200)
    ]
    examples = [
        (np.array(features), float(1 in features or 2 in features))
        for features in feature_sets
    ]
    z, n = defaultdict(float), defaultdict(float)

    def compute_weight(i: int) -> float:
        soft_thresholded = math.copysign(max(0, abs(z[i]) - config.l1), -z[i])
        return soft_thresholded / (
            (config.beta + math.sqrt(n[i])) / config.alpha + config.l2
        )

    for features, label in examples * config.epochs:
        weights = {i: compute_weight(i) for i in features.tolist()}
        gradient = 1 / (1 + math.exp(-sum(weights.values()))) - label
        for i, w in weights.items():
            z[i] += (
                gradient
                - (math.sqrt(n[i] + gradient**2) - math.sqrt(n[i])) / config.alpha * w
            )
            n[i] += gradient**2
    expected = {i: compute_weight(i) for i in z if compute_weight(i)}
    state = np.rec.fromarrays(np.zeros((2, 300)), names="pull, root")
    apply_ftrl_updates(examples * config.epochs, state, config)
    assert {
        i: w for i, w in enumerate(config.weights(state.pull, state.root)) if w
    } == pytest.approx(expected, 1e-5)
    assert 0 < len(expected) < len(z) / 4


def test_extracts_word_stem_and_pair_features_per_text():
    texts = ["", "Alpha, BETA!", "alpha beta", "one two three four five", "..."]
    batch_features = extract_text_features(pa.array(texts))
    assert [len(features) for features in batch_features] == [
        1,
        6,
        6,
        1 + 5 + 5 + 4 + 3 + 2,
        1,
    ]
    assert batch_features[1].tolist() == batch_features[2].tolist()
    assert all(
        extract_text_features(pa.array([text]))[0].tolist() == features.tolist()
        for text, features in zip(texts, batch_features)
    )


def test_sharded_training_scores_match_dense_reference(spark):
    rows = list(map(example, range(200)))
    config = FtrlConfig(epochs=3, l1=4.0, shard_bytes=30_000)
    features = extract_text_features(pa.array([text for text, _ in rows]))
    unique_features = np.unique(np.concatenate(features))
    feature_indices = [
        unique_features.searchsorted(doc_features) for doc_features in features
    ]
    text_hashes = np.array(
        [xxhash.xxh64_intdigest(text.encode(), 42) for text, _ in rows], np.uint64
    ).view(np.int64)
    clipped_z, grad_sq_sum, weights = np.zeros((3, len(unique_features)))
    for _ in range(config.epochs):
        deltas = np.zeros((3, len(unique_features)))
        for shard in range(3):
            initial_state = (
                clipped_z - weights * config.stiffness(grad_sq_sum**0.5),
                grad_sq_sum**0.5,
            )
            state = np.rec.fromarrays(initial_state, names="pull, root")
            shard_examples = [
                (feature_indices[i], rows[i][1])
                for i in np.argsort(text_hashes)
                if text_hashes[i] % 3 == shard
            ]
            apply_ftrl_updates(shard_examples, state, config)
            z, sqrt_n = state.pull, state.root
            delta_z, delta_n = (
                np.rint(
                    64 * np.array([z.clip(-4, 4) - clipped_z, sqrt_n**2 - grad_sq_sum])
                )
                / 64
            )
            deltas += [
                delta_z,
                delta_n,
                delta_n * (config.weights(z, sqrt_n) - weights),
            ]
        grad_sq_sum, weights = grad_sq_sum + deltas[1], weights + deltas[2] / deltas[
            1
        ].clip(1e-9)
        z = (clipped_z + deltas[0]).clip(-4, 4) - weights * config.stiffness(
            grad_sq_sum**0.5
        )
        clipped_z, weights = np.rint(64 * z.clip(-4, 4)) / 64, config.weights(
            z, grad_sq_sum**0.5
        )

    df = documents(
        spark,
        [(doc_id, *row) for doc_id, row in enumerate(rows)],
        f"doc_id long, {EXAMPLES_SCHEMA}",
    )
    scores = [
        row.score
        for row in sorted(score_toxicity(df, fit_toxicity(df, config)).collect())
    ]
    assert scores == pytest.approx(
        [1 / (1 + math.exp(-weights[indices].sum())) for indices in feature_indices],
        abs=2e-3,
    )


def test_learns_skip_gram_with_sparse_weights(spark, model):
    held_out = {doc_id: example(doc_id) for doc_id in range(1000, 1100)}
    df = documents(spark, [(doc_id, text) for doc_id, (text, _) in held_out.items()])
    predicted = {
        row.doc_id: row.predicted for row in score_toxicity(df, model).collect()
    }
    assert predicted == {doc_id: label for doc_id, (_, label) in held_out.items()}
    assert len(model.weights) < 200
    non_toxic_df = drop_toxic(df, model)
    assert non_toxic_df.dtypes == df.dtypes
    assert {row.doc_id for row in non_toxic_df.collect()} == {
        doc_id for doc_id in held_out if doc_id % 4
    }


def test_scores_all_edge_case_rows_without_truncating_long_texts(spark, model):
    rows = [
        *make_edge_case_rows(),
        (200, "calm " * 200_000 + "you x grok"),
        (201, "calm " * 200_000 + "grok x you"),
    ]
    scored = score_toxicity(documents(spark, rows), model).collect()
    assert to_sorted_tuples(row[:1] for row in scored) == to_sorted_tuples(
        row[:1] for row in rows
    )
    scores = {row.doc_id: row.score for row in scored}
    assert all(0 <= score <= 1 for score in scores.values())
    assert scores[0] == scores[1] == scores[2] and scores[200] > 0.7 > scores[201]


def test_model_is_invariant_to_row_order_and_duplicates(spark, model):
    rows = [*map(example, reversed(range(600))), ("", 0)]
    retrained = fit_toxicity(
        documents(spark, rows, EXAMPLES_SCHEMA).repartition(7),
        FtrlConfig(shard_bytes=80_000),
    )
    assert np.array_equal(retrained.features, model.features) and np.array_equal(
        retrained.weights, model.weights
    )


def test_untrained_model_predicts_non_toxic(spark):
    untrained = fit_toxicity(documents(spark, [], EXAMPLES_SCHEMA))
    assert to_sorted_tuples(
        score_toxicity(documents(spark, [(1, "any")]), untrained).collect()
    ) == [(1, 0.5, 0)]
    assert score_toxicity(documents(spark, []), untrained).count() == 0


def test_held_out_scores_meet_auc_recall_and_false_positive_targets(spark, data_sets):
    tables_dir = data_sets / "sf0.1"
    scored_pdf = (
        toxicity_scores(spark, tables_dir)
        .join(read_corpus(spark, tables_dir, "labels"), "doc_id")
        .toPandas()
    )
    toxic_scores, clean_scores = (
        scored_pdf.query(f"held_out and toxic == {label}").score.to_numpy()
        for label in (1, 0)
    )
    assert (toxic_scores[:, None] > clean_scores).mean() > 0.97
    assert (toxic_scores >= 0.7).mean() > 0.6 and (clean_scores >= 0.7).mean() < 0.01


def test_recall_with_small_shards_is_close_to_single_shard(spark, data_sets):
    tables_dir = data_sets / "sf0.1"
    labelled_df = read_corpus(spark, tables_dir, "documents").join(
        read_corpus(spark, tables_dir, "labels"), "doc_id"
    )
    labelled_df = labelled_df.selectExpr(
        "doc_id", "text", "toxic AS label", "crc32(string(doc_id)) % 3 AS fold"
    )
    toxic_df = labelled_df.filter("fold = 1 AND label = 1")
    recalls = []
    for shard_bytes in (24 << 20, 1 << 19):
        trained_model = fit_toxicity(
            labelled_df.filter("fold != 1"), FtrlConfig(shard_bytes=shard_bytes)
        )
        recalls.append(
            score_toxicity(toxic_df, trained_model).toPandas().predicted.mean()
        )
        assert len(trained_model.weights) < N_FEATURES / 2000
    assert min(recalls) > max(0.7, max(recalls) - 0.05)
