"""Toxicity scoring with logistic regression trained by FTRL-Proximal (McMahan et al., KDD 2013).

Each text is represented as a set of hashed words, word stems, bigrams and skip-grams. Labelled texts
are partitioned into shards of bounded size and featurized once. `ftrl` trains one model on all shards
with per-coordinate learning rates. L1 regularization leaves nearly all weights at exactly zero, and
the few nonzero weights are broadcast for scoring.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbline.llm.frames import stored
from ebbline.llm.ftrl import (
    EXAMPLE_BATCH_SCHEMA,
    FtrlConfig,
    pack_examples,
    fit_shards,
    sigmoid,
)
from ebbline.llm.pieces import TextSegments, map_texts, null_to_empty, split_batches

TOXICITY_THRESHOLD = 0.7

# Unigrams use a separate bucket range to avoid hash collisions with the far more numerous word pairs.
_WORD_BUCKETS = 1 << 22
_PAIR_BUCKETS = 1 << 21
_INTERCEPT_INDEX = _WORD_BUCKETS + _PAIR_BUCKETS
# Maximum number of model weights, which bounds the data collected and broadcast.
N_FEATURES = _INTERCEPT_INDEX + 1

# Per-example overhead on top of the text size, so that shards of very short texts are also bounded.
_BYTES_PER_EXAMPLE = 100
_STEM_LENGTH = 5
# A distance of 1 produces bigrams; larger distances produce skip-grams.
_PAIR_DISTANCES = (1, 2, 3)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_WORD_SEPARATOR_PATTERN = r"[^\pL\pM\pN]+"


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse model: the nonzero weights and their feature indices, in ascending index order."""

    features: np.ndarray
    weights: np.ndarray

    def score(self, spark: SparkSession, text: Column | str) -> Column:
        """Return the probability that the full text is toxic. Null text or text with no words uses only the intercept."""
        broadcast_model = spark.sparkContext.broadcast((self.features, self.weights))

        def predict_probabilities(texts: pa.Array) -> pa.Array:
            weights = np.zeros(N_FEATURES, np.float32)
            np.put(weights, *broadcast_model.value)
            margins = [
                weights.take(indices).sum(dtype=np.float64)
                for indices in extract_text_features(texts)
            ]
            return pa.array(sigmoid(np.array(margins)))

        return map_texts(text, predict_probabilities, "double")


def fit_toxicity(
    examples: DataFrame, config: FtrlConfig = FtrlConfig()
) -> ToxicityModel:
    """Train a model on `text` and a 0/1 `label`. The result is independent of row order and partitioning.

    Rows with a null label are ignored. Texts are deduplicated and their labels averaged.
    With no examples, all weights are zero and every text scores 0.5.
    """
    labelled_df = examples.filter(F.col("label").isNotNull())
    deduplicated_df = stored(
        labelled_df.groupBy(null_to_empty("text").alias("text")).agg(
            F.avg("label").alias("label")
        )
    )
    total_bytes = (
        deduplicated_df.agg(F.sum(F.octet_length("text") + _BYTES_PER_EXAMPLE)).first()[
            0
        ]
        or 0
    )
    n_shards = max(1, math.ceil(total_bytes / config.shard_bytes))

    def featurize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            yield pack_examples(
                batch["shard"][0].as_py(),
                extract_text_features(batch["text"]),
                batch["label"].to_pylist(),
            )

    shards = (
        deduplicated_df.withColumn("order", F.xxhash64("text"))
        .withColumn("shard", F.pmod("order", F.lit(n_shards)).cast("int"))
        .repartitionById(n_shards, "shard")
        .sortWithinPartitions("order")
        .mapInArrow(featurize_partition, EXAMPLE_BATCH_SCHEMA)
    )
    return ToxicityModel(*fit_shards(stored(shards), N_FEATURES, config))


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return `doc_id`, `score` and `predicted` (1 if score >= threshold) for every row, including duplicate or null ids.

    Null and empty texts use only the intercept. Other columns are ignored, and empty input gives empty output.
    """
    scored_df = documents.select(
        "doc_id", model.score(documents.sparkSession, "text").alias("score")
    )
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Keep rows whose `text` scores below the threshold, preserving all columns. Empty input gives empty output."""
    return documents.filter(model.score(documents.sparkSession, "text") < threshold)


def extract_text_features(texts: pa.Array) -> list[np.ndarray]:
    """Return the sorted, distinct feature indices of each text. Words are lowercased runs of letters and digits."""
    words = TextSegments.words(texts)
    words = words.refined(
        pc.split_pattern_regex(pc.utf8_lower(words.distinct), _WORD_SEPARATOR_PATTERN)
    )
    word_hashes = _hash_words(words.distinct, seed=0)[words.ids]
    stem_hashes = _hash_words(
        pc.utf8_slice_codeunits(words.distinct, 0, _STEM_LENGTH), seed=1
    )[words.ids]
    unigram_buckets = [
        (hashes & _WORD_BUCKETS - 1).astype(np.int32)
        for hashes in (word_hashes, stem_hashes)
    ]
    pair_buckets = {
        distance: _hash_word_pairs(word_hashes, distance)
        for distance in _PAIR_DISTANCES
    }
    features, start = [], 0
    for end in np.cumsum(words.counts()).tolist():
        parts = [buckets[start:end] for buckets in unigram_buckets]
        parts += [
            buckets[start : max(start, end - distance)]
            for distance, buckets in pair_buckets.items()
        ]
        indices = np.sort(
            np.concatenate([*parts, np.array([_INTERCEPT_INDEX], np.int32)])
        )
        features.append(indices[np.concatenate([[True], indices[1:] != indices[:-1]])])
        start = end
    return features


def _hash_word_pairs(hashes: np.ndarray, distance: int) -> np.ndarray:
    pair_hashes = (
        hashes[:-distance] * _HASH_MULTIPLIER + hashes[distance:] + distance
    ) * _HASH_MULTIPLIER
    return (pair_hashes >> 32 & _PAIR_BUCKETS - 1).astype(np.int32) + _WORD_BUCKETS


def _hash_words(words: pa.Array, seed: int) -> np.ndarray:
    encoded = words.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        (xxhash.xxh64_intdigest(word, seed) for word in encoded), np.uint64, len(words)
    )
