"""Data selection by cross-entropy difference (Moore and Lewis, 2010).

One n-gram model is trained on target texts and one on the whole corpus, with the same vocabulary,
order and smoothing. A document that the target model predicts better than the background model
does is similar to the target, rather than just easy to predict.

Models overfit their training texts, so they are cross-fitted: texts are hashed into two folds (the
`half` column), and each fold is scored with the other fold's vocabulary and models. Every text is used
for both training and scoring, and duplicate texts always land in the same fold.

Texts are tokenized once and stored in packed blocks. Two exchanges then look up, for each block, which of
its words are in each vocabulary and its n-gram counts in the other fold. Vocabularies and models therefore
scale with the corpus and are never collected on one node. Words and n-grams are identified by 64-bit hashes.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbline.llm.exchange import (
    REQUEST_SCHEMA,
    answer,
    attach_responses,
    distinct,
    opened,
    pack_ints,
    build_requests,
    plan_routing,
    unpack_ints,
)
from ebbline.llm.frames import stored
from ebbline.llm.pieces import (
    TextSegments,
    as_numpy,
    lengths_to_offsets,
    null_to_empty,
    split_batches,
)

MODELS = ("target", "background")

# Special tokens for text boundaries and out-of-vocabulary words.
_EDGE, _UNKNOWN = np.uint64(1), np.uint64(2)
# A block uses the other fold's vocabulary for scoring and its own fold's for training.
_OTHER_VOCABULARY, _OWN_VOCABULARY = 0, 1
# Losses are fixed-point integers (millionths of a bit), so totals do not depend on summation order.
_FIXED_POINT_SCALE = 1_000_000
_BLOCK_BYTES = 4 << 20
_BLOCK_SCHEMA = "half int, n_words long, n_tokens long, doc_ids array<long>, texts binary, words binary, tokens binary"


@dataclass(frozen=True)
class NgramConfig:
    """Settings shared by the target and background models.

    Attributes:
        prior: Pseudocount added to each context, distributed according to the next lower-order model
            (hierarchical Dirichlet smoothing; MacKay and Peto, 1995). Unigrams use add-one smoothing.
        min_word_count: Minimum number of occurrences in the target for a word to be in the vocabulary.
    """

    order: int = 2
    prior: float = 100.0
    min_word_count: int = 2

    def __post_init__(self) -> None:
        if self.order < 1 or self.prior <= 0 or self.min_word_count < 1:
            raise ValueError("order, prior and min_word_count must be positive")


def assign_fold(text: Column | str) -> Column:
    """Hash a text to its training fold, 0 or 1."""
    return F.pmod(F.xxhash64(null_to_empty(text)), F.lit(2)).cast("int")


def cross_entropy_difference(
    documents: DataFrame,
    target: DataFrame | Column,
    config: NgramConfig = NgramConfig(),
) -> DataFrame:
    """Score documents by cross-entropy difference; a lower score means more similar to the target.

    Returns one row per `doc_id` with `n_tokens`, the bits per token under each model, and their difference `score`.

    Tokens are the lowercased words of the untruncated `text` plus an end-of-text token, so a null or empty
    text has one token. Every row contributes to training, and rows with the same id (including null) are
    scored together. A model with no training texts is uniform. Other columns are ignored, and empty input
    produces empty output.

    Args:
        target: A separate DataFrame of target texts, or a predicate that selects them from `documents`.
    """
    blocks = stored(_build_blocks(_with_training_flags(documents, target)))
    n_words, n_tokens = blocks.selectExpr(
        "zeroifnull(sum(n_words))", "zeroifnull(sum(n_tokens))"
    ).first()
    word_plan = plan_routing(n_words)
    ngram_plan = plan_routing(n_words + (config.order - 1) * n_tokens)

    def build_word_requests(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in _Block.each_of(batches):
            in_target = np.repeat(block.trains[0], block.lengths)
            counts = np.bincount(block.tokens[in_target], minlength=len(block.words))
            yield build_requests(
                block.number, block.half, block.words, [counts], word_plan.fanout
            )

    def check_vocab_membership(totals: np.ndarray, fold: int) -> np.ndarray:
        return totals[[1 - fold, fold], 0] >= config.min_word_count

    vocab_responses = stored(
        answer(
            blocks.mapInArrow(build_word_requests, REQUEST_SCHEMA),
            check_vocab_membership,
            word_plan,
        )
    )
    vocab_sizes = tuple(
        vocab_responses.selectExpr(
            *(f"zeroifnull(sum(census[{fold}])) + 2" for fold in range(2))
        ).first()
    )
    blocks = attach_responses(blocks, vocab_responses, "known")

    def build_ngram_requests(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in _Block.each_of(batches):
            keys, ngram_indices = block.ngrams(config.order, _OWN_VOCABULARY)
            indices_by_model = (
                ngram_indices.compress(
                    np.repeat(train_mask, block.lengths + 1), axis=1
                ).ravel()
                for train_mask in block.trains
            )
            counts = [
                np.bincount(indices, minlength=len(keys))
                for indices in indices_by_model
            ]
            yield build_requests(
                block.number, block.half, keys, counts, ngram_plan.fanout
            )

    def score_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _Block.each_of(batches):
            _, ngram_indices = block.ngrams(config.order, _OTHER_VOCABULARY)
            offsets = lengths_to_offsets(block.lengths + 1)
            losses = {}
            for model, counts in zip(
                MODELS, opened(block.row["counts"], len(MODELS)), strict=True
            ):
                ngram_counts = counts.astype(float).take(ngram_indices)
                bits = -np.log2(
                    _compute_token_probabilities(
                        ngram_counts, offsets, vocab_sizes[block.half], config.prior
                    )
                )
                losses[model] = np.add.reduceat(
                    np.rint(bits * _FIXED_POINT_SCALE).astype(np.int64), offsets[:-1]
                )
            doc_ids = pa.array(block.row["doc_ids"], pa.int64())
            yield pa.record_batch(
                {"doc_id": doc_ids, "n_tokens": block.lengths + 1, **losses}
            ).filter(block.trains[1])

    counts = answer(
        blocks.mapInArrow(build_ngram_requests, REQUEST_SCHEMA),
        lambda totals, fold: totals[1 - fold],
        ngram_plan,
    )
    entropies = (
        (F.sum(model) / F.sum("n_tokens") / _FIXED_POINT_SCALE).alias(
            f"{model}_entropy"
        )
        for model in MODELS
    )
    return (
        attach_responses(blocks, counts, "counts")
        .mapInArrow(
            score_blocks, "doc_id long, n_tokens long, target long, background long"
        )
        .groupBy("doc_id")
        .agg(F.sum("n_tokens").alias("n_tokens"), *entropies)
        .withColumn("score", F.col("target_entropy") - F.col("background_entropy"))
    )


def _with_training_flags(documents: DataFrame, target: DataFrame | Column) -> DataFrame:
    """Label each text with its fold and one flag per model indicating whether it is in that model's training set."""

    def select_with_flags(df: DataFrame, doc_id: Column, *flags: Column) -> DataFrame:
        columns = (
            doc_id.cast("long"),
            null_to_empty("text"),
            assign_fold("text"),
            *flags,
        )
        return df.select(*columns).toDF("doc_id", "text", "half", *MODELS)

    if isinstance(target, Column):
        return select_with_flags(
            documents, F.col("doc_id"), target.eqNullSafe(True), F.lit(True)
        )
    corpus = select_with_flags(documents, F.col("doc_id"), F.lit(False), F.lit(True))
    return corpus.union(
        select_with_flags(target, F.lit(None), F.lit(True), F.lit(False))
    )


def _build_blocks(texts: DataFrame) -> DataFrame:
    """Tokenize and pack texts into one row per block, each covering a few megabytes of text from a single fold."""

    def pack_block(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        batch = pa.concat_batches(batches)
        segments = TextSegments.words(batch["text"])
        lowercased = as_numpy(pc.utf8_lower(segments.distinct).cast(pa.binary()))
        word_hashes, inverse = distinct(
            np.fromiter(
                map(xxhash.xxh3_64_intdigest, lowercased), np.uint64, len(lowercased)
            )
        )
        metadata = np.array(
            [segments.counts(), *(as_numpy(batch[model]) for model in MODELS)]
        )
        return pa.record_batch(
            {
                "half": batch["half"][:1],
                "n_words": [len(word_hashes)],
                "n_tokens": [len(segments.ids) + len(batch)],
                "doc_ids": pa.ListArray.from_arrays([0, len(batch)], batch["doc_id"]),
                "texts": [pack_ints(metadata)],
                "words": [pack_ints(np.diff(word_hashes, prepend=np.uint64(0)))],
                "tokens": [pack_ints(inverse[segments.ids])],
            }
        )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffers = [], []
        for batch in split_batches(batches):
            for fold, buffer in enumerate(buffers):
                buffer.append(batch.filter(pc.equal(batch["half"], fold)))
                if sum(part.nbytes for part in buffer) >= _BLOCK_BYTES:
                    yield pack_block(buffer)
                    buffer.clear()
        yield from (pack_block(buffer) for buffer in buffers if any(map(len, buffer)))

    return texts.mapInArrow(pack_partition, _BLOCK_SCHEMA).withColumn(
        "block", F.monotonically_increasing_id()
    )


class _Block:
    """An unpacked row from `_build_blocks`.

    Attributes:
        lengths: The number of words in each text.
        trains: One boolean mask per model, selecting its training texts.
        words: The distinct word hashes, in ascending order.
        tokens: The index into `words` of each word occurrence, in text order.
    """

    def __init__(self, row: dict) -> None:
        self.row = row
        self.number = row["block"]
        self.half = row["half"]
        metadata = (
            unpack_ints(row["texts"]).astype(np.int64).reshape(1 + len(MODELS), -1)
        )
        self.lengths = metadata[0]
        self.trains = metadata[1:] > 0
        self.words = np.cumsum(unpack_ints(row["words"]))
        self.tokens = unpack_ints(row["tokens"]).view(np.int64)

    @classmethod
    def each_of(cls, batches: Iterator[pa.RecordBatch]) -> Iterator["_Block"]:
        return (cls(row) for batch in batches for row in batch.to_pylist())

    def ngrams(self, order: int, vocab_index: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct keys across both vocabularies, and each n-gram's key index under the selected one.

        The index array has one row per n-gram length, starting at 0, and one column per final token.
        """
        starts = lengths_to_offsets(self.lengths + 1)[:-1]
        tokens = prev_tokens = np.insert(self.tokens + 1, np.cumsum(self.lengths), 0)
        hashes = np.insert(
            np.where(opened(self.row["known"], 2), self.words, _UNKNOWN),
            0,
            _EDGE,
            axis=1,
        )
        unigrams = _splitmix64_finalize(hashes)
        higher_orders = []
        for _ in range(order - 1):
            prev_tokens = np.roll(prev_tokens, 1)
            prev_tokens[starts] = 0
            higher_orders.append(
                _splitmix64_finalize(
                    (higher_orders[-1] if higher_orders else unigrams.take(tokens, 1))
                    + hashes.take(prev_tokens, 1)
                )
            )
        keys, inverse = distinct(
            np.hstack([np.zeros((2, 1), np.uint64), unigrams, *higher_orders]).ravel()
        )
        empty_ngram, unigrams, higher_orders = np.split(
            inverse.reshape(2, -1)[vocab_index], [1, len(self.words) + 2]
        )
        return keys, np.vstack(
            [
                empty_ngram.repeat(len(tokens)),
                unigrams.take(tokens),
                higher_orders.reshape(-1, len(tokens)),
            ]
        )


def _compute_token_probabilities(
    counts: np.ndarray, offsets: np.ndarray, vocab_size: int, prior: float
) -> np.ndarray:
    """Compute each token's probability from the counts of the n-grams ending at it, indexed by length from 0.

    Every token has a successor, so a context's count equals that of the n-gram ending one token earlier.
    The context of a text's first token uses the count of the boundary token, which ends every text.
    """
    probabilities = (counts[1] + 1) / (counts[0] + vocab_size)
    for length in range(2, len(counts)):
        context_counts = np.roll(counts[length - 1], 1)
        context_counts[offsets[:-1]] = counts[1, offsets[1:] - 1]
        probabilities = (counts[length] + prior * probabilities) / (
            context_counts + prior
        )
    return probabilities


def _splitmix64_finalize(keys: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer to each key."""
    keys = keys ^ keys >> 30
    for multiplier, shift in ((0xBF58476D1CE4E5B9, 27), (0x94D049BB133111EB, 31)):
        keys *= np.uint64(multiplier)
        keys ^= keys >> shift
    return keys
