"""Mix sources to target weights using pivotal dependent rounding (Deville and Tillé, 1998).

A source sampled at a rate of 1.3 includes each document once, and a second time with probability
0.3. Independent sampling would miss the target by many documents. Instead, probabilities are rounded
in pairs: probability mass, weighted by word count, moves randomly between two documents until one
reaches 0 or 1, and the other advances to the next round. This preserves each document's expected
number of copies, and keeps the source's total exact except for the last document rounded.

Pairing uses a reduction tree with bounded node sizes, so very large sources do not cause skew. All
randomness is derived from document hashes, so results are deterministic across reruns and task retries.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbline.llm.frames import lookup_rows, stored, with_exclusive_running_sum
from ebbline.llm.pieces import WORD_PATTERN, as_numpy, null_to_empty
from ebbline.operators.joins import look_up
from ebbline.sources.folders import checkpoint


@dataclass(frozen=True)
class MixConfig:
    """Sampling configuration for a source mix.

    Attributes:
        weights: A mapping of source name to weight, where unlisted sources are excluded. Alternatively, a
            list assigned round-robin to the sources in code point order, with the null source last.
        volume: The word count of the mix, as a multiple of the corpus word count.
        max_copies: Caps each source's target at this multiple of its size; the excess is redistributed by weight.
        fan_in: Approximate number of documents per node of the reduction tree.
    """

    weights: Mapping[str, float] | Sequence[float] = (5, 2, 1)
    volume: float = 1.5
    max_copies: int = 2
    seed: int = 0
    fan_in: int = 2048

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if (
            min(weights, default=0) <= 0
            or self.volume < 0
            or self.max_copies < 1
            or self.fan_in < 2
        ):
            raise ValueError(
                "weights and max_copies must be positive, volume not negative and fan_in at least 2"
            )

    def weight(self) -> Column:
        """Return a source's weight, looked up by its name in `source` or its zero-based index in `place`."""
        if isinstance(self.weights, Mapping):
            weight_map = F.map_from_arrays(
                F.lit(list(self.weights)),
                F.lit(list(map(float, self.weights.values()))),
            )
            return F.zeroifnull(weight_map[F.col("source")])
        return F.lit(list(map(float, self.weights)))[
            (F.col("place") % len(self.weights)).cast("int")
        ]


def plan_mix(documents_df: DataFrame, config: MixConfig = MixConfig()) -> DataFrame:
    """Return each document's `doc_id`, `size` in words and sampled amount, with its source's `source_size` and `target`.

    `taken` is `size` times `copies`. Rows are deduplicated on id, source and text, treating nulls as equal.
    Null counts as a separate source. Null or empty text has size 0 and is sampled at its source's rate; a
    source with no words contributes nothing. Other columns are ignored, and empty input produces empty output.
    """
    return _with_copy_counts(documents_df, config).selectExpr(
        "identity.doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "copies",
        "source",
    )


def mix_documents(
    documents_df: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Build the mix by repeating each document's full row according to its copy count from `plan_mix`."""
    sampled_df = (
        _with_copy_counts(documents_df, config)
        .filter("copies > 0")
        .select("identity", "n_rows", "copies")
    )
    return lookup_rows(documents_df, _document_key(), sampled_df).select(
        F.inline(F.array_repeat("row", "copies"))
    )


def allocate_source_targets(
    sources_df: DataFrame, volume: float, max_copies: float
) -> DataFrame:
    """Add a `target` column, allocated by water-filling from each source's `source_size` and `weight`.

    Each iteration raises the words per unit of weight to redistribute the excess from capped sources.
    """
    cap = max_copies * F.col("source_size").cast("double")
    words_per_weight, prev_n_capped = 0.0, None
    while True:
        is_capped = cap <= words_per_weight * F.col("weight")
        n_capped, remaining_words, uncapped_weight = sources_df.agg(
            F.count_if(is_capped),
            volume * F.sum("source_size") - F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return sources_df.withColumn(
                "target", F.least(cap, words_per_weight * F.col("weight"))
            )
        words_per_weight = max(words_per_weight, remaining_words / uncapped_weight)
        prev_n_capped = n_capped


def pivot(probs: np.ndarray, sizes: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Round all but at most one probability to 0 or 1, preserving each expected value and the size-weighted sum."""
    probs = np.where(sizes == 0, rng.random(len(sizes)) < probs, probs)
    while len(pending := np.flatnonzero(probs % 1)) > 1:
        left, right = pending[: len(pending) // 2 * 2].reshape(-1, 2).T
        mass = probs[left] * sizes[left] + probs[right] * sizes[right]
        # One side of each pair receives as much of the combined mass as its size allows.
        max_mass = np.minimum(sizes[left], mass)
        min_mass = np.maximum(0, mass - sizes[right])
        left_wins = (
            rng.random(len(left)) * (max_mass - min_mass)
            < probs[left] * sizes[left] - min_mass
        )
        winner = np.where(left_wins, left, right)
        loser = np.where(left_wins, right, left)
        probs[winner] = np.minimum(1, mass / sizes[winner])
        probs[loser] = np.clip((mass - sizes[winner]) / sizes[loser], 0, 1)
    return probs


def _document_key() -> Column:
    return F.struct("doc_id", "source", F.xxhash64("text").alias("digest"))


def _with_copy_counts(documents_df: DataFrame, config: MixConfig) -> DataFrame:
    word_count = (
        F.regexp_count(null_to_empty("text"), F.lit(WORD_PATTERN))
        .cast("long")
        .alias("size")
    )
    sizes_df = stored(
        documents_df.groupBy(_document_key().alias("identity"), word_count).agg(
            F.count("*").alias("n_rows")
        )
    )
    sizes_df = sizes_df.withColumn("source", F.col("identity.source"))

    sources_df = sizes_df.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("width")
    )
    sources_df = with_exclusive_running_sum(
        sources_df, "place", F.lit(1), F.asc_nulls_last("source")
    )
    sources_df = allocate_source_targets(
        checkpoint(sources_df.withColumn("weight", config.weight())),
        config.volume,
        config.max_copies,
    )

    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    pending_df = look_up(
        sizes_df, sources_df.drop("place", "weight"), ["source"]
    ).withColumns(
        {
            "copies": F.floor(rate),
            "chance": rate % 1,
            "luck": F.xxhash64(F.lit(config.seed), "identity"),
        }
    )
    max_width = sources_df.agg(F.max("width")).first()[0] or 1
    rounded_df = _round_hierarchically(pending_df, max_width, config.fan_in)
    return rounded_df.withColumn(
        "copies", (F.col("copies") + F.col("chance")).cast("int")
    )


def _round_hierarchically(
    pending_df: DataFrame, max_width: int, fan_in: int
) -> DataFrame:
    """Round every `chance` to 0 or 1. A row's `width` is its source's node count at the previous tree level."""

    def round_node(table: pa.Table) -> pa.Table:
        table = table.sort_by("luck")
        width = table["width"][0].as_py()
        rng = np.random.default_rng(
            [width, int(as_numpy(table["luck"]).view(np.uint64).sum())]
        )
        probs = pivot(as_numpy(table["chance"]), as_numpy(table["size"]), rng)
        if width == 1:
            probs = (rng.random() < probs).astype(float)
        return table.set_column(
            table.column_names.index("chance"), "chance", pa.array(probs)
        )

    rounded_dfs = []
    pending_df = pending_df.withColumn("node", F.col("luck"))
    while max_width > 1 or not rounded_dfs:
        max_width = -(-max_width // fan_in)
        pending_df = pending_df.withColumn(
            "width", F.expr(f"(width + {fan_in - 1}) DIV {fan_in}")
        )
        pending_df = pending_df.withColumn("node", F.pmod("node", "width"))
        level_df = stored(
            pending_df.groupBy("source", "node").applyInArrow(
                round_node, pending_df.schema
            )
        )
        rounded_dfs.append(level_df.filter("chance IN (0, 1)"))
        pending_df = level_df.filter("chance NOT IN (0, 1)")
    return reduce(DataFrame.union, rounded_dfs)
