"""Threshold-scaled sketches of word shingles (FracMinHash; Irber et al., 2022), in built-in functions only.

A sketch holds every shingle hash in the lowest `1 / scale` of the hash range. Its size follows its
text's, so unlike a sketch of fixed size it can tell how much of a short text lies in a far longer
one. The sketch of several texts is the union of theirs.

A text with no hash that low keeps its smallest one instead, so that short texts can be told apart.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbline.llm.frames import bind
from ebbline.llm.pieces import WORD_PATTERN, null_to_empty
from ebbline.operators.joins import attach

_MAX_HASH = (1 << 63) - 1


@dataclass(frozen=True)
class Sketcher:
    """Column expressions that make and compare sketches: ascending arrays of distinct hashes, never empty."""

    scale: int = 8
    shingle_words: int = 5

    def __post_init__(self) -> None:
        if self.scale < 1 or self.shingle_words < 1:
            raise ValueError("scale and shingle_words must be at least 1")

    @property
    def threshold(self) -> int:
        """The largest hash that is retained."""
        return _MAX_HASH // self.scale

    def sketch(self, text: Column | str) -> Column:
        """The sketch of a whole text. With too few words, or none, or null, all of its words are the one shingle."""

        def hashes(words: Column) -> Column:
            def shingle_hash(start: Column) -> Column:
                shingle = (
                    F.get(words, start + step) for step in range(self.shingle_words)
                )
                return F.shiftrightunsigned(F.xxhash64(*shingle), 1)

            last_start = F.greatest(F.size(words) - self.shingle_words, F.lit(0))
            return F.transform(F.sequence(F.lit(0), last_start), shingle_hash)

        return self._retain(
            bind(
                F.regexp_extract_all(null_to_empty(text), F.lit(WORD_PATTERN), 0),
                hashes,
            )
        )

    def merge(self, *sketches: Column) -> Column:
        """The sketch of all the shingles behind some sketches. They may have been made with a smaller scale."""
        return self._retain(F.concat(*sketches))

    def similarity(self, one: Column, other: Column) -> Column:
        """Estimate the Jaccard similarity of two texts' shingles. Equal texts give 1."""
        return bind(
            F.size(F.array_intersect(one, other)),
            lambda both: both / (F.size(one) + F.size(other) - both),
        )

    def containment(self, part: Column, whole: Column) -> Column:
        """Estimate the share of one text's shingles that lie in another. Null if none of them was sampled."""
        return F.when(
            part[0] <= self.threshold,
            F.size(F.array_intersect(part, whole)) / F.size(part),
        )

    def _retain(self, hashes: Column) -> Column:
        def retained(candidates: Column) -> Column:
            sampled = F.filter(candidates, lambda value: value <= self.threshold)
            return F.sort_array(
                F.array_union(sampled, F.array(F.array_min(candidates)))
            )

        return bind(hashes, retained)


def sketch_to_hex(sketch: Column | str) -> Column:
    """A sketch as 16 lowercase hex digits per hash."""
    return F.lower(
        F.array_join(
            F.transform(sketch, lambda value: F.lpad(F.hex(value), 16, "0")), ""
        )
    )


def sketch_documents(
    documents: DataFrame, sketcher: Sketcher = Sketcher()
) -> DataFrame:
    """For each row, repeated or without an id alike, its `doc_id` and the `sketch` of its `text`. No shuffle.

    Null and empty texts have the same sketch. Other columns are ignored, and no rows give no rows.
    """
    return documents.select("doc_id", sketcher.sketch("text").alias("sketch"))


def estimate_corpus_containment(
    sketches: DataFrame, corpus: DataFrame, sketcher: Sketcher = Sketcher()
) -> DataFrame:
    """Estimate for each `doc_id` the share of its shingles that occur anywhere in a sketched corpus.

    The corpus's merged sketch is a table of hashes, as it would outgrow an array. Rows that share an
    id, null included, are merged too. `containment` is null where `n_sampled` is 0.
    """

    def hashes(rows: DataFrame) -> DataFrame:
        sampled = F.filter("sketch", lambda value: value <= sketcher.threshold)
        return rows.select("doc_id", F.explode_outer(sampled).alias("hash"))

    merged = hashes(corpus).select("hash", F.col("hash").alias("found")).distinct()
    return (
        attach(hashes(sketches).distinct(), merged, ["hash"])
        .groupBy("doc_id")
        .agg(
            F.count("hash").alias("n_sampled"),
            F.try_divide(F.count("found"), F.count("hash")).alias("containment"),
        )
    )
