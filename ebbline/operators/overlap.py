"""Estimate intersection sizes of large sets with theta sketches (Dasgupta, Lang, Rhodes and Thaler, 2016).

A self-join on set members would produce a row per member and pair of sets. A sketch keeps only
a set's smallest hashes, is built before the shuffle, and can be intersected with any other sketch.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ebbline.operators.joins import attach
from ebbline.sources.folders import checkpoint

DEFAULT_PRECISION = 16


def estimate_set_overlaps(
    members: DataFrame,
    member_keys: Sequence[str],
    sets: DataFrame,
    precision: int = DEFAULT_PRECISION,
) -> DataFrame:
    """Return the exact `size_a` and `size_b` and estimated intersection size `shared` for each pair `set_a` < `set_b`.

    Args:
        members: Rows with `set_id` and the `member_keys` columns. Must not contain duplicates.
        sets: Every `set_id`, including empty sets. Must be small, since the result has one row per pair.
        precision: A sketch keeps k = 2**precision hashes and is exact for sets up to that size. Beyond it,
            the standard error is at most the larger set's size divided by sqrt(k), or 0.4% by default.
    """
    sketches = members.groupBy("set_id").agg(
        F.count("*").alias("size"),
        F.theta_sketch_agg(F.xxhash64(*member_keys), precision).alias("sketch"),
    )
    indexed_sets = sets.select(
        "set_id", F.row_number().over(Window.orderBy("set_id")).alias("number")
    )
    indexed_sketches = checkpoint(
        indexed_sets.join(sketches.hint("merge"), "set_id", "left").fillna({"size": 0})
    )
    a, b = (
        indexed_sketches.toDF(
            *(f"{name}_{side}" for name in ("set", "number", "size", "sketch"))
        )
        for side in "ab"
    )
    pairs = b.filter("number_b > 1").withColumn(
        "number_a", F.expr("explode(sequence(1, number_b - 1))")
    )
    estimate = F.zeroifnull(
        F.theta_sketch_estimate(F.theta_intersection("sketch_a", "sketch_b"))
    )
    return attach(pairs, a, ["number_a"], "inner").select(
        "set_a",
        "set_b",
        "size_a",
        "size_b",
        F.least(estimate, "size_a", "size_b").alias("shared"),
    )
