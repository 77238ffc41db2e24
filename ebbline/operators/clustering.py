"""Deterministic k-means clustering on standardized features."""

import math
from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbline.sources.folders import checkpoint

_POINTS_PER_PARTITION = 200_000
_MAX_ITERATIONS = 300
_MAX_SEEDS = 10


def with_cluster(
    df: DataFrame, key: str, feature_cols: Sequence[str], n_clusters: int
) -> DataFrame:
    """Add a zero-based `cluster` label. All clusters are used unless there are fewer distinct points.

    Each feature is scaled by its standard deviation, and constant features are excluded. K-means
    initialization depends on partitioning and row order, so rows are first repartitioned and
    sorted by the unique `key`.

    Raises:
        RuntimeError: No seed converged to non-empty clusters. Fits that hit the iteration limit are rejected.
    """
    df = checkpoint(df)
    stddev_exprs = (
        F.expr(f"if(min({name}) < max({name}), stddev_pop({name}), NULL)")
        for name in feature_cols
    )
    n_rows, n_distinct, *stddevs = df.agg(
        F.count("*"), F.count_distinct(*feature_cols), *stddev_exprs
    ).first()
    k = min(n_clusters, n_distinct)
    if k < 2:
        return df.withColumn("cluster", F.lit(0))

    scaled = F.array(
        *(
            F.col(name) / stddev
            for name, stddev in zip(feature_cols, stddevs, strict=True)
            if stddev
        )
    )
    partitioned = df.repartition(
        math.ceil(n_rows / _POINTS_PER_PARTITION), key
    ).sortWithinPartitions(key)
    points = checkpoint(partitioned.withColumn("features", array_to_vector(scaled)))
    for seed in range(_MAX_SEEDS):
        kmeans = KMeans(
            k=k,
            seed=seed,
            initSteps=k,
            maxIter=_MAX_ITERATIONS,
            predictionCol="cluster",
        )
        model = kmeans.fit(points)
        if all(model.summary.clusterSizes) and model.summary.numIter < _MAX_ITERATIONS:
            return model.transform(points).drop("features")
    raise RuntimeError(
        f"k-means did not settle on {k} non-empty clusters with any of {_MAX_SEEDS} seeds"
    )
