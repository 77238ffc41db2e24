"""Connected components by randomized contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbline.operators.joins import attach
from ebbline.sources.folders import checkpoint


def connected_components(edges: DataFrame) -> DataFrame:
    """Return one row per `node` in the edge list (`a`, `b`), labeled with its connected `component`.

    Each iteration uses a new hash function and maps every node to a representative: the node with
    the smallest hash among itself and its neighbors. The graph shrinks by a constant factor per
    iteration even if it is one long chain, and adjacency lists are never materialized.
    """
    mappings = []
    edges = checkpoint(edges.filter("a != b").select("a", "b"))
    while not edges.isEmpty():
        neighbors = edges.selectExpr(
            "stack(4, a, a, a, b, b, a, b, b) AS (node, near)"
        ).groupBy("node")
        mapping = checkpoint(
            neighbors.agg(
                F.expr(f"min_by(near, xxhash64({len(mappings)}, near)) AS component")
            )
        )
        mappings.append(mapping)
        for endpoint in ("a", "b"):
            edges = (
                attach(edges, mapping.toDF(endpoint, "renamed"), [endpoint])
                .drop(endpoint)
                .withColumnRenamed("renamed", endpoint)
            )
        edges = checkpoint(
            edges.filter("a != b")
            .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
            .distinct()
        )

    labels = edges.toDF("node", "component")
    for mapping in reversed(mappings):
        final_labels = labels.toDF("component", "final")
        labels = attach(mapping, final_labels, ["component"]).selectExpr(
            "node", "coalesce(final, component) AS component"
        )
    return labels
