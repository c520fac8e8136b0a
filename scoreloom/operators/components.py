"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreloom.storage import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return `(node, component)` for each node connected to another node by the `(node, other)` edges.

    A component is labelled with an arbitrary one of its nodes. Each iteration contracts nearby nodes and keeps
    only the edges between clusters, so the graph shrinks by a constant factor: a path takes a number of
    iterations logarithmic in its length, and a star takes one. Every iteration is materialized to shared
    storage, which truncates the lineage and makes the loop resilient to executor loss.
    """
    active_edges = _symmetrize_edges(edges)
    label_mappings = []
    while not label_mappings or not active_edges.isEmpty():
        label_mappings.append(
            _cluster_neighbors(active_edges, seed=len(label_mappings))
        )
        active_edges = _symmetrize_edges(
            _relabel(
                _relabel(active_edges, "node", label_mappings[-1]),
                "other",
                label_mappings[-1],
            )
        )

    components = label_mappings.pop()
    for mapping in reversed(label_mappings):
        components = _relabel(mapping, "component", components)
    return components


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    reversed_edge = F.struct(F.col("other").alias("node"), F.col("node").alias("other"))
    symmetric_edges = edges.filter(F.col("node") != F.col("other")).select(
        F.inline(F.array(F.struct("node", "other"), reversed_edge))
    )
    return materialize(symmetric_edges.distinct())


def _cluster_neighbors(edges: DataFrame, seed: int) -> DataFrame:
    """Label each node with the node within two hops that has the lowest seeded hash."""

    def select_min_hash_label(candidates: DataFrame) -> DataFrame:
        rank = F.struct(F.xxhash64("other", F.lit(seed)), "other")
        return materialize(
            candidates.groupBy("node").agg(F.min(rank)["other"].alias("component"))
        )

    with_self_loops = edges.select(
        "node", F.explode(F.array("node", "other")).alias("other")
    )
    return select_min_hash_label(
        _relabel(edges, "other", select_min_hash_label(with_self_loops))
    )


def _relabel(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace the nodes in `column` with their component labels. Nodes missing from `mapping` are unchanged."""
    labels = mapping.select(
        F.col("node").alias(column), F.col("component").alias("_name")
    )
    return (
        df.join(labels, column, "left")
        .withColumn(column, F.coalesce("_name", column))
        .select(df.columns)
    )
