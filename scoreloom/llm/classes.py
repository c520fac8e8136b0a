"""Cluster duplicate pairs into connected components."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreloom.llm.runtime import MaterializeFn
from scoreloom.operators.components import connected_components


def find_component_roots(
    edges: DataFrame, materialize_temp: MaterializeFn
) -> DataFrame:
    """Return `(node, root)` for each node in the edge list `(node, other)`. Connected nodes share the same root."""
    return materialize_temp(
        connected_components(edges).select("node", F.col("component").alias("root"))
    )
