"""Jobs on the bipartite user-movie graph, where each rating is an edge."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from halfstar.operators import graph
from halfstar.sources.tables import read_table


def dense_rating_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the k-core in which every user and movie has at least 20 neighbors."""
    return graph.compute_k_core(read_table(spark, data_dir, "ratings"))


def rating_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the graph's connected components. Effects aren't comparable across components."""
    return graph.connected_components(read_table(spark, data_dir, "ratings"))
