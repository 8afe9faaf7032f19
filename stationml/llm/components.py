"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, least, when

from stationml.llm.tables import Store, with_group_aggregates


def connected_components(raw_edges: DataFrame, store: Store) -> DataFrame:
    """Map each ``node`` of a two-column edge list to ``root``, the smallest node in its component.

    Root nodes have no row of their own. Each iteration is materialised to truncate the lineage,
    and high-degree nodes are distributed across tasks. In practice, even long chains converge in
    a logarithmic number of iterations.
    """
    edges = store(_canonicalise_edges(raw_edges))
    steps = cycle((_large_star, _small_star))
    while not _is_star_forest(edges):
        edges = store(_canonicalise_edges(next(steps)(edges)))
    return edges


def _canonicalise_edges(raw_edges: DataFrame) -> DataFrame:
    """Orient edges from the larger node to the smaller, dropping self-loops and duplicates."""
    endpoint_cols = raw_edges.columns
    edges = raw_edges.select(
        greatest(*endpoint_cols).alias("node"), least(*endpoint_cols).alias("root")
    )
    return edges.filter("node != root").distinct()


def _symmetrise_edges(edges: DataFrame) -> DataFrame:
    return edges.toDF("node", "other").union(edges.select("root", "node"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    degrees = (
        _symmetrise_edges(edges)
        .groupBy("node")
        .agg(
            count("*").alias("n_all"),
            count_if(col("other") < col("node")).alias("n_lesser"),
        )
    )
    return degrees.filter("n_lesser > 0 AND n_all > 1").isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    neighbours = with_group_aggregates(
        _symmetrise_edges(edges), ["node"], "other", least=F.min("other")
    )
    return neighbours.filter("other > node").select(
        "other", least("node", "least").alias("least")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    neighbours = with_group_aggregates(edges, ["node"], "root", least=F.min("root"))
    source_node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    return neighbours.select(source_node.alias("moved"), "least")
