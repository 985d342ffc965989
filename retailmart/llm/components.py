"""Connected components of an edge list, using alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailmart.llm.frames import store


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for every node except the minimum node of each component.

    ``edges`` must satisfy ``high`` > ``low``. The number of iterations grows logarithmically with component size.
    Neighbours are only ever aggregated, and the aggregates are materialized before joining so that Spark can split
    skewed join partitions at high-degree nodes.
    """
    while True:
        symmetric_edges = (
            edges.select("high", "low")
            .union(edges.select("low", "high"))
            .toDF("node", "other")
        )
        neighbour_bounds = symmetric_edges.groupBy("node").agg(
            F.min("other").alias("least"), F.max("other").alias("greatest")
        )
        non_roots = store(neighbour_bounds.filter(F.col("least") < F.col("node")))
        if non_roots.filter(F.col("least") < F.col("greatest")).count() == 0:
            return non_roots.select("node", F.col("least").alias("component"))
        edges = _small_star(_large_star(edges, non_roots))


def _large_star(edges: DataFrame, non_roots: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's minimum neighbour, if it is smaller."""
    joined = edges.join(
        non_roots.select(F.col("node").alias("low"), "least"), "low", "left"
    )
    return store(
        joined.select("high", F.coalesce("least", "low").alias("low")).distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    min_neighbours = store(edges.groupBy("high").agg(F.min("low").alias("least")))
    neighbour_edges = (
        edges.join(min_neighbours, "high")
        .filter(F.col("low") > F.col("least"))
        .select("low", "least")
    )
    return min_neighbours.union(neighbour_edges).toDF("high", "low")
