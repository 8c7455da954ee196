"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014).

No step increases the edge count or collects adjacency lists: each aggregates the minimum neighbour and joins it back.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.llm.corpus import workspace
from tallyworks.operators.joins import join_many_to_one
from tallyworks.session import stage_as_parquet


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its component.

    ``edges`` must have two columns of the same orderable type. Edge direction and duplicates do not matter; self-loops
    and edges with a null endpoint are ignored. The number of iterations is logarithmic in the component size.
    """
    valid_edges = edges.toDF("one", "other").filter(F.col("one") != F.col("other"))
    oriented_edges = valid_edges.select(
        F.greatest("one", "other").alias("node"), F.least("one", "other").alias("root")
    )
    with workspace(edges.sparkSession) as stage:
        current_edges = stage(oriented_edges.distinct(), "links")
        while not _is_star_forest(current_edges):
            current_edges = stage(
                _small_star(stage(_large_star(current_edges), "links")), "links"
            )
        return stage_as_parquet(current_edges, "components")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy(F.col("node").alias("root")).agg(
        F.min("root").alias("lowest")
    )
    joined = join_many_to_one(edges, min_neighbours, ["root"], "left")
    return joined.select("node", F.coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its minimum neighbour."""
    joined = join_many_to_one(
        edges, edges.groupBy("node").agg(F.min("root").alias("lowest")), ["node"]
    )
    source_node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    return joined.select(
        source_node.alias("node"), F.col("lowest").alias("root")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("is_upper", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("is_upper").alias("is_upper"), F.count("*").alias("degree")
    )
    return degrees.filter((F.col("is_upper") == 1) & (F.col("degree") > 1)).isEmpty()
