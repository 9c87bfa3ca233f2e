"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Each iteration roughly
halves path lengths without increasing the edge count or collecting a node's neighbours in one task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, least, when

from hirelake.operators.skew import with_group_totals
from hirelake.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` in a two-column edge list to `root`, the smallest node in its component.

    Root nodes have no row of their own in the output.
    """
    endpoint_cols = edges.columns
    directed_edges = edges.select(
        greatest(*endpoint_cols).alias("node"), least(*endpoint_cols).alias("target")
    )
    directed_edges = materialize(directed_edges.filter("node != target").distinct())
    while not _has_converged(directed_edges):
        directed_edges = materialize(
            _small_star(materialize(_large_star(directed_edges)))
        )
    return directed_edges.withColumnRenamed("target", "root")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("target", "node"))


def _with_min_target(edges: DataFrame) -> DataFrame:
    return with_group_totals(edges, ["node"], ["target"], {"lowest": (F.min, "target")})


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    larger_neighbours = _with_min_target(_symmetrize_edges(edges)).filter(
        "target > node"
    )
    return (
        larger_neighbours.select("target", least("lowest", "node"))
        .toDF("node", "target")
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    source = when(col("target") == col("lowest"), col("node")).otherwise(col("target"))
    return (
        _with_min_target(edges)
        .select(source.alias("node"), col("lowest").alias("target"))
        .distinct()
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    degrees = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(
            count("*").alias("degree"),
            count_if(col("target") < col("node")).alias("smaller"),
        )
    )
    return degrees.filter("smaller > 0 AND degree > 1").isEmpty()
