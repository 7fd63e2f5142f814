"""Connected components using alternating large-star and small-star operations.

See Kiveris et al., "Connected components in MapReduce and beyond" (2014). The edge count never grows, and the iteration
count is logarithmic in practice. Each step is an aggregation and a join, so no task needs all of a node's edges.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from salescast.operators.joins import allow_skew_split
from salescast.runtime import checkpoint


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``root``, the smallest node in its component.

    The roots themselves are not listed.
    """
    node_columns = edges.columns
    current_edges = checkpoint(
        _deduplicate_edges(
            edges.select(
                greatest(*node_columns).alias("node"),
                least(*node_columns).alias("root"),
            )
        )
    )
    while not _is_star_forest(current_edges):
        current_edges = checkpoint(_small_star(_large_star(current_edges)))
    return current_edges


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    return edges.filter(col("node") != col("root")).distinct()


def _find_parents(edges: DataFrame) -> DataFrame:
    return allow_skew_split(
        edges.groupBy("node").agg(F.min("root").alias("parent")), "node"
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood, including itself."""
    joined_df = edges.join(
        _find_parents(edges).withColumnRenamed("node", "root"), "root", "left"
    )
    return joined_df.select("node", coalesce("parent", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    child = when(col("root") == col("parent"), col("node")).otherwise(col("root"))
    return _deduplicate_edges(
        edges.join(_find_parents(edges), "node").select(
            child.alias("node"), col("parent").alias("root")
        )
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a root has degree 1."""
    endpoints = edges.select(posexplode(array("root", "node")).alias("points", "end"))
    degrees = endpoints.groupBy("end").agg(
        F.max("points").alias("points"), count("*").alias("degree")
    )
    return degrees.filter((col("points") == 1) & (col("degree") > 1)).count() == 0
