"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number of
iterations grows with the logarithm of a component's size, not with its diameter.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywatch.operators.joins import lookup_join
from tallywatch.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in a two-column edge list with the minimum node of its ``component``."""
    cols = edges.columns
    oriented = edges.select(
        F.greatest(*cols).alias("node"), F.least(*cols).alias("other")
    )
    oriented = materialize(oriented.filter(F.col("node") != F.col("other")).distinct())
    while not _is_star_forest(oriented):
        oriented = materialize(_small_star(materialize(_large_star(oriented))))
    return _min_neighbours(_symmetrize_edges(oriented)).withColumnRenamed(
        "least", "component"
    )


def _large_star(oriented: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    reversed_edges = oriented.select(
        F.col("other").alias("node"), F.col("node").alias("larger")
    )
    return lookup_join(
        reversed_edges, _min_neighbours(_symmetrize_edges(oriented)), ["node"]
    ).select(F.col("larger").alias("node"), F.col("least").alias("other"))


def _small_star(oriented: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    src_node = F.when(F.col("other") == F.col("least"), F.col("node")).otherwise(
        F.col("other")
    )
    return (
        lookup_join(oriented, _min_neighbours(oriented), ["node"])
        .select(src_node.alias("node"), F.col("least").alias("other"))
        .distinct()
    )


def _is_star_forest(oriented: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    return (
        _symmetrize_edges(oriented)
        .groupBy("node")
        .agg(
            ((F.count("*") > 1) & F.bool_or(F.col("other") < F.col("node"))).alias(
                "unsettled"
            )
        )
        .filter("unsettled")
        .isEmpty()
    )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.select("node", "other").union(edges.select("other", "node"))


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(
        F.least(F.min("other"), F.col("node")).alias("least")
    )
