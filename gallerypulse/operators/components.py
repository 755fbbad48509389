"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The
number of iterations grows with the logarithm of a component's size rather than with its diameter,
and the edge count never increases.
"""

from pyspark.sql import DataFrame

from gallerypulse.functions.expressions import aliased_columns
from gallerypulse.operators.frames import join_on_key
from gallerypulse.runtime import materialize_to_parquet


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Given edges (`a`, `b`), label each `node` with the minimum node id in its `component`.

    The output omits isolated nodes and the minimum node of each component.
    """
    oriented_df = edges_df.filter("a != b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS other"
    )
    current_edges_df = materialize_to_parquet(oriented_df.distinct())
    while not _is_star_forest(current_edges_df):
        current_edges_df = materialize_to_parquet(
            _small_star(_large_star(current_edges_df))
        )
    return current_edges_df.withColumnRenamed("other", "component")


def _symmetrize_edges(edges_df: DataFrame) -> DataFrame:
    return edges_df.selectExpr(
        "inline(array(struct(node, other), struct(other AS node, node AS other)))"
    )


def _with_min_neighbour(edges_df: DataFrame) -> DataFrame:
    min_neighbour_df = edges_df.groupBy("node").agg(
        *aliased_columns(lowest="least(node, min(other))")
    )
    return join_on_key(edges_df, min_neighbour_df, ["node"], "inner")


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    neighbours_df = _with_min_neighbour(_symmetrize_edges(edges_df))
    return neighbours_df.filter("other > node").selectExpr(
        "other AS node", "lowest AS other"
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    neighbours_df = _with_min_neighbour(edges_df)
    rewired_df = neighbours_df.selectExpr(
        "IF(other = lowest, node, other) AS node", "lowest AS other"
    )
    return rewired_df.distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    degrees_df = (
        _symmetrize_edges(edges_df)
        .groupBy("node")
        .agg(*aliased_columns(n="count(*)", lowest="min(other)"))
    )
    return degrees_df.filter("lowest < node AND n > 1").isEmpty()
