"""Connected components using alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The edge count
never increases, and the number of steps grows logarithmically with component size.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, isnotnull, least, when

from riskloom.operators.skew import lookup_join
from riskloom.sources.scratch import stage


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to ``root``, the smallest node in its component.

    Root nodes have no row of their own. Each step is materialized, so losing an executor only
    recomputes part of one step.
    """
    endpoints = [pairs_df[name] for name in pairs_df.columns]
    oriented_cols = greatest(*endpoints).alias("node"), least(*endpoints).alias("root")
    edges = stage(
        pairs_df.filter(endpoints[0] != endpoints[1]).select(*oriented_cols).distinct(),
        "links",
    )
    steps = (_small_star, _large_star)
    unchanged_steps = 0
    while unchanged_steps < len(steps):
        updated_df = stage(steps[0](edges), "components")
        unchanged_steps = (
            unchanged_steps + 1 if updated_df.filter("moved").count() == 0 else 0
        )
        edges = updated_df.drop("moved")
        steps = steps[::-1]
    return edges


def _with_min_neighbour(edges: DataFrame, endpoint_col: str) -> DataFrame:
    """Add ``lowest``, the minimum lower neighbour of ``endpoint_col``, without adjacency lists."""
    min_neighbours_df = edges.groupBy(col("node").alias(endpoint_col)).agg(
        F.min("root").alias("lowest")
    )
    return lookup_join(edges, min_neighbours_df, endpoint_col)


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum lower neighbour, if any."""
    return _with_min_neighbour(edges, "root").select(
        "node",
        coalesce("lowest", "root").alias("root"),
        isnotnull("lowest").alias("moved"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other lower neighbours to the node's minimum neighbour."""
    is_rewired = col("root") != col("lowest")
    rewired_df = _with_min_neighbour(edges, "node").select(
        when(is_rewired, col("root")).otherwise(col("node")).alias("node"),
        col("lowest").alias("root"),
        is_rewired.alias("moved"),
    )
    return rewired_df.groupBy("node", "root").agg(F.max("moved").alias("moved"))
