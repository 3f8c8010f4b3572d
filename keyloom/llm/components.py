"""Large-star/small-star connected components (Kiveris et al., 2014). No task has to hold a whole component."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, when

from keyloom.operators.joins import skew_aware_join
from keyloom.sources.scratch import ScratchFolder


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its component's smallest node, ``root``. Roots get no row.

    Each iteration is materialized and never increases the edge count. The number of iterations grows logarithmically
    with path length.
    """
    scratch = ScratchFolder(edge_list.sparkSession, "components")
    node, root, min_neighbour = map(col, ("node", "root", "least"))
    edges = edge_list.select(
        greatest(*edge_list.columns).alias("node"),
        least(*edge_list.columns).alias("root"),
    )
    while True:
        edges, _ = scratch.keep(edges.filter(node != root).distinct())
        node_stats = edges.union(edges.select("root", "root")).groupBy("node")
        node_stats = node_stats.agg(
            F.min("root").alias("least"), count("*").alias("degree")
        )
        if node_stats.filter("least < node AND degree > 1").isEmpty():
            return edges
        # Large-star: connect each node's larger neighbours to the minimum of its neighbourhood.
        edges = skew_aware_join(
            edges, node_stats.select(node.alias("root"), min_neighbour), ["root"]
        ).select(node, min_neighbour.alias("root"))
        # Small-star: connect each node and its smaller neighbours to the minimum of its neighbourhood.
        edges = skew_aware_join(
            edges, edges.groupBy("node").agg(F.min("root").alias("least")), ["node"]
        )
        edges = edges.select(
            when(root == min_neighbour, node).otherwise(root).alias("node"),
            min_neighbour.alias("root"),
        )
