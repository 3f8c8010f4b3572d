"""Iterative graph traversal to arbitrary depth.

Each iteration is checkpointed to the shared scratch folder, so query plans stay short and a lost executor costs at
most one iteration.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from keyloom.operators.per_key import union_all
from keyloom.sources.scratch import ScratchFolder


def shortest_hops(start_nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return every ``node`` reachable from ``start_nodes`` with its minimum number of ``hops`` (0 for start nodes).

    ``edges`` has ``node`` and ``next_node`` columns; it is read in every iteration and should be materialized. Extra
    columns in ``start_nodes`` identify independent searches and are preserved. Each search is breadth-first and never
    revisits a node, so it also terminates on cyclic graphs.
    """
    scratch = ScratchFolder(start_nodes.sparkSession, "hops")
    levels, candidates = [], start_nodes
    while True:
        hops = len(levels)
        visits = union_all([*levels, candidates.withColumn("hops", lit(hops))])
        first_visits = (
            visits.groupBy(start_nodes.columns)
            .agg(F.min("hops").alias("hops"))
            .filter(col("hops") == hops)
        )
        frontier, metrics = scratch.keep(first_visits, size=count("*"))
        levels.append(frontier)
        if not metrics["size"]:
            return union_all(levels)
        candidates = (
            frontier.join(edges, "node")
            .withColumn("node", col("next_node"))
            .select(start_nodes.columns)
        )


def find_roots(nodes: DataFrame) -> DataFrame:
    """Return the ``root`` and ``depth`` of every node, given one row per ``node`` with its ``parent``.

    A node whose parent is null or unknown is a root. Nodes whose parent chain leads into a cycle are dropped. Pointer
    jumping doubles the distance covered in each iteration, so a chain of a million edges takes twenty iterations.
    """
    scratch = ScratchFolder(nodes.sparkSession, "roots")
    known_nodes = nodes.select(col("node").alias("known"))
    is_root = col("parent").isNull() | col("known").isNull()
    # Most nodes have no parent. Join those on their own ID to avoid skew from null join keys landing in one task.
    ancestors = nodes.join(
        known_nodes, coalesce("parent", "node") == col("known"), "left"
    ).select(
        "node",
        when(is_root, col("node")).otherwise(col("parent")).alias("ancestor"),
        when(is_root, 0).otherwise(1).cast("bigint").alias("depth"),
        is_root.alias("arrived"),
    )
    resolved_dfs = []
    while True:
        state, metrics = scratch.keep(
            ancestors, arrived=count_if("arrived"), size=count("*")
        )
        unresolved_df = state.filter(~col("arrived"))
        resolved_dfs.append(state.filter("arrived"))
        # While any unresolved node has a root, the shallowest one is resolved in each iteration. If none is
        # resolved, only nodes that lead into cycles remain.
        if metrics["arrived"] in (0, metrics["size"]):
            return union_all(resolved_dfs).select(
                "node", col("ancestor").alias("root"), col("depth").cast("int")
            )
        ancestor_lookup = union_all([*resolved_dfs, unresolved_df]).toDF(
            "ancestor", "next_ancestor", "next_depth", "next_arrived"
        )
        ancestors = unresolved_df.join(ancestor_lookup, "ancestor").select(
            "node",
            col("next_ancestor").alias("ancestor"),
            (col("depth") + col("next_depth")).alias("depth"),
            col("next_arrived").alias("arrived"),
        )
