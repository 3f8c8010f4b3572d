"""Dataset-level and partition-level lineage."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    arrow_udf,
    col,
    collect_list,
    count,
    flatten,
    inline,
    inline_outer,
    lit,
    sort_array,
    struct,
    transform,
)

from keyloom.functions.keys import KEY
from keyloom.monitoring.events import materializations, filter_step_events
from keyloom.operators.graphs import shortest_hops
from keyloom.operators.joins import skew_aware_join
from keyloom.plans.declarations import ConfigTables
from keyloom.plans.reach import shortest_path_lengths, build_adjacency_list
from keyloom.shipping import ship_library
from keyloom.sources.lookups import create_lookup_table
from keyloom.sources.scratch import materialize


def build_dataset_lineage(events: DataFrame, config: ConfigTables) -> DataFrame:
    """Return each site's transitive dataset lineage through its successful steps, with the distance in ``hops``.

    The event log is reduced to the set of configured steps that succeeded at each site. These sets are bounded by the
    configuration and shared by many sites, so each distinct set is traversed once and joined back to its sites.
    """
    ship_library(events.sparkSession)
    edges_by_step = build_adjacency_list(
        (step, (source, target)) for step, source, target in config.links()
    )
    successes = filter_step_events(events, "step_success").filter(
        col("step_name").isin(list(edges_by_step))
    )
    site_steps = successes.select("site_id", "step_name").distinct().groupBy("site_id")
    site_steps = materialize(
        site_steps.agg(sort_array(collect_list("step_name")).alias("steps"))
    )
    lineage_type = pa.struct(
        {
            "upstream_dataset": pa.string(),
            "downstream_dataset": pa.string(),
            "hops": pa.int32(),
        }
    )

    def compute_transitive_closure(step_names):
        graph = build_adjacency_list(
            edge for name in step_names for edge in edges_by_step[name]
        )
        return [
            (source, *target_hops)
            for source in graph
            for target_hops in shortest_path_lengths([source], graph).items()
            if target_hops[1]
        ]

    @arrow_udf(
        "array<struct<upstream_dataset: string, downstream_dataset: string, hops: int>>"
    )
    def lineage_udf(step_sets: pa.Array) -> pa.Array:
        return pa.array(
            map(compute_transitive_closure, step_sets.to_pylist()),
            pa.list_(lineage_type),
            size=len(step_sets),
        )

    lineage = (
        site_steps.select("steps")
        .distinct()
        .select("steps", inline_outer(lineage_udf("steps")))
    )
    return skew_aware_join(
        site_steps, lineage.filter("hops IS NOT NULL"), ["steps"]
    ).drop("steps")


def find_impacted_partitions(
    changes: DataFrame, dataset: str, config: ConfigTables
) -> DataFrame:
    """Return the declared partitions that must be rebuilt after ``changes`` to ``dataset``.

    ``changes`` has a ``row_count`` per changed key. Traversal starts from those keys only and follows the configured
    edges with iterative joins.
    """
    partition_type = f"struct<dataset_name: string, {KEY}: string>"
    partition_pairs = (
        ((source, key), (target, target_key))
        for source, target in config.dataset_pairs()
        for key, target_key in config.mapping(source, target).pairs
    )
    edges = create_lookup_table(
        changes.sparkSession,
        partition_pairs,
        f"node {partition_type}, next_node {partition_type}",
    )
    start_nodes = changes.select(
        struct(lit(dataset).alias("dataset_name"), KEY).alias("node"), KEY, "row_count"
    )
    return (
        shortest_hops(start_nodes, edges)
        .groupBy("node.dataset_name", f"node.{KEY}")
        .agg(
            F.min("hops").alias("hops"),
            count("*").alias("origin_count"),
            F.sum("row_count").alias("row_count"),
        )
    )


def stale(events: DataFrame, config: ConfigTables) -> DataFrame:
    """Return the partitions older than one of their inputs (at 0 ``hops``) and all built partitions downstream.

    The event log may contain any number of keys per site, declared or not, so the graph is traversed with joins.
    """
    latest_builds = (
        materializations(events)
        .filter(col("downstream_key").isNotNull())
        .groupBy("site_id", "dataset_name", col("downstream_key").alias(KEY))
        .agg(F.max("event_at").alias("built_at"))
    )
    nodes = latest_builds.withColumn("node", struct(*latest_builds.columns)).drop(
        "built_at"
    )
    candidate_edges = _with_targets(nodes, config)
    edges = materialize(
        candidate_edges.join(
            nodes.withColumnRenamed("node", "next_node"),
            ["site_id", "dataset_name", KEY],
        ).select("node", "next_node")
    )
    stale_edges = edges.filter(col("node.built_at") > col("next_node.built_at"))
    return shortest_hops(
        stale_edges.select(col("next_node").alias("node")), edges
    ).select("node.*", "hops")


def _with_targets(nodes: DataFrame, config: ConfigTables) -> DataFrame:
    """Pair each ``node`` with the site, dataset and key of every downstream partition it maps to."""
    identity_edges, mapped_edges = [], []
    for source, target in config.dataset_pairs():
        entries = config.entries_between(source, target)
        if entries is None:
            identity_edges.append((source, target))
        else:
            mapped_edges += [
                ((source, key), (target, target_key))
                for key, target_keys in entries.items()
                for target_key in set(target_keys)
            ]

    spark = nodes.sparkSession
    identity_lookup = create_lookup_table(
        spark,
        build_adjacency_list(identity_edges).items(),
        "dataset_name string, same_key_in array<string>",
    )
    mapping_lookup = create_lookup_table(
        spark,
        (
            (*partition, targets)
            for partition, targets in build_adjacency_list(mapped_edges).items()
        ),
        f"dataset_name string, {KEY} string, mapped_to array<struct<dataset_name: string, {KEY}: string>>",
    )
    identity_targets = transform(
        "same_key_in", lambda name: struct(name.alias("dataset_name"), KEY)
    )
    return (
        nodes.join(identity_lookup, "dataset_name", "left")
        .join(mapping_lookup, ["dataset_name", KEY], "left")
        .select(
            "node",
            "site_id",
            inline(flatten(array_compact(array(identity_targets, "mapped_to")))),
        )
    )
