"""Validate a table of configured steps before execution."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_union,
    coalesce,
    col,
    count_if,
    explode,
    explode_outer,
    lit,
    min_by,
    posexplode_outer,
    row_number,
    when,
)

from keyloom.functions.keys import KEY


def get_step_edges(flow_steps: DataFrame) -> DataFrame:
    """Return one row per ``step_name``, input (``upstream_dataset``) and output (``downstream_dataset``)."""
    return (
        flow_steps.withColumn("upstream_dataset", explode(array_distinct("inputs")))
        .withColumn("downstream_dataset", explode(array_distinct("outputs")))
        .select("step_name", "upstream_dataset", "downstream_dataset")
        .dropna()
    )


def resolve_key_pairs(
    flow_steps: DataFrame, declared_keys: DataFrame, key_mappings: DataFrame
) -> DataFrame:
    """Return each upstream key, its position and its first downstream key, for every step between keyed datasets."""
    edge_cols = ["upstream_dataset", "downstream_dataset"]
    upstream = declared_keys.select(
        col("dataset_name").alias("upstream_dataset"),
        col(KEY).alias("upstream_key"),
        row_number()
        .over(Window.partitionBy("dataset_name").orderBy("key_no"))
        .alias("key_position"),
    )
    downstream = declared_keys.select(
        col("dataset_name").alias("downstream_dataset"),
        col(KEY).alias("entry"),
        col(KEY).alias("target"),
    )
    static_edges = key_mappings.select(
        *edge_cols, lit("static").alias("mapping_kind")
    ).distinct()
    entries = when(col("mapping_kind") == "identity", array("upstream_key")).otherwise(
        col("downstream_keys")
    )
    return (
        get_step_edges(flow_steps)
        .join(downstream, "downstream_dataset", "left_semi")
        .join(upstream, "upstream_dataset")
        .join(static_edges, edge_cols, "left")
        .fillna({"mapping_kind": "identity"})
        .join(key_mappings, [*edge_cols, "upstream_key"], "left")
        .select("*", posexplode_outer(entries).alias("entry_no", "entry"))
        .join(downstream, ["downstream_dataset", "entry"], "left")
        .groupBy(
            "step_name", *edge_cols, "upstream_key", "key_position", "mapping_kind"
        )
        .agg(
            min_by("target", when(col("target").isNotNull(), col("entry_no"))).alias(
                "downstream_key"
            )
        )
    )


def classify_step_partitioning(
    flow_steps: DataFrame, catalog_entries: DataFrame
) -> DataFrame:
    """Classify steps by input and output partitioning. Mixing partitioned and unpartitioned outputs is invalid."""
    is_input = array_contains("inputs", col("dataset_name"))
    is_output = array_contains("outputs", col("dataset_name"))
    kind = coalesce("dataset_kind", lit("memory"))
    counts = (
        flow_steps.withColumn(
            "dataset_name", explode_outer(array_union("inputs", "outputs"))
        )
        .join(catalog_entries, "dataset_name", "left")
        .groupBy("step_name")
        .agg(
            count_if(is_input & (kind == "partitioned")).alias("partitioned_inputs"),
            count_if(is_output & (kind == "partitioned"))
            .cast("int")
            .alias("partitioned_outputs"),
            count_if(is_output & ~kind.isin("partitioned", "nothing"))
            .cast("int")
            .alias("plain_outputs"),
        )
    )
    reads_partitioned = col("partitioned_inputs") > 0
    writes_partitioned = col("partitioned_outputs") > 0
    writes_unpartitioned = col("plain_outputs") > 0
    shape = (
        when(writes_partitioned & writes_unpartitioned, "mixed")
        .when(~writes_partitioned & ~writes_unpartitioned, "sink")
        .when(writes_partitioned & reads_partitioned, "map")
        .when(writes_partitioned, "scatter")
        .when(reads_partitioned, "gather")
        .otherwise("plain")
    )
    return counts.select(
        "step_name",
        "partitioned_outputs",
        "plain_outputs",
        shape.alias("shape"),
        (shape != "mixed").alias("is_valid"),
    )
