"""Materialization reports: latest versions, missing partitions, write conflicts and daily activity."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    desc,
    max_by,
    min_by,
    row_number,
    sort_array,
    struct,
    to_date,
    when,
    zeroifnull,
)

from keyloom.functions.measures import total
from keyloom.monitoring.events import materializations
from keyloom.operators.key_ranges import gaps
from keyloom.plans.declarations import ConfigTables
from keyloom.sources.lookups import create_lookup_table

# Default group for datasets with no producing step and no declared group.
EXTERNAL_GROUP = "external"


def get_latest_versions(events: DataFrame) -> DataFrame:
    """Return the latest materialization per site and partition, with the previous row count and the version count."""
    partition_cols = ["site_id", "dataset_name", "downstream_key"]
    value_cols = ["run_id", "upstream_key", "event_at", "row_count"]
    history = (
        materializations(events)
        .select(*partition_cols, *value_cols, "event_id")
        .distinct()
    )

    # Each task shuffles only its two latest rows per dataset partition, plus a count of all its rows.
    window = Window.partitionBy(partition_cols).orderBy(
        desc("event_at"), desc("run_id"), desc("event_id")
    )
    latest = history.withColumn("place", row_number().over(window)).filter("place <= 2")
    counts = history.groupBy(partition_cols).agg(count("*").alias("versions"))
    return (
        latest.unionByName(counts, allowMissingColumns=True)
        .groupBy(partition_cols)
        .agg(
            *(min_by(name, "place").alias(name) for name in value_cols),
            F.max(when(col("place") == 2, col("row_count"))).alias(
                "previous_row_count"
            ),
            F.max("versions").alias("versions"),
        )
    )


def find_unmaterialized_ranges(events: DataFrame, config: ConfigTables) -> DataFrame:
    """Find contiguous ranges of missing keys for each site and dataset with at least one declared key materialized."""
    spark = events.sparkSession
    declared = config.keys_by_dataset
    position_rows = (
        (name, key, position)
        for name, keys in declared.items()
        for position, key in enumerate(keys, 1)
    )
    positions = create_lookup_table(
        spark, position_rows, "dataset_name string, downstream_key string, position int"
    )
    materialized = (
        materializations(events)
        .join(positions, ["dataset_name", "downstream_key"])
        .groupBy("site_id", "dataset_name")
        .agg(sort_array(collect_set("position")).alias("positions"))
        .join(
            create_lookup_table(
                spark, declared.items(), "dataset_name string, keys array<string>"
            ),
            "dataset_name",
        )
    )
    return gaps(materialized.select("site_id", "dataset_name", "keys", "positions"))


def find_write_conflicts(events: DataFrame) -> DataFrame:
    """Find partitions that one run wrote for multiple upstream keys, with the last writer and the others' row count.

    This library merges such keys into a single write. At sites whose steps write once per key, each write overwrites
    the previous one, and ``rows_at_risk`` counts the rows lost as a result.
    """
    partition_cols = ["run_id", "dataset_name", "downstream_key"]
    event_order = struct("event_at", "event_id")
    writes = (
        materializations(events)
        .dropna(subset=["upstream_key", "downstream_key"])
        .groupBy(*partition_cols, "upstream_key")
        .agg(
            F.max(event_order).alias("moment"),
            zeroifnull(max_by("row_count", event_order)).alias("rows"),
        )
    )
    return (
        writes.groupBy(partition_cols)
        .agg(
            count("*").alias("writers"),
            max_by("upstream_key", "moment").alias("last_writer"),
            (F.sum("rows") - max_by("rows", "moment")).alias("rows_at_risk"),
        )
        .filter("writers > 1")
    )


def summarise_group_activity(
    runs: DataFrame, events: DataFrame, config: ConfigTables
) -> DataFrame:
    """Count materializations, datasets, sites and rows written by environment, asset group and day."""
    per_run = (
        materializations(events)
        .select(
            "event_id",
            "run_id",
            "site_id",
            "dataset_name",
            to_date("event_at").alias("event_day"),
            "row_count",
        )
        .distinct()
        .groupBy("run_id", "site_id", "dataset_name", "event_day")
        .agg(count("*").alias("events"), total("row_count").alias("row_count"))
    )
    groups = create_lookup_table(
        events.sparkSession,
        config.groups().items(),
        "dataset_name string, group_name string",
    )
    return (
        per_run.join(runs.select("run_id", "env"), "run_id")
        .join(groups, "dataset_name", "left")
        .fillna({"group_name": EXTERNAL_GROUP})
        .groupBy("env", "group_name", "event_day")
        .agg(
            F.sum("events").alias("materializations"),
            count_distinct("dataset_name").alias("dataset_count"),
            count_distinct("site_id").alias("site_count"),
            F.sum("row_count").alias("rows_written"),
        )
    )


def summarise_producing_runs(
    runs: DataFrame, events: DataFrame, run_cols: Sequence[str]
) -> DataFrame:
    """Count the producing runs per site, environment and dataset, and include ``run_cols`` from the latest writer."""
    writes = (
        materializations(events)
        .groupBy("run_id", "dataset_name")
        .agg(F.max("event_at").alias("written_at"))
    )
    latest_run = F.max(struct("written_at", "run_id", *run_cols))
    return (
        writes.join(runs, "run_id")
        .groupBy("site_id", "env", "dataset_name")
        .agg(count("*").alias("versions"), latest_run.alias("last"))
        .select("site_id", "env", "dataset_name", "versions", "last.*")
    )
