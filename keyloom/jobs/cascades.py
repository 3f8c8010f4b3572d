"""Maintain per-shuttle totals in every dataset derived from the daily reviews, and propagate backfills downstream."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from keyloom.functions.keys import KEY
from keyloom.functions.measures import total
from keyloom.jobs import maintenance, reviews
from keyloom.operators.cascade import DownstreamPartitions
from keyloom.operators.per_key import union_all
from keyloom.operators.routing import route
from keyloom.plans.threads import run_concurrently
from keyloom.sources.lookups import create_small_table, snapshot
from keyloom.sources.partitioned import PartitionedDataset
from keyloom.workspace import Workspace, entry_point

DAILY_DATASET = "reviews_by_day"
SHUTTLE_TOTALS_SCHEMA = (
    f"{KEY} string, shuttle_id bigint, row_count bigint, fare_total bigint"
)


def _cascade(workspace: Workspace, dataset: str) -> DownstreamPartitions:
    declarations = workspace.declarations
    mappings = {
        pair: declarations.mapping(*pair).first_only()
        for pair in declarations.dataset_pairs()
    }
    return DownstreamPartitions(dataset, declarations.keys(dataset), mappings)


def get_derived_totals_dataset(
    workspace: Workspace, name: str, source: str = DAILY_DATASET
) -> PartitionedDataset:
    """Return the dataset that stores per-shuttle totals for ``name``, derived from the reviews in ``source``."""
    return workspace.partitioned(
        f"totals_of_{source}.{name}", keys_of=name, schema=SHUTTLE_TOTALS_SCHEMA
    )


def _rebuild_totals(
    workspace: Workspace, cascade: DownstreamPartitions, name: str, keys: Sequence[str]
) -> None:
    def load_upstream(upstream: str, upstream_keys: Sequence[str]) -> DataFrame:
        if upstream != cascade.source:
            return get_derived_totals_dataset(workspace, upstream, cascade.source).load(
                upstream_keys
            )
        reviews_df = workspace.partitioned(upstream).load(upstream_keys)
        return reviews_df.select(
            KEY,
            "shuttle_id",
            lit(1).alias("row_count"),
            col("fare_cents").alias("fare_total"),
        )

    upstream_mappings = cascade.feeders(name, keys).items()
    routed_df = union_all(
        route(load_upstream(upstream, mapping.mapped), mapping, on_unmapped="drop")
        for upstream, mapping in upstream_mappings
    )
    totals_df = routed_df.groupBy(KEY, "shuttle_id").agg(
        *(total(column).alias(column) for column in ("row_count", "fare_total"))
    )
    get_derived_totals_dataset(workspace, name, cascade.source).rebuild(totals_df, keys)


@entry_point
def build_derived(
    workspace: Workspace,
    dataset: str = DAILY_DATASET,
    keys: Sequence[str] | None = None,
) -> None:
    """Build the partitions downstream of ``keys`` (default: all) in a stored reviews dataset, in dependency order.

    Each partition is computed from its stored upstream partitions. No other partitions are read or written.
    """
    cascade = _cascade(workspace, dataset)
    for level in cascade.waves(keys):
        run_concurrently(
            workspace.spark,
            (
                partial(_rebuild_totals, workspace, cascade, *target)
                for target in level.items()
            ),
        )


@entry_point
def backfill_through(
    workspace: Workspace, first: str, last: str, dataset: str = DAILY_DATASET
) -> dict[str, list[str]]:
    """Backfill a key range from the reviews, rebuild its downstream partitions, and return their keys by dataset.

    ``dataset`` holds reviews partitioned by day, month or market. The job is idempotent, so it is safe to rerun
    after an interruption.
    """
    cascade = _cascade(workspace, dataset)
    reviews_dataset = workspace.partitioned(dataset)
    keys = reviews_dataset.key_range(first, last)
    reviews_dataset.rebuild(reviews.load_partitions(workspace, dataset, keys), keys)
    build_derived(workspace, dataset, keys)
    return cascade.reached_from(keys)


def cascading_rebuild_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare derived partitions before and after a backfill spanning the end of February, flagging those rebuilt."""
    workspace = Workspace.scratch(spark, data_dir)
    derived_keys = _cascade(workspace, DAILY_DATASET).reached_from()
    partition_cols = ["dataset_name", KEY]

    def load_totals() -> DataFrame:
        empty_df = create_small_table(
            spark, [], f"{SHUTTLE_TOTALS_SCHEMA}, dataset_name string"
        )
        totals_dfs = (
            get_derived_totals_dataset(workspace, name)
            .load()
            .withColumn("dataset_name", lit(name))
            for name in derived_keys
        )
        return union_all([empty_df, *totals_dfs])

    maintenance.store_days(workspace, until="2024-03-01")
    build_derived(workspace)
    before_df = snapshot(
        load_totals()
        .groupBy(partition_cols)
        .agg(F.sum("row_count").alias("rows_before"))
    )
    rebuilt_keys = backfill_through(workspace, "2024-02-24", "2024-03-05")
    after_df = (
        load_totals()
        .groupBy(partition_cols)
        .agg(
            F.sum("row_count").alias("rows_after"),
            count("*").alias("shuttle_count"),
            F.sum("fare_total").alias("fare_total"),
        )
    )
    partition_rows = (
        (name, key, key in rebuilt_keys.get(name, ()))
        for name, keys in derived_keys.items()
        for key in keys
    )
    partitions_df = create_small_table(
        spark, partition_rows, f"dataset_name string, {KEY} string, rebuilt boolean"
    )
    return (
        partitions_df.join(before_df, partition_cols, "left")
        .join(after_df, partition_cols, "left")
        .fillna(0)
    )
