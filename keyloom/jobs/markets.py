"""Per-market and cross-market review analytics."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    max_by,
    struct,
    to_date,
    try_divide,
    when,
)

from keyloom.functions.keys import KEY, UPSTREAM_KEY
from keyloom.functions.measures import total
from keyloom.jobs import reviews
from keyloom.jobs.maintenance import store_markets
from keyloom.jobs.preparation import get_latest_exports
from keyloom.operators.in_memory import InMemoryStep
from keyloom.operators.joins import align
from keyloom.operators.medians import with_median_and_mad
from keyloom.operators.per_key import top_n_per_key, transform_each_partition
from keyloom.operators.versions import keep_latest
from keyloom.plans.catalog import Catalog
from keyloom.plans.flow import Flow, Step
from keyloom.sources.lookups import create_lookup_table
from keyloom.sources.scratch import materialize
from keyloom.workspace import InputTables, Workspace, entry_point

LOGGER = logging.getLogger(__name__)


def _load_fares(inputs: InputTables) -> DataFrame:
    return reviews.by_market(inputs).select(
        KEY, "review_id", "revision", "shuttle_id", "fare_cents"
    )


def per_partition_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each market's top ten shuttles by total fare, using each review's latest revision within that market."""
    latest_df = keep_latest(
        _load_fares(InputTables(spark, data_dir)), [KEY, "review_id"], "revision"
    )
    fare_totals = (
        latest_df.dropna(subset=["shuttle_id", "fare_cents"])
        .groupBy(KEY, "shuttle_id")
        .agg(F.sum("fare_cents").alias("fare_total"), count("*").alias("review_count"))
    )
    top_shuttles = top_n_per_key(
        fare_totals, [desc("fare_total"), asc("shuttle_id")], 10
    )
    return top_shuttles.select(KEY, "place", "shuttle_id", "fare_total", "review_count")


def score_fares(partitions: DataFrame) -> DataFrame:
    """Impute null fares with the partition median and score non-null fares as ``(fare - median) / MAD``."""
    fares = materialize(
        partitions.select("review_id", "revision", KEY, "fare_cents").distinct()
    )
    return with_median_and_mad(fares, "fare_cents").select(
        "review_id",
        "revision",
        KEY,
        coalesce(col("fare_cents").cast("double"), "median").alias("fare_filled"),
        try_divide(col("fare_cents") - col("median"), "spread").alias("deviation"),
    )


def per_partition_function(
    spark: SparkSession,
    data_dir: str,
    function: Callable[[DataFrame], DataFrame] | None = None,
    *,
    all_keys_at_once: Callable[[DataFrame], DataFrame] = score_fares,
) -> DataFrame:
    """Apply a whole-partition transform to each market's reviews, scoring fares by default.

    ``function`` is called once per market with a distributed DataFrame of its rows, and the result is tagged with the
    market's key. A transform that groups by ``partition_key`` itself can be passed as ``all_keys_at_once`` instead,
    which avoids writing the reviews out by market. Passing an ``InMemoryStep`` also avoids that write.
    """
    if function is None or isinstance(function, InMemoryStep):
        return (function or all_keys_at_once)(
            reviews.by_market(InputTables(spark, data_dir))
        )
    return transform_each_partition(
        store_markets(Workspace.scratch(spark, data_dir)), function
    )


def review_calendar(rows: DataFrame) -> DataFrame:
    """Return each day's count, running count and share of current reviews, ignoring partition keys."""
    dated_reviews = reviews.get_latest_revisions(
        rows.select("review_id", "revision", "reviewed_at")
    ).dropna(subset=["reviewed_at"])
    daily_counts = dated_reviews.groupBy(
        to_date("reviewed_at").alias("review_day")
    ).agg(count("*").alias("review_count"))
    # With at most one row per day, these unpartitioned windows stay small regardless of review volume.
    running_window = Window.orderBy("review_day")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    share = col("review_count") / F.sum("review_count").over(full_window)
    return daily_counts.withColumns(
        {"running_count": F.sum("review_count").over(running_window), "share": share}
    )


@entry_point
def run_on_each_market(
    workspace: Workspace, step: Callable[[DataFrame], DataFrame] = review_calendar
) -> DataFrame:
    """Run a partition-agnostic step on each stored market and write the results partitioned by zone.

    Markets in the same zone share a partition and are distinguished by ``upstream_key``. Unmapped markets are logged
    and skipped. An ``InMemoryStep`` processes all markets in one scan; other steps get one query plan per market.
    """
    source = "reviews_by_market"
    target = "market_results_by_zone"
    mapping = workspace.declarations.mapping(source, "reviews_by_zone").first_only()
    if mapping.unmapped:
        LOGGER.warning(
            "the markets %s have no zone, and are left out", mapping.unmapped
        )
    datasets = {
        source: workspace.partitioned(source),
        target: workspace.partitioned(target, "reviews_by_zone"),
    }
    per_key = not isinstance(step, InMemoryStep)
    flow = Flow(
        [
            Step(
                "each_market",
                lambda rows: step(rows.drop("market")),
                [source],
                [target],
                per_key=per_key,
            )
        ]
    )
    catalog = Catalog(datasets, {(source, target): mapping})
    return workspace.launch(
        "each_market", flow, catalog, keys={source: mapping.mapped}
    ).load(target)


def keyless_step_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each market's daily review counts, computed by a partition-agnostic step and stored by zone."""
    workspace = Workspace.scratch(spark, data_dir)
    store_markets(workspace)
    daily_counts = run_on_each_market(workspace)
    return daily_counts.select(
        UPSTREAM_KEY, "review_day", KEY, "review_count", "running_count", "share"
    )


@entry_point
def total_shuttles(workspace: Workspace) -> DataFrame:
    """Aggregate reviews across all markets and write a table with one row per shuttle."""
    market_order = enumerate(workspace.declarations.keys("reviews_by_market"))
    totals = (
        reviews.get_latest_revisions(_load_fares(workspace))
        .filter(col("shuttle_id").isNotNull())
        .groupBy("shuttle_id", KEY)
        .agg(*reviews.count_and_fare_aggregates())
        .join(
            create_lookup_table(
                workspace.spark, market_order, f"place int, {KEY} string"
            ),
            KEY,
        )
        .groupBy("shuttle_id")
        .agg(
            F.sum("row_count").alias("review_count"),
            count("*").alias("market_count"),
            F.sum("fare_total").alias("fare_total"),
            max_by(KEY, struct("row_count", -col("place"))).alias("main_market"),
        )
    )
    totals_dataset = workspace.file("shuttle_totals")
    totals_dataset.save(totals)
    return totals_dataset.load()


def gather_shuttle_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shuttle's current review count, total fare and top market by reviews, across declared markets."""
    return total_shuttles(Workspace.scratch(spark, data_dir))


def whole_side_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return review and seat totals by market and shuttle type, joining every market to the full shuttle table.

    Reviews are pre-aggregated to avoid join skew: even a popular shuttle matches at most one row per market.
    """
    inputs = InputTables(spark, data_dir)
    trip_counts = (
        reviews.by_market(inputs)
        .groupBy(KEY, "shuttle_id")
        .agg(count("*").alias("trips"))
    )
    columns = [
        "shuttle_id",
        "export_seq",
        "market",
        "shuttle_type",
        "passenger_capacity",
    ]
    fleet = get_latest_exports(inputs.table("shuttles").select(columns), "shuttle_id")
    is_cross_market = ~col("market").eqNullSafe(col(KEY))
    return (
        trip_counts.join(fleet, "shuttle_id")
        .groupBy(KEY, "shuttle_type")
        .agg(
            F.sum("trips").alias("row_count"),
            total(when(is_cross_market, col("trips"))).alias("visiting_rows"),
            total(col("trips") * col("passenger_capacity")).alias("seat_total"),
        )
    )


def key_aligned_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join shuttles to reviews within each market, keeping unmatched shuttle IDs from both sides."""
    inputs = InputTables(spark, data_dir)
    exports = inputs.keyed_table("shuttles", "market", "shuttles_by_market")
    fleet = get_latest_exports(
        exports.select(KEY, "shuttle_id", "export_seq", "passenger_capacity"),
        "shuttle_id",
        [KEY],
    )
    return reconcile_fleet_with_reviews(fleet, reviews.by_market(inputs))


def reconcile_fleet_with_reviews(
    fleet: DataFrame, keyed_reviews: DataFrame
) -> DataFrame:
    """Return each shuttle's presence (fleet, reviews or both), capacity and distinct review count per partition."""
    review_counts = (
        keyed_reviews.filter(col("shuttle_id").isNotNull())
        .groupBy(KEY, "shuttle_id")
        .agg(count_distinct("review_id").alias("review_count"))
    )
    joined_df = align(
        fleet, review_counts, ["shuttle_id"], labels=("shuttles_only", "reviews_only")
    )
    return joined_df.select(
        KEY, "shuttle_id", "presence", "passenger_capacity", "review_count"
    ).fillna(0, "review_count")
