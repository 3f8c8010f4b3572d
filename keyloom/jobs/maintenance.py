"""Jobs that update selected partitions of a stored dataset without rewriting the rest."""

import logging
from contextlib import suppress
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, count_distinct, when

from keyloom.errors import PartitionFailureError, UndeclaredKeyError
from keyloom.functions.keys import KEY, UPSTREAM_KEY, has_key, month_key, within_days
from keyloom.functions.measures import total
from keyloom.jobs import reviews
from keyloom.monitoring.events import filter_step_events
from keyloom.operators.checks import enforce_rules_per_key
from keyloom.operators.per_key import count_per_key, join_key_summaries, keyed
from keyloom.operators.refresh import IncrementalSummaryTable
from keyloom.operators.routing import route
from keyloom.operators.upsert import upsert
from keyloom.plans.catalog import Catalog
from keyloom.plans.flow import Flow, Step
from keyloom.sources.lookups import snapshot
from keyloom.sources.partitioned import KeyedView, PartitionedDataset
from keyloom.workspace import Workspace, entry_point

LOGGER = logging.getLogger(__name__)

ROUTED_REVIEWS_SCHEMA = f"{reviews.KEYED_SCHEMA}, {UPSTREAM_KEY} string"


@entry_point
def store_markets(workspace: Workspace) -> PartitionedDataset:
    """Write all reviews, partitioned by declared market."""
    market_dataset = workspace.partitioned("reviews_by_market")
    market_dataset.rebuild(reviews.by_market(workspace))
    return market_dataset


@entry_point
def store_days(workspace: Workspace, until: str | None = None) -> PartitionedDataset:
    """Write reviews partitioned by declared day, optionally limited to those that landed before ``until``."""
    daily_dataset = workspace.partitioned("reviews_by_day")
    reviews_df = reviews.by_day(workspace)
    daily_dataset.rebuild(
        reviews_df if until is None else reviews_df.filter(reviews.landed_before(until))
    )
    return daily_dataset


def _drop_bad_ratings(rows: DataFrame) -> DataFrame:
    return rows.filter(reviews.RATING_IN_RANGE.holds())


@entry_point
def check_market(workspace: Workspace, key: str) -> None:
    """Overwrite one market's ``checked_reviews`` partition with its stored reviews that have a valid rating."""
    source = "reviews_by_market"
    target = "checked_reviews"
    datasets = {
        source: workspace.partitioned(source),
        target: workspace.partitioned(target, schema=ROUTED_REVIEWS_SCHEMA),
    }
    flow = Flow(
        [Step("check_market", _drop_bad_ratings, [source], [target], row_by_row=True)]
    )
    workspace.launch(
        "check_market",
        flow,
        Catalog(datasets),
        keys={source: datasets[target].choose([key])},
    )


def single_partition_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``check_market`` for four partition keys in turn and return each key's status and row counts."""
    workspace = Workspace.scratch(spark, data_dir)
    market_dataset = store_markets(workspace)
    keys = ["low_orbit", "01", "cold_dock", "sandbox"]
    launched_keys = []
    for key in keys:
        try:
            check_market(workspace, key)
            launched_keys.append(key)
        except UndeclaredKeyError as error:
            LOGGER.info("the launch is refused: %s", error)

    loaded_counts = count_per_key(market_dataset.load(launched_keys), "rows_loaded")
    written_counts = count_per_key(
        workspace.partitioned("checked_reviews", schema=ROUTED_REVIEWS_SCHEMA).load(),
        "rows_written",
    )
    status = (
        when(~has_key(launched_keys), "unknown_key")
        .when(col("rows_loaded") == 0, "missing")
        .otherwise("written")
    )
    counts = join_key_summaries(keys, loaded_counts, written_counts).fillna(0)
    return counts.select(KEY, status.alias("status"), "rows_loaded", "rows_written")


@entry_point
def backfill_days(workspace: Workspace, first: str, last: str) -> tuple[str, ...]:
    """Backfill the daily partitions ``first`` through ``last`` from the source and return their keys."""
    daily_dataset = workspace.partitioned("reviews_by_day")
    keys = daily_dataset.key_range(first, last)
    daily_dataset.rebuild(
        reviews.load_partitions(workspace, "reviews_by_day", keys), keys
    )
    return keys


def backfill_range_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily row counts before and after backfilling late-arriving rows around the end of February."""
    workspace = Workspace.scratch(spark, data_dir)
    daily_dataset = store_days(workspace, until="2024-03-01")
    before_df = snapshot(count_per_key(daily_dataset.load(), "rows_before"))
    backfilled_keys = backfill_days(workspace, "2024-02-24", "2024-03-05")
    after_df = (
        daily_dataset.load()
        .groupBy(KEY)
        .agg(count("*").alias("rows_after"), total("fare_cents").alias("fare_total"))
    )
    counts = join_key_summaries(daily_dataset.keys, before_df, after_df).fillna(0)
    return counts.select(
        KEY,
        has_key(backfilled_keys).alias("in_range"),
        "rows_before",
        "rows_after",
        "fare_total",
    )


def _validate_markets(rows: DataFrame) -> DataFrame:
    enforce_rules_per_key(rows, [reviews.RATING_IN_RANGE], reviews.MAX_INVALID_FRACTION)
    return rows


def _get_market_copy_dataset(workspace: Workspace) -> PartitionedDataset:
    return workspace.partitioned(
        "copied_reviews", keys_of="reviews_by_market", schema=ROUTED_REVIEWS_SCHEMA
    )


@entry_point
def copy_markets(
    workspace: Workspace, run_id: int, drop_bad_rows: bool = False
) -> None:
    """Copy each market's reviews, failing markets with over 10% invalid ratings unless ``drop_bad_rows`` is set.

    The other markets complete before the error is raised. Rerunning with the same ``run_id`` skips completed markets.
    """
    source = "reviews_by_market"
    target_dataset = _get_market_copy_dataset(workspace)
    catalog = Catalog(
        {
            source: KeyedView(
                lambda: reviews.by_market(workspace), target_dataset.keys
            ),
            "copied_reviews": target_dataset,
        }
    )
    transform = _drop_bad_ratings if drop_bad_rows else _validate_markets
    flow = Flow([Step("copy_market", transform, [source], ["copied_reviews"])])
    workspace.launch("copy_markets", flow, catalog, run_id=run_id)


def resume_after_failure_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a copy that fails for some markets, resume it, and return per-market row counts after each attempt."""
    workspace = Workspace.scratch(spark, data_dir)
    target_dataset = _get_market_copy_dataset(workspace)
    with suppress(PartitionFailureError):
        copy_markets(workspace, run_id=1)
    first_attempt_counts = snapshot(
        count_per_key(target_dataset.load(), "rows_after_first")
    )
    copy_markets(workspace, run_id=1, drop_bad_rows=True)

    success_events = filter_step_events(workspace.log.events(), "step_success")
    successful_attempts = success_events.select(
        col(UPSTREAM_KEY).alias(KEY), col("attempt").alias("finished_in")
    )
    second_attempt_counts = count_per_key(target_dataset.load(), "rows_after_second")
    return join_key_summaries(
        target_dataset.keys,
        successful_attempts,
        first_attempt_counts,
        second_attempt_counts,
    ).fillna(0)


def _summarise_days(rows: DataFrame) -> DataFrame:
    return rows.groupBy(KEY).agg(
        count("*").alias("row_count"),
        count_distinct("reviewer_id").alias("reviewers"),
        avg("rating").alias("mean_rating"),
    )


@entry_point
def refresh_day_summaries(workspace: Workspace, tick: str) -> DataFrame:
    """Recompute summaries for days with new rows between the previous tick and ``tick``, and return all summaries."""
    summaries = IncrementalSummaryTable(
        workspace.spark, workspace.path("day_summaries")
    )
    reviews_df = reviews.by_day(workspace)
    summaries.refresh(
        reviews_df,
        "landed_at",
        datetime.fromisoformat(tick),
        lambda landed_df, keys: _summarise_days(
            landed_df.filter(within_days("reviewed_at", keys))
        ),
    )
    return summaries.load()


def scheduled_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily summaries and their refresh metadata after two nightly refreshes and a final catch-up."""
    workspace = Workspace.scratch(spark, data_dir)
    refresh_day_summaries(workspace, "2024-04-01 02:30")
    refresh_day_summaries(workspace, "2024-04-02 02:30")
    return refresh_day_summaries(workspace, str(datetime.max))


@entry_point
def merge_reviews(
    workspace: Workspace, since: str | None = None, until: str | None = None
) -> PartitionedDataset:
    """Upsert reviews that landed in ``[since, until)`` into ``current_reviews_by_month``."""
    batch = workspace.table("reviews")
    if since is not None:
        batch = batch.filter(~reviews.landed_before(since))
    if until is not None:
        batch = batch.filter(reviews.landed_before(until))
    monthly_dataset = workspace.partitioned(
        "current_reviews_by_month", keys_of="reviews_by_month"
    )
    upsert(
        monthly_dataset,
        keyed(reviews.get_latest_stored_revisions(batch), month_key("reviewed_at")),
        ["review_id"],
        "revision",
    )
    return monthly_dataset


def partition_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current reviews by month after an initial load and an upsert of all later arrivals."""
    workspace = Workspace.scratch(spark, data_dir)
    merge_reviews(workspace, until="2024-04-05")
    monthly_dataset = merge_reviews(workspace, since="2024-04-05")
    return monthly_dataset.load().select(
        "review_id", KEY, "revision", "rating", "fare_cents"
    )


@entry_point
def rebuild_month(workspace: Workspace, key: str) -> DataFrame:
    """Rebuild and return one month's per-shuttle totals, reading only its upstream daily partitions."""
    mapping = workspace.declarations.mapping("reviews_by_day", "reviews_by_month").into(
        [key]
    )
    routed_df = route(
        workspace.partitioned("reviews_by_day").load(mapping.mapped),
        mapping,
        on_unmapped="drop",
    )
    row_count, fare_total = reviews.count_and_fare_aggregates()
    totals = routed_df.groupBy(KEY, "shuttle_id").agg(
        row_count, count_distinct(UPSTREAM_KEY).alias("source_keys"), fare_total
    )
    monthly_dataset = workspace.partitioned(
        "shuttle_totals_by_month", keys_of="reviews_by_month"
    )
    target_keys = monthly_dataset.key_range(key, key)
    monthly_dataset.rebuild(totals, target_keys)
    return monthly_dataset.load(target_keys).drop(KEY)


def rebuild_downstream_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return February's per-shuttle totals, rebuilt from its upstream daily partitions."""
    workspace = Workspace.scratch(spark, data_dir)
    store_days(workspace)
    return rebuild_month(workspace, "2024-02")
