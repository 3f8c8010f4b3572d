"""Incremental maintenance of large review tables, where cost scales with the size of the change, not the table."""

from collections.abc import Sequence
from functools import partial
from itertools import pairwise
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    lit,
    to_date,
    when,
)

from keyloom.functions.keys import KEY
from keyloom.functions.measures import total
from keyloom.jobs import reviews
from keyloom.jobs.preparation import clean_shuttles
from keyloom.layouts.buckets import BucketedTable
from keyloom.layouts.changes import TARGET_FILE_BYTES, SIGN, ChangeDataset, Upkeep
from keyloom.layouts.followers import FollowingTotals
from keyloom.layouts.indexed import ROWS_PER_FILE, IndexedDataset
from keyloom.operators.per_key import (
    count_per_key,
    join_key_summaries,
    keyed,
    union_all,
)
from keyloom.operators.routing import route
from keyloom.plans.threads import run_concurrently
from keyloom.sources.lookups import snapshot
from keyloom.workspace import Workspace, entry_point

_BATCH_ENDS = [*(f"2024-04-{day}" for day in range(24, 31)), "2024-05-01"]
_REVIEWERS_PER_REQUEST = 5


def _get_current_reviews_dataset(workspace: Workspace) -> ChangeDataset:
    return workspace.changing(
        "current_reviews", ["review_id"], "revision", keys_of="reviews_by_market"
    )


def _summarise_partitions(df: DataFrame, count_column: str) -> DataFrame:
    return (
        df.groupBy(KEY)
        .agg(*reviews.count_and_fare_aggregates())
        .withColumnRenamed("row_count", count_column)
    )


@entry_point
def merge_review_changes(
    workspace: Workspace, since: str | None = None, until: str | None = None
) -> ChangeDataset:
    """Upsert the revisions that landed in a time range into the current reviews table, partitioned by market.

    Only new reviews and newer revisions are written, so overlapping or repeated time ranges are safe.
    """
    table = _get_current_reviews_dataset(workspace)
    latest_df = reviews.get_latest_revisions(
        workspace.table("reviews").filter(reviews.landed_between(since, until))
    )
    table.merge(keyed(latest_df, "market"), rebalance=False)
    return table


@entry_point
def compact_reviews(
    workspace: Workspace, file_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact the current reviews into files of about ``file_bytes`` and return row and file counts per market."""
    table = _get_current_reviews_dataset(workspace)
    table.compact(file_bytes)
    return table.inventory(table.keys)


def change_compaction_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the history and a week of daily batches, then return per-market stats before and after compaction."""
    workspace = Workspace.scratch(spark, data_dir)
    for since, until in pairwise([None, *_BATCH_ENDS, None]):
        table = merge_review_changes(workspace, since, until)
    counts_df = snapshot(count_per_key(table.load(), "rows_before"))
    before_df = table.inventory(table.keys).selectExpr(
        KEY, "rows_received AS rows_added", "files AS files_before"
    )
    after_df = compact_reviews(workspace).selectExpr(KEY, "files AS files_after")
    stats_df = join_key_summaries(
        table.keys,
        before_df,
        counts_df,
        after_df,
        _summarise_partitions(table.load(), "rows_after"),
    ).fillna(0)
    return stats_df.select(
        KEY,
        "rows_added",
        "rows_before",
        "rows_after",
        "fare_total",
        "files_before",
        "files_after",
    )


@entry_point
def follow_zone_totals(workspace: Workspace) -> DataFrame:
    """Incrementally refresh review, fare and rating totals per zone and day from newly merged changes.

    If a revision changes a review's market or day, the review is subtracted from the old group and added to the new.
    """
    zone_mapping = workspace.declarations.mapping(
        "reviews_by_market", "reviews_by_zone"
    ).first_only()

    def assign_zone_and_day(df: DataFrame) -> DataFrame:
        return route(df, zone_mapping, on_unmapped="drop").withColumn(
            "review_day", to_date("reviewed_at")
        )

    is_rated = reviews.RATING_IN_RANGE.holds()
    measures = {
        "fare_total": col("fare_cents"),
        "rated_rows": is_rated.cast("int"),
        "rating_total": when(is_rated, col("rating")),
    }
    path = workspace.path("current_zone_totals")
    group_columns = [KEY, "review_day"]
    totals = FollowingTotals(
        _get_current_reviews_dataset(workspace),
        path,
        group_columns,
        measures,
        assign_zone_and_day,
    )
    totals.refresh()
    return totals.load()


def revised_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute totals per zone and day from the compacted history, then refresh them with later revisions."""
    workspace = Workspace.scratch(spark, data_dir)
    compacted_until = _BATCH_ENDS[0]
    merge_review_changes(workspace, until=compacted_until).compact()
    follow_zone_totals(workspace)
    for since, until in pairwise([compacted_until, _BATCH_ENDS[-1], None]):
        merge_review_changes(workspace, since, until)
    return follow_zone_totals(workspace)


@entry_point
def merge_paid_reviews(
    workspace: Workspace,
    since: str | None = None,
    until: str | None = None,
    keep_history: bool = False,
) -> ChangeDataset:
    """Upsert reviews of paid trips, treating a refund (a revision with a fare of 0 or less) as a delete.

    Older revisions are ignored even if they arrive after the delete. A newer non-refund revision restores the review.
    ``keep_history`` disables auto-compaction, which would drop superseded and deleted rows.
    """
    maintenance = Upkeep(keep_history=keep_history)
    table = workspace.changing(
        "paid_reviews",
        ["review_id"],
        "revision",
        keys_of="reviews_by_market",
        upkeep=maintenance,
    )
    latest_df = keyed(
        reviews.get_latest_revisions(
            workspace.table("reviews").filter(reviews.landed_between(since, until))
        ),
        "market",
    )
    is_refund = coalesce(col("fare_cents") <= 0, lit(False))
    refunds_df = latest_df.filter(is_refund).select("review_id", "revision")
    table.merge(latest_df.filter(~is_refund), deletions=refunds_df, rebalance=False)
    return table


def withdrawn_reviews_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each market's paid review totals and the rows added or removed by revisions and refunds after March."""
    workspace = Workspace.scratch(spark, data_dir)
    compacted_until = "2024-04-01"
    table = merge_paid_reviews(workspace, until=compacted_until)
    table.compact()
    baseline_commit = table.last_commit()
    for since, until in pairwise([compacted_until, _BATCH_ENDS[0], None]):
        merge_paid_reviews(workspace, since, until, keep_history=True)
    change_counts = count_if(col(SIGN) > 0).alias("rows_gained"), count_if(
        col(SIGN) < 0
    ).alias("rows_lost")
    changes_df = (
        table.changes_since(baseline_commit).rows.groupBy(KEY).agg(*change_counts)
    )
    return join_key_summaries(
        table.keys, changes_df, _summarise_partitions(table.load(), "row_count")
    ).fillna(0)


@entry_point
def archive_reviews(
    workspace: Workspace,
    since: str | None = None,
    until: str | None = None,
    rows_per_file: int = ROWS_PER_FILE,
) -> IndexedDataset:
    """Append reviews that landed in a time range to ``review_archive``, partitioned by market, indexed by reviewer."""
    markets = workspace.declarations.keys("reviews_by_market")
    archive = IndexedDataset(
        workspace.spark,
        workspace.path("review_archive"),
        markets,
        ["reviewer_id"],
        rows_per_file,
    )
    archive.append(
        reviews.by_market(workspace).filter(reviews.landed_between(since, until)),
        f"{since} to {until}",
    )
    return archive


@entry_point
def erase_rows(
    workspace: Workspace,
    ids: Sequence[Any],
    id_column: str = "reviewer_id",
    dataset: str = "review_archive",
    keys_of: str = "reviews_by_market",
) -> DataFrame:
    """Delete rows matching ``ids`` from an indexed dataset and return affected row and file counts per partition."""
    indexed_dataset = IndexedDataset(
        workspace.spark, workspace.path(dataset), workspace.declarations.keys(keys_of)
    )
    return indexed_dataset.erase(id_column, ids)


def targeted_erasure_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all reviews, delete those of the five most recently active reviewers, and return per-market stats."""
    workspace = Workspace.scratch(spark, data_dir)
    archive = archive_reviews(workspace)
    reviewers_df = (
        archive.load()
        .dropna(subset="reviewer_id")
        .groupBy("reviewer_id")
        .agg(F.max("landed_at").alias("last"))
    )
    recent_df = (
        reviewers_df.orderBy(desc("last"), "reviewer_id")
        .limit(_REVIEWERS_PER_REQUEST)
        .select("reviewer_id")
    )
    erasure_df = erase_rows(
        workspace, [reviewer_id for (reviewer_id,) in recent_df.collect()]
    )
    stats_df = erasure_df.join(
        _summarise_partitions(archive.load(), "rows_left"), KEY, "left"
    ).fillna(0)
    return stats_df.select(
        KEY, "rows_erased", "rows_left", "fare_total", *erasure_df.columns[2:]
    )


def _get_bucketed_table(workspace: Workspace, name: str) -> BucketedTable:
    return BucketedTable(workspace.spark, workspace.path(f"arranged.{name}"))


def _get_default_bucket_count(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _save_bucketed(
    workspace: Workspace, name: str, df: DataFrame, on: str, buckets: int | None = None
) -> None:
    _get_bucketed_table(workspace, name).save(
        df, on, buckets or _get_default_bucket_count(workspace.spark)
    )


@entry_point
def arrange_table(
    workspace: Workspace,
    table: str,
    on: str,
    buckets: int | None = None,
    where: str = "true",
) -> None:
    """Save an input table bucketed by a join key. ``buckets`` defaults to the number of shuffle partitions."""
    _save_bucketed(workspace, table, workspace.table(table).filter(where), on, buckets)


@entry_point
def arrange_fleet(workspace: Workspace, buckets: int | None = None) -> None:
    """Save the cleaned shuttles bucketed by ``shuttle_id``, overwriting any previous export."""
    _save_bucketed(
        workspace,
        "fleet",
        clean_shuttles(workspace.table("shuttles")),
        "shuttle_id",
        buckets,
    )


@entry_point
def append_arranged(workspace: Workspace, table: str, where: str) -> None:
    """Append input rows matching ``where`` to the bucketed table. Repeating the same predicate is a no-op."""
    _get_bucketed_table(workspace, table).append(
        workspace.table(table).filter(where), where
    )


@entry_point
def rearrange_tables(
    workspace: Workspace,
    tables: Sequence[str] = ("fleet", "reviews"),
    buckets: int | None = None,
) -> None:
    """Compact bucketed tables into one file per bucket, optionally changing the bucket count."""
    run_concurrently(
        workspace.spark,
        (
            partial(_get_bucketed_table(workspace, name).rearrange, buckets)
            for name in tables
        ),
    )


def _compute_earnings(matched: DataFrame) -> DataFrame:
    full_trip_revenue = col("fare_cents").cast("bigint") * col("passenger_capacity")
    return matched.groupBy("shuttle_id").agg(
        count("review_id").alias("row_count"),
        total("fare_cents").alias("fare_total"),
        count_if(full_trip_revenue >= col("price") * 100).alias("covering_rows"),
    )


@entry_point
def match_arranged_fleet(workspace: Workspace) -> DataFrame:
    """Return each shuttle's review count, fare total, and count of fares that cover its price at full capacity."""
    return _get_bucketed_table(workspace, "fleet").match(
        _get_bucketed_table(workspace, "reviews"), _compute_earnings
    )


def stored_join_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the bucketed fleet to reviews through March, then join again after appending the later reviews."""
    workspace = Workspace.scratch(spark, data_dir)
    before_cutoff = "landed_at < timestamp_ntz '2024-04-01 00:00:00'"
    bucket_reviews = partial(
        arrange_table, workspace, "reviews", "shuttle_id", where=before_cutoff
    )
    run_concurrently(spark, [partial(arrange_fleet, workspace), bucket_reviews])
    first_run_df = match_arranged_fleet(workspace)
    append_arranged(workspace, "reviews", f"NOT {before_cutoff}")
    runs = enumerate([first_run_df, match_arranged_fleet(workspace)], 1)
    return union_all(
        earnings_df.select(lit(run_number).alias("launch_no"), "*")
        for run_number, earnings_df in runs
    )


def rearranged_join_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the fleet to reviews after appending a batch, increasing the bucket count, and retrying the append."""
    workspace = Workspace.scratch(spark, data_dir)
    before_cutoff = "landed_at < timestamp_ntz '2024-03-01 00:00:00'"
    buckets = _get_default_bucket_count(spark)
    bucket_reviews = partial(
        arrange_table,
        workspace,
        "reviews",
        "shuttle_id",
        max(buckets // 2, 1),
        before_cutoff,
    )
    run_concurrently(
        spark, [partial(arrange_fleet, workspace, buckets), bucket_reviews]
    )
    append_remaining = partial(
        append_arranged, workspace, "reviews", f"NOT {before_cutoff}"
    )
    append_remaining()
    rearrange_tables(workspace, buckets=buckets)
    append_remaining()
    return match_arranged_fleet(workspace)
