"""Versioned publishing jobs for reviews: snapshots, rollback, schema evolution, incremental refresh and drift checks."""

import logging
from collections.abc import Mapping, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from keyloom.errors import EmptySaveError, MissingDatasetError, SchemaError
from keyloom.functions.keys import KEY, has_key
from keyloom.functions.measures import total
from keyloom.jobs import reviews
from keyloom.jobs.routing import ROLLUP_DATASETS
from keyloom.layouts.contents import RefreshOutcome, TrackedDataset
from keyloom.layouts.versions import VersionedDataset
from keyloom.operators import drift
from keyloom.operators.per_key import (
    count_per_key,
    join_key_summaries,
    with_period_key,
    union_all,
)
from keyloom.sources.lookups import create_small_table
from keyloom.workspace import Workspace, entry_point

LOGGER = logging.getLogger(__name__)

_OUTCOME_SCHEMA = f"""
    dataset_name string, {KEY} string, recomputed boolean, old_version string, new_version string, rows_added bigint,
    rows_removed bigint"""


def _save_or_warn(
    dataset: VersionedDataset, rows: DataFrame, version_name: str
) -> None:
    try:
        dataset.save(rows, version_name)
    except (EmptySaveError, SchemaError) as error:
        LOGGER.warning("the save %s is refused: %s", version_name, error)


def _get_market_versions_dataset(workspace: Workspace) -> VersionedDataset:
    return workspace.versioned(
        "market_versions", keys_of="reviews_by_market", overwrite_all=True
    )


@entry_point
def publish_markets(
    workspace: Workspace, run_name: str, where: str = "true"
) -> list[str]:
    """Atomically publish a full snapshot of the reviews by market, using ``run_name`` as the version name."""
    return _get_market_versions_dataset(workspace).save(
        reviews.by_market(workspace).filter(where), run_name
    )


@entry_point
def load_markets(workspace: Workspace, version: str | None = None) -> DataFrame:
    """Load a published version of the reviews (the latest by default) and add a ``version_name`` column."""
    dataset = _get_market_versions_dataset(workspace)
    version_name = dataset.version(version).name
    return dataset.load(version=version_name).withColumn(
        "version_name", lit(version_name)
    )


def versioned_publish_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize reads made after an uncommitted third save, after its retry, and pinned to the first version."""
    workspace = Workspace.scratch(spark, data_dir)
    dataset = _get_market_versions_dataset(workspace)
    reviews_df = reviews.by_market(workspace)

    def load_snapshot(load_name: str, version: str | None = None) -> DataFrame:
        try:
            snapshot_df = load_markets(workspace, version)
        except MissingDatasetError:
            snapshot_df = reviews_df.limit(0).withColumn("version_name", lit(""))
        return snapshot_df.withColumn("load_name", lit(load_name))

    _save_or_warn(
        dataset, reviews_df.filter(reviews.landed_before("2024-03-01")), "run1"
    )
    _save_or_warn(
        dataset,
        reviews_df.filter(reviews.landed_before("2024-04-01") & (col(KEY) != "halo")),
        "run2",
    )
    dataset.stage(reviews_df, dataset.keys)
    after_staging_df = load_snapshot("after_stop")
    _save_or_warn(dataset, reviews_df, "run3")
    snapshots_df = union_all(
        [
            after_staging_df,
            load_snapshot("after_retry"),
            load_snapshot("pinned", "run1"),
        ]
    )
    return snapshots_df.groupBy("load_name", KEY, "version_name").agg(
        *reviews.count_and_fare_aggregates()
    )


def _get_reloaded_markets_dataset(workspace: Workspace) -> VersionedDataset:
    return workspace.versioned("reloaded_markets", keys_of="reviews_by_market")


@entry_point
def reload_markets(
    workspace: Workspace,
    run_name: str,
    since: str | None = None,
    until: str | None = None,
    markets: Sequence[str] | None = None,
) -> list[str]:
    """Overwrite the given market partitions (all by default) with reviews that landed in ``[since, until)``.

    Markets with no reviews in that range are left unchanged.
    """
    dataset = _get_reloaded_markets_dataset(workspace)
    keys = dataset.choose(markets)
    staged = dataset.stage(
        reviews.by_market(workspace).filter(
            has_key(keys) & reviews.landed_between(since, until)
        ),
        keys,
    )
    return dataset.publish(staged.only(staged.save.keys), run_name)


@entry_point
def compare_reloads(
    workspace: Workspace, old: str, new: str | None = None
) -> DataFrame:
    """Return the reviews added and removed between reloads ``old`` and ``new`` (the latest by default).

    Only changed market partitions are read.
    """
    return _get_reloaded_markets_dataset(workspace).differences(old, new)


@entry_point
def undo_reload(workspace: Workspace, run_name: str) -> DataFrame:
    """Roll back a faulty reload without copying data, skipping markets superseded by a later reload."""
    dataset = _get_reloaded_markets_dataset(workspace)
    rollback = dataset.undo(run_name, f"{run_name} undone")
    outcomes = dict.fromkeys(dataset.keys, "untouched")
    outcomes |= dict.fromkeys(rollback.restored, "restored") | dict.fromkeys(
        rollback.superseded, "superseded"
    )
    return create_small_table(
        workspace.spark, outcomes.items(), f"{KEY} string, outcome string"
    )


def version_rollback_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll back a reload that truncated history, and report the rows restored and removed per market.

    One market is repaired by a separate reload before the rollback.
    """
    workspace = Workspace.scratch(spark, data_dir)
    dataset = _get_reloaded_markets_dataset(workspace)
    count_delta = col("copies")
    reload_markets(workspace, "sound", until="2024-04-01")
    reload_markets(workspace, "faulty", since="2024-03-15")
    reload_markets(
        workspace, "mended", markets=[key for key in dataset.keys if key == "halo"]
    )
    outcomes_df = undo_reload(workspace, "faulty")
    changes_df = (
        compare_reloads(workspace, "mended")
        .groupBy(KEY)
        .agg(
            total(when(count_delta > 0, count_delta)).alias("rows_regained"),
            total(when(count_delta < 0, -count_delta)).alias("rows_withdrawn"),
        )
    )
    totals_df = dataset.load().groupBy(KEY).agg(*reviews.count_and_fare_aggregates())
    return join_key_summaries(dataset.keys, outcomes_df, changes_df, totals_df).fillna(
        0
    )


def _get_evolving_months_dataset(workspace: Workspace) -> VersionedDataset:
    return workspace.versioned(
        "evolving_months", keys_of="reviews_by_month", evolving=True
    )


@entry_point
def save_month_columns(
    workspace: Workspace, months: Sequence[str], columns: Sequence[str]
) -> list[str]:
    """Save the given months of reviews, selecting the SQL expressions in ``columns``. Schemas may differ by month."""
    reviews_df = reviews.load_partitions(workspace, "reviews_by_month", months)
    return _get_evolving_months_dataset(workspace).save(
        reviews_df.selectExpr(KEY, *columns)
    )


@entry_point
def gather_months(workspace: Workspace) -> DataFrame:
    """Load all month partitions with a merged schema, using the widest type for each column."""
    return _get_evolving_months_dataset(workspace).load()


def evolving_schema_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all reviews from months saved with three schemas. A fourth schema, with string fares, is rejected."""
    workspace = Workspace.scratch(spark, data_dir)
    dataset = _get_evolving_months_dataset(workspace)
    reviews_df = reviews.by_month(workspace)

    def build_batch(
        batch_number: int, months: str, *columns: Column | str
    ) -> DataFrame:
        common_columns = [
            KEY,
            lit(batch_number).alias("from_save"),
            "review_id",
            "revision",
        ]
        return reviews_df.filter(f"{KEY} {months}").select(*common_columns, *columns)

    partial_scores = col("scores").dropFields("punctuality")
    v1_df = build_batch(
        1,
        "< '2024-02'",
        "rating",
        "fare_cents",
        partial_scores.dropFields("service").alias("scores"),
    )
    v2_df = build_batch(
        2,
        "= '2024-02'",
        "rating",
        "fare_cents",
        partial_scores.alias("scores"),
        "market",
    )
    v3_df = build_batch(
        3,
        "> '2024-02'",
        col("fare_cents").cast("bigint"),
        partial_scores.alias("scores"),
        "market",
    )
    for version_name, batch_df in {
        "first": v1_df,
        "second": v2_df,
        "third": v3_df.select(v3_df.columns[::-1]),
    }.items():
        _save_or_warn(dataset, batch_df, version_name)

    # Start from the full schema so that the result still includes the columns of any empty batch.
    merged_df = v2_df.limit(0).unionByName(v3_df.limit(0), allowMissingColumns=True)
    if dataset.exists():
        _save_or_warn(
            dataset,
            v3_df.withColumn("fare_cents", col("fare_cents").cast("string")),
            "fourth",
        )
        merged_df = gather_months(workspace).unionByName(
            merged_df, allowMissingColumns=True
        )
    output_columns = [
        "review_id",
        "revision",
        "rating",
        "fare_cents",
        "market",
        "scores.comfort",
        "scores.service",
    ]
    return merged_df.select(KEY, "from_save", *output_columns)


def _get_tracked_datasets(workspace: Workspace) -> dict[str, TrackedDataset]:
    get_keys = workspace.declarations.keys
    return {
        name: TrackedDataset(
            workspace.spark, workspace.path(f"tracked.{name}"), get_keys(name)
        )
        for name in ROLLUP_DATASETS
    }


def _compute_max_fares(rows: DataFrame) -> DataFrame:
    return rows.groupBy(KEY, "market").agg(F.max("fare_cents").alias("fare_cents"))


def _build_outcome_rows(
    name: str, dataset: TrackedDataset, outcomes: Mapping[str, RefreshOutcome]
) -> list[tuple]:
    versions = dataset.content_versions().items()
    return [
        (
            name,
            key,
            key in outcomes,
            *outcomes.get(key, RefreshOutcome(version, version)),
        )
        for key, version in versions
    ]


@entry_point
def refresh_top_fares(workspace: Workspace, until: str | None = None) -> DataFrame:
    """Reload the latest review revisions by day, then incrementally refresh the monthly and quarterly maximum fares.

    A month or quarter is recomputed only if one of its upstream partitions has changed.
    """
    datasets = _get_tracked_datasets(workspace)
    daily_name = ROLLUP_DATASETS[0]
    latest_df = reviews.get_latest_stored_revisions(
        workspace.table("reviews").filter(reviews.landed_between(None, until))
    )
    outcomes = {
        daily_name: datasets[daily_name].refresh(
            with_period_key(latest_df, "reviewed_at", "day", datasets[daily_name].keys)
        )
    }
    for upstream, downstream in pairwise(ROLLUP_DATASETS):
        mapping = workspace.declarations.mapping(upstream, downstream).first_only()
        outcomes[downstream] = datasets[downstream].refresh_from(
            datasets[upstream], mapping, _compute_max_fares
        )
    rows = (
        row
        for name in ROLLUP_DATASETS
        for row in _build_outcome_rows(name, datasets[name], outcomes[name])
    )
    return create_small_table(workspace.spark, rows, _OUTCOME_SCHEMA)


def content_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the day, month and quarter partitions as of April 20, then report how a full reload changes each one."""
    workspace = Workspace.scratch(spark, data_dir)
    refresh_top_fares(workspace, until="2024-04-20")
    outcomes_df = refresh_top_fares(workspace)
    datasets = _get_tracked_datasets(workspace).items()
    counts_df = union_all(
        count_per_key(dataset.load()).withColumn("dataset_name", lit(name))
        for name, dataset in datasets
    )
    output_columns = [
        "recomputed",
        "rows_added",
        "rows_removed",
        "row_count",
        "old_version",
        "new_version",
    ]
    return (
        outcomes_df.join(counts_df, ["dataset_name", KEY], "left")
        .fillna(0)
        .select("dataset_name", KEY, *output_columns)
    )


def _prepare_drift_check(workspace: Workspace) -> tuple[VersionedDataset, DataFrame]:
    dataset = workspace.versioned("steady_reviews", keys_of="checked_reviews")
    return dataset, workspace.keyed_table("reviews", "market", "checked_reviews")


@entry_point
def publish_steady_markets(
    workspace: Workspace,
    since: str | None = None,
    until: str | None = None,
    columns: Sequence[str] = ("rating", "fare_cents"),
    factor: float = drift.KS_COEFFICIENT_5_PERCENT,
) -> DataFrame:
    """Overwrite each market with its reviews that landed in ``[since, until)``, unless their distribution has drifted."""
    dataset, reviews_df = _prepare_drift_check(workspace)
    return drift.save_unless_drifted(
        dataset,
        reviews_df.filter(reviews.landed_between(since, until)),
        columns,
        factor,
    )


def drift_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each market's rating and fare drift from a pre-March baseline, and whether its new rows were published."""
    workspace = Workspace.scratch(spark, data_dir)
    dataset, reviews_df = _prepare_drift_check(workspace)
    dataset.rebuild(reviews_df.filter(reviews.landed_before("2024-03-01")))
    results_df = publish_steady_markets(workspace, since="2024-03-01")
    return results_df.join(
        count_per_key(dataset.load(), "stored_rows"), KEY, "left"
    ).fillna(0, "stored_rows")
