"""Jobs that write datasets by partition key and read them back."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from keyloom.errors import EmptySaveError
from keyloom.functions.keys import KEY, UPSTREAM_KEY, has_key, lacks_key, month_key
from keyloom.jobs import reviews
from keyloom.operators.per_key import keyed, union_all
from keyloom.plans.catalog import Catalog
from keyloom.plans.flow import Flow, Step, pass_on
from keyloom.plans.threads import run_concurrently
from keyloom.sources.formats import CSV
from keyloom.sources.lookups import create_lookup_table
from keyloom.sources.partitioned import KeyedView, OnUndeclared, PartitionedDataset
from keyloom.workspace import Workspace, entry_point

LOGGER = logging.getLogger(__name__)


def _write_market_partitions(
    workspace: Workspace, table_name: str, unmapped_keys: list[str]
) -> PartitionedDataset:
    """Write a table partitioned by declared market, and log the row counts of undeclared and unmapped markets."""
    dataset = workspace.partitioned(f"{table_name}_by_market")
    df = keyed(workspace.table(table_name), "market")
    dropped_counts_df = df.agg(
        count_if(lacks_key(dataset.keys)), count_if(has_key(unmapped_keys))
    )
    _, (undeclared_count, unmapped_count) = run_concurrently(
        workspace.spark,
        [
            lambda: dataset.rebuild(df.filter(has_key(dataset.keys))),
            dropped_counts_df.first,
        ],
    )
    LOGGER.info(
        "%d rows of %s have no declared market and are left out",
        undeclared_count,
        table_name,
    )
    if unmapped_keys:
        LOGGER.warning(
            "the markets %s have no target, and their %d rows are left out",
            unmapped_keys,
            unmapped_count,
        )
    return dataset


@entry_point
def publish_fleet(workspace: Workspace) -> DataFrame:
    """Partition the shuttle exports by market, copy each partition under the same key, and union all into one table."""
    source = "shuttles_by_market"
    target = "market_fleet"
    combined = "whole_fleet"
    datasets = {
        target: workspace.partitioned(target),
        combined: workspace.file(combined),
    }
    unmapped_keys = [
        key
        for key in workspace.declarations.keys(source)
        if key not in datasets[target].keys
    ]
    datasets[source] = _write_market_partitions(workspace, "shuttles", unmapped_keys)
    flow = Flow(
        [
            Step(
                "copy_market",
                pass_on,
                [source],
                [target],
                on_unmapped="drop",
                row_by_row=True,
            ),
            Step("gather_markets", pass_on, [source], [combined]),
        ]
    )
    return workspace.launch("identity_partitioned", flow, Catalog(datasets)).load(
        target
    )


def identity_partitioned_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shuttle exports for each declared market, read from the identity-mapped copy."""
    return publish_fleet(Workspace.scratch(spark, data_dir)).select(
        KEY, "export_seq", "shuttle_id", "price"
    )


@entry_point
def recode_markets(workspace: Workspace) -> DataFrame:
    """Partition reviews by market and republish each partition under its market code."""
    source = "reviews_by_market"
    target = "reviews_by_code"
    mapping = workspace.declarations.mapping(source, target).first_only()
    datasets = {
        source: _write_market_partitions(workspace, "reviews", mapping.unmapped),
        target: workspace.partitioned(target),
    }
    flow = Flow(
        [
            Step(
                "recode_market",
                pass_on,
                [source],
                [target],
                on_unmapped="drop",
                row_by_row=True,
            )
        ]
    )
    return workspace.launch(
        "static_mapped", flow, Catalog(datasets, {(source, target): mapping})
    ).load(target)


def static_mapped_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored reviews, partitioned by market code."""
    return recode_markets(Workspace.scratch(spark, data_dir)).select(
        KEY, "market", "review_id", "revision", "rating"
    )


@entry_point
def scatter_months(
    workspace: Workspace, on_undeclared: OnUndeclared = "set_aside"
) -> PartitionedDataset:
    """Write reviews partitioned by declared month.

    Rows in undeclared months are quarantined by default. Pass ``error`` to fail the job or ``drop`` to discard them.
    """
    dataset = workspace.partitioned("reviews_by_month", on_undeclared=on_undeclared)
    dataset.save(keyed(workspace.table("reviews"), month_key("reviewed_at")))
    return dataset


def scatter_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition reviews by month and return summary statistics for both declared and quarantined months."""
    dataset = scatter_months(Workspace.scratch(spark, data_dir))
    dfs_by_status = {True: dataset.load(), False: dataset.load_set_aside()}
    return (
        union_all(
            df.withColumn("is_declared", lit(is_declared))
            for is_declared, df in dfs_by_status.items()
        )
        .groupBy(KEY, "is_declared")
        .agg(
            *reviews.count_and_fare_aggregates(),
            F.min("reviewed_at").alias("first_at"),
            F.max("reviewed_at").alias("last_at"),
        )
    )


def overwrite_control(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save early and then recent reviews, with and without ``overwrite_all``, and summarize the resulting partitions."""
    workspace = Workspace.scratch(spark, data_dir)
    reviews_df = reviews.by_month(workspace)
    batch_filters = [
        reviews.landed_before("2024-03-15"),
        col("reviewed_at") >= reviews.moment("2024-03-01"),
    ]

    def save_batches(overwrite_all: bool) -> DataFrame:
        name = "cleared_months" if overwrite_all else "kept_months"
        dataset = workspace.versioned(
            name, keys_of="reviews_by_month", overwrite_all=overwrite_all
        )
        for batch_number, batch_filter in enumerate(batch_filters, 1):
            try:
                dataset.save(
                    reviews_df.filter(batch_filter).withColumn(
                        "from_save", lit(batch_number)
                    )
                )
            except EmptySaveError as error:
                LOGGER.warning("save %d is refused: %s", batch_number, error)
        stored_df = (
            dataset.load()
            if dataset.exists()
            else reviews_df.limit(0).withColumn("from_save", lit(0))
        )
        return stored_df.withColumn("overwrite_all", lit(overwrite_all))

    result_dfs = run_concurrently(
        spark, [lambda: save_batches(False), lambda: save_batches(True)]
    )
    return (
        union_all(result_dfs)
        .groupBy("overwrite_all", KEY, "from_save")
        .agg(*reviews.count_and_fare_aggregates())
    )


@entry_point
def export_reviews(workspace: Workspace) -> DataFrame:
    """Write all reviews to CSV and return the reloaded data."""
    dataset = workspace.file("reviews_csv", file_format=CSV)
    dataset.save(reviews.flatten_scores(workspace.table("reviews")))
    return dataset.load()


def csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all reviews after a lossless CSV round trip."""
    return export_reviews(Workspace.scratch(spark, data_dir))


def declared_key_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a partition for every market in the reviews, then read only the declared ones, with their key positions."""
    workspace = Workspace.scratch(spark, data_dir)
    with_market_df = workspace.table("reviews").filter(col("market") != "")
    workspace.open_keyed("reviews_by_market").overwrite(keyed(with_market_df, "market"))

    dataset = workspace.partitioned("reviews_by_market", schema=reviews.KEYED_SCHEMA)
    positions_df = create_lookup_table(
        spark, enumerate(dataset.keys, 1), f"key_position int, {KEY} string"
    )
    return (
        dataset.load()
        .join(positions_df, KEY)
        .select(KEY, "key_position", "review_id", "revision", "fare_cents")
    )


@entry_point
def publish_guest_reviews(
    workspace: Workspace, run_id: int | None = None, until: str | None = None
) -> None:
    """Copy each market's reviews that landed before ``until`` to two outputs, logging every partition written.

    Markets with no matching reviews are skipped and keep their existing data. Launching with the ID of a completed
    run is a no-op, so a retry never logs a partition twice.
    """
    source = "reviews_by_market"
    declarations = workspace.declarations
    reviews_df = reviews.by_market(workspace)
    landed_df = (
        reviews_df if until is None else reviews_df.filter(reviews.landed_before(until))
    )
    outputs = {
        f"guest.{name}": workspace.partitioned(f"guest.{name}", keys_of=name)
        for name in ("checked_reviews", "reviews_by_code")
    }
    catalog = Catalog(
        {source: KeyedView(lambda: landed_df, declarations.keys(source)), **outputs},
        {
            (source, "guest.reviews_by_code"): declarations.mapping(
                source, "reviews_by_code"
            ).first_only()
        },
    )
    flow = Flow(
        [
            Step(
                "guest.publish_market",
                lambda df: (df, df),
                [source],
                list(outputs),
                on_unmapped="drop",
            )
        ]
    )
    available_keys = {source: catalog[source].available_keys()}
    workspace.launch(
        "guest_reviews", flow, catalog, {"until": until}, run_id, keys=available_keys
    )


def materialization_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the materialization log for two runs: one on reviews that landed before March, one on all reviews."""
    workspace = Workspace.scratch(spark, data_dir, "prod")
    publish_guest_reviews(workspace, run_id=1, until="2024-03-01")
    publish_guest_reviews(workspace, run_id=2)
    return workspace.log.materializations().select(
        col("run_id").cast("int").alias("run_no"),
        "asset_key",
        col(UPSTREAM_KEY).alias("logged_key"),
        col("downstream_key").alias("written_key"),
        "row_count",
        "logged_at",
    )
