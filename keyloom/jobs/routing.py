"""Route reviews through the key mappings to desk, zone, week, month and quarter partitions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    col,
    collect_list,
    count,
    count_distinct,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    try_divide,
)

from keyloom.functions.keys import KEY, UPSTREAM_KEY
from keyloom.functions.measures import distinct_sketch, total
from keyloom.jobs import reviews
from keyloom.operators.per_key import union_all
from keyloom.operators.routing import OnUnmapped, route
from keyloom.plans.catalog import Catalog
from keyloom.plans.flow import Flow, Step
from keyloom.sources.lookups import create_lookup_table
from keyloom.sources.partitioned import KeyedView
from keyloom.workspace import InputTables, Workspace, entry_point

PERIOD_DATASETS = ["reviews_by_week", "reviews_by_month"]
ROLLUP_DATASETS = ["reviews_by_day", "reviews_by_month", "reviews_by_quarter"]


def _union_with_dataset_name(tables: dict[str, DataFrame]) -> DataFrame:
    return union_all(
        df.withColumn("dataset_name", lit(name)) for name, df in tables.items()
    )


@entry_point
def route_markets(
    workspace: Workspace,
    downstream: str,
    all_targets: bool = False,
    on_unmapped: OnUnmapped = "drop",
) -> DataFrame:
    """Write each market's reviews to its first target partition in ``downstream``, or to all its targets.

    With ``on_unmapped="error"``, a non-empty market with no target fails the job before anything is written.
    """
    mapping = workspace.declarations.mapping("reviews_by_market", downstream)
    effective_mapping = mapping if all_targets else mapping.first_only()
    dataset = workspace.partitioned(downstream)
    dataset.rebuild(
        route(reviews.by_market(workspace), effective_mapping, on_unmapped=on_unmapped)
    )
    return dataset.load()


def route_first_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each market's reviews to its first desk only, and report the totals and the skipped desks."""
    workspace = Workspace.scratch(spark, data_dir)
    desks_by_market = workspace.declarations.mapping(
        "reviews_by_market", "reviews_by_desk"
    ).targets
    skipped = ((market, targets[1:]) for market, targets in desks_by_market.items())
    return (
        route_markets(workspace, "reviews_by_desk")
        .groupBy(UPSTREAM_KEY, col(KEY).alias("downstream_key"))
        .agg(*reviews.count_and_fare_aggregates())
        .join(
            create_lookup_table(
                spark, skipped, f"{UPSTREAM_KEY} string, passed_over array<string>"
            ),
            UPSTREAM_KEY,
        )
        .select(
            UPSTREAM_KEY, "downstream_key", "passed_over", "row_count", "fare_total"
        )
    )


def route_all_targets(
    spark: SparkSession, data_dir: str, on_unmapped: OnUnmapped = "drop"
) -> DataFrame:
    """Fan out each review to every desk that its market maps to."""
    inputs = InputTables(spark, data_dir)
    desk_mapping = inputs.declarations.mapping("reviews_by_market", "reviews_by_desk")
    routed_df = route(reviews.by_market(inputs), desk_mapping, on_unmapped=on_unmapped)
    return routed_df.select(
        UPSTREAM_KEY,
        col(KEY).alias("downstream_key"),
        "review_id",
        "revision",
        "rating",
    )


def route_many_to_one_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the markets of each zone into one partition, and summarise the written partitions."""
    workspace = Workspace.scratch(spark, data_dir)
    market_keys = lit(workspace.declarations.keys("reviews_by_market")).cast(
        "array<string>"
    )
    zones_df = route_markets(workspace, "reviews_by_zone").withColumnRenamed(
        KEY, "downstream_key"
    )
    totals_df = (
        zones_df.groupBy("downstream_key", UPSTREAM_KEY)
        .agg(*reviews.count_and_fare_aggregates())
        .groupBy("downstream_key")
        .agg(
            array_intersect(market_keys, collect_list(UPSTREAM_KEY)).alias(
                "upstream_keys"
            ),
            F.sum("row_count").alias("row_count"),
            F.sum("fare_total").alias("fare_total"),
        )
    )
    shuttle_counts_df = zones_df.groupBy("downstream_key").agg(
        count_distinct("shuttle_id").alias("shuttle_count")
    )
    return totals_df.join(shuttle_counts_df, "downstream_key").select(
        "downstream_key", "upstream_keys", "row_count", "shuttle_count", "fare_total"
    )


@entry_point
def summarise_levels(workspace: Workspace) -> dict[str, DataFrame]:
    """Write daily, monthly and quarterly rollups, aggregating each level from the previous level's saved output.

    Ratings are stored as a sum and a count, so that the mean at any level weights every row equally.
    """
    summary_df = (
        reviews.by_day(workspace)
        .groupBy(KEY)
        .agg(
            *reviews.count_and_fare_aggregates(),
            total("rating").alias("rating_total"),
            count("rating").alias("rated_rows"),
        )
    )
    sum_exprs = [F.sum(name).alias(name) for name in summary_df.columns if name != KEY]
    rollups = {}
    for upstream, name in zip([None, *ROLLUP_DATASETS], ROLLUP_DATASETS, strict=False):
        if upstream:
            mapping = workspace.declarations.mapping(upstream, name).first_only()
            summary_df = (
                route(rollups[upstream], mapping, on_unmapped="drop")
                .groupBy(KEY)
                .agg(*sum_exprs)
            )
        dataset = workspace.partitioned(f"summaries.{name}", keys_of=name)
        dataset.rebuild(summary_df, rebalance=False)
        rollups[name] = dataset.load()
    return rollups


def route_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, fare total and mean rating per day, month and quarter, as defined by the key mappings."""
    rollups_df = _union_with_dataset_name(
        summarise_levels(Workspace.scratch(spark, data_dir))
    )
    mean_rating = try_divide("rating_total", "rated_rows").alias("mean_rating")
    return rollups_df.select(
        "dataset_name", KEY, "row_count", "fare_total", mean_rating
    )


@entry_point
def roll_days(workspace: Workspace) -> dict[str, DataFrame]:
    """Write daily reviews to weekly and monthly partitions in one step, using a separate key mapping per output."""
    source = "reviews_by_day"
    declarations = workspace.declarations
    outputs = {name: workspace.partitioned(name) for name in PERIOD_DATASETS}
    catalog = Catalog(
        {
            source: KeyedView(
                lambda: reviews.by_day(workspace), declarations.keys(source)
            ),
            **outputs,
        },
        {
            (source, name): declarations.mapping(source, name).first_only()
            for name in PERIOD_DATASETS
        },
    )
    flow = Flow(
        [
            Step(
                "roll_days",
                lambda df: (df, df),
                [source],
                PERIOD_DATASETS,
                on_unmapped="drop",
            )
        ]
    )
    workspace.launch("roll_days", flow, catalog)
    return {name: output.load() for name, output in outputs.items()}


def route_per_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the source days, rows and distinct reviews in each weekly and monthly partition."""
    grouped = _union_with_dataset_name(
        roll_days(Workspace.scratch(spark, data_dir))
    ).groupBy("dataset_name", KEY)
    # Two distinct counts in one aggregation would double the shuffled rows. Counting the days separately is cheap.
    counts_df = grouped.agg(
        count_distinct(UPSTREAM_KEY).alias("source_keys"), count("*").alias("row_count")
    )
    return counts_df.join(
        grouped.agg(count_distinct("review_id").alias("review_count")),
        ["dataset_name", KEY],
    )


@entry_point
def sketch_days(workspace: Workspace) -> None:
    """Write each day's row count and an HLL sketch of its distinct reviewers (at most 16 KiB)."""
    sketches_df = (
        reviews.by_day(workspace)
        .groupBy(KEY)
        .agg(
            count("*").alias("row_count"),
            distinct_sketch("reviewer_id").alias("sketch"),
        )
    )
    workspace.file("day_sketches").save(sketches_df)


@entry_point
def estimate_from_sketches(workspace: Workspace, downstream: str) -> DataFrame:
    """Return row counts and estimated distinct reviewers per ``downstream`` key, using only the saved sketches."""
    mapping = workspace.declarations.mapping("reviews_by_day", downstream)
    estimate = hll_sketch_estimate(hll_union_agg("sketch"))
    routed_df = route(
        workspace.file("day_sketches").load(), mapping, on_unmapped="drop"
    )
    return routed_df.groupBy(KEY).agg(
        F.sum("row_count").alias("row_count"), estimate.alias("reviewers")
    )


def routed_distinct_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct reviewers per week and per month with a single scan of the reviews."""
    workspace = Workspace.scratch(spark, data_dir)
    sketch_days(workspace)
    estimates_df = _union_with_dataset_name(
        {name: estimate_from_sketches(workspace, name) for name in PERIOD_DATASETS}
    )
    return estimates_df.select("dataset_name", KEY, "row_count", "reviewers")
