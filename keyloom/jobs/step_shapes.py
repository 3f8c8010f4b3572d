"""One job per flow pattern: branching, multiple inputs or outputs, sinks, gates and parameters."""

from collections.abc import Callable, Mapping, Sequence
from datetime import date, timedelta
from functools import partial
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    length,
    lit,
    zeroifnull,
)

from keyloom.errors import SchemaError
from keyloom.functions.keys import KEY
from keyloom.functions.measures import total
from keyloom.jobs import reviews
from keyloom.jobs.preparation import get_latest_exports
from keyloom.operators.per_key import union_all
from keyloom.operators.sinks import deliver
from keyloom.plans.catalog import Catalog
from keyloom.plans.flow import Flow, Step, pass_on
from keyloom.plans.hooks import Hooks
from keyloom.plans.parameters import resolve_parameters
from keyloom.sources.datasets import ObservedDataset, Signal
from keyloom.sources.formats import CSV, ZSTD_PARQUET
from keyloom.sources.partitioned import KeyedView
from keyloom.sources.tables import SCHEMAS
from keyloom.workspace import Workspace, entry_point

BRANCH_TAGS = {
    "output1": [],
    "output2": ["tag0"],
    "output3": ["tag1", "tag2"],
    "output4": ["tag2"],
}
GOOD_REVIEW_PARAMETERS = {
    "min_rating": 60,
    "period": {"first_day": date(2024, 1, 1), "days": 31},
}


def _with_labels(rows: DataFrame, **labels: str) -> DataFrame:
    return rows.select(*(lit(label).alias(name) for name, label in labels.items()), "*")


def _build_branching_flow(
    source: str, transform: Callable[[DataFrame], DataFrame]
) -> Flow:
    branches = (
        Step(f"make_{name}", pass_on, ["intermediate"], [name], tags)
        for name, tags in BRANCH_TAGS.items()
    )
    return Flow(
        [
            Step(
                "make_intermediate",
                transform,
                [source],
                ["intermediate"],
                ["tag0", "tag1"],
            ),
            *branches,
        ]
    )


class SchemaConsistencyHook(Hooks):
    """Validates that every table loaded or saved in a run has the same column names and types as the first one."""

    def __init__(self):
        self._expected = None

    def after_load(self, step: Step, name: str, value: DataFrame) -> None:
        self._expected = self._expected or value.dtypes
        if value.dtypes != self._expected:
            raise SchemaError(
                f"{name} has the columns {value.dtypes}, not {self._expected}"
            )

    before_save = after_load


@entry_point
def copy_shuttles(workspace: Workspace, checks: Sequence[Hooks] = ()) -> Catalog:
    """Copy shuttle exports to four CSV tables via a saved intermediate, running ``checks`` on each load and save."""
    flow = _build_branching_flow("shuttles", pass_on)
    outputs = {
        name: workspace.file(
            f"shuttle_copies.{name}", schema=SCHEMAS["shuttles"], file_format=CSV
        )
        for name in flow.producers
    }
    catalog = Catalog({"shuttles": workspace.source("shuttles"), **outputs})
    return workspace.launch(
        "file_backed_branch", flow, catalog, hooks=[SchemaConsistencyHook(), *checks]
    )


def file_backed_branch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute reconciliation metrics for the saved intermediate and its four copies, which must all match."""
    catalog = copy_shuttles(Workspace.scratch(spark, data_dir))
    aggregates = [
        count("*").alias("row_count"),
        count_distinct("shuttle_id").alias("shuttle_count"),
        total("passenger_capacity").alias("seat_total"),
        count_if(col("price").isNull()).alias("null_prices"),
        total(length("price")).alias("price_chars"),
    ]
    dataset_names = ["intermediate", *BRANCH_TAGS]
    return union_all(
        _with_labels(catalog.load(name).agg(*aggregates), dataset_name=name)
        for name in dataset_names
    )


def _get_review_output_dataset(workspace: Workspace, name: str) -> ObservedDataset:
    dataset = workspace.file(
        f"current_reviews.{name}",
        file_format=CSV if name == "output2" else ZSTD_PARQUET,
    )
    return ObservedDataset(dataset, reviews.count_and_fare_aggregates())


@entry_point
def publish_current_reviews(
    workspace: Workspace, tags: Sequence[str] | None = None
) -> dict[str, DataFrame]:
    """Compute the latest review revisions once, without saving them, and write the outputs selected by ``tags``."""
    flow = _build_branching_flow(
        "reviews",
        lambda rows: reviews.get_latest_stored_revisions(reviews.flatten_scores(rows)),
    ).select(tags=tags)
    outputs = {
        name: _get_review_output_dataset(workspace, name)
        for name in BRANCH_TAGS
        if name in flow.producers
    }
    catalog = Catalog({"reviews": workspace.source("reviews"), **outputs})
    # The first write populates the intermediate's cache. Concurrent writes would recompute its uncached partitions.
    workspace.launch("transient_branch", flow, catalog, max_concurrent=1)
    return {name: output.load() for name, output in outputs.items()}


def transient_branch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and fare total per output for three runs: one with all steps and two filtered by tag."""
    metric_dfs = []
    for launch_name, tags in {"all": None, "tag0": ["tag0"], "tag1": ["tag1"]}.items():
        workspace = Workspace.scratch(spark, data_dir)
        for name in publish_current_reviews(workspace, tags):
            metric_dfs.append(
                _with_labels(
                    _get_review_output_dataset(workspace, name).measured(),
                    launch_name=launch_name,
                    output_name=name,
                )
            )
    return union_all(metric_dfs)


def _get_latest_crews(shuttles: DataFrame) -> DataFrame:
    return get_latest_exports(
        shuttles.select("shuttle_id", "export_seq", "crew"), "shuttle_id"
    ).drop("export_seq")


def _count_passengers(rows: DataFrame) -> DataFrame:
    valid_df = rows.filter(col("shuttle_id").isNotNull())
    return valid_df.groupBy("shuttle_id").agg(
        count_distinct("reviewer_id").alias("reviewers")
    )


def _sum_crew_and_passengers(crews: DataFrame, passengers: DataFrame) -> DataFrame:
    people_count = zeroifnull("crew") + zeroifnull("reviewers")
    return crews.join(passengers, "shuttle_id", "full").withColumn(
        "people", people_count
    )


@entry_point
def count_people(workspace: Workspace) -> DataFrame:
    """Write the sum of crew size and distinct reviewer count for each shuttle."""
    flow = Flow(
        [
            Step("clean_crews", _get_latest_crews, ["shuttles"], ["crews"]),
            Step("clean_passengers", _count_passengers, ["reviews"], ["passengers"]),
            Step(
                "add_up", _sum_crew_and_passengers, ["crews", "passengers"], ["people"]
            ),
        ]
    )
    datasets = {name: workspace.source(name) for name in flow.free_inputs} | {
        "people": workspace.file("people")
    }
    return workspace.launch("two_input_sum", flow, Catalog(datasets)).load("people")


def two_input_sum_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the crew size, reviewer count and their sum for every shuttle present in either input."""
    return count_people(Workspace.scratch(spark, data_dir))


def split_by_parity(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows into (even, odd) by ``reviewer_id``, dropping rows where it is null."""
    is_odd = col("reviewer_id").bitwiseAND(1) == 1
    return rows.filter(~is_odd), rows.filter(is_odd)


def _count(rows: DataFrame) -> DataFrame:
    row_count, fare_total = reviews.count_and_fare_aggregates()
    return rows.agg(
        row_count, count_distinct("reviewer_id").alias("reviewers"), fare_total
    )


def even_odd_split_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the reviews by ``reviewer_id`` parity, and aggregate each split in a separate step."""
    workspace = Workspace.scratch(spark, data_dir)
    splits = ["even", "odd"]
    count_steps = (
        Step(f"count_{split}", _count, [split], [f"{split}_count"]) for split in splits
    )
    flow = Flow(
        [Step("split_by_parity", split_by_parity, ["reviews"], splits), *count_steps]
    )
    catalog = workspace.launch(
        "even_odd_split", flow, Catalog({"reviews": workspace.source("reviews")})
    )
    return union_all(
        _with_labels(catalog.load(f"{split}_count"), output_name=split)
        for split in splits
    )


def _copy_and_double(rows: DataFrame) -> dict[str, DataFrame]:
    fares_df = rows.select(
        "review_id", "revision", col("fare_cents").cast("bigint").alias("amount")
    )
    return {
        "value_double": fares_df.withColumn("amount", col("amount") * 2),
        "value_copy": fares_df,
    }


def _add_one(rows: DataFrame) -> DataFrame:
    return rows.withColumn("amount", col("amount") + 1)


@entry_point
def derive_amounts(workspace: Workspace) -> dict[str, DataFrame]:
    """Write the fares to three datasets: unchanged, doubled, and doubled plus one."""
    flow = Flow(
        [
            Step(
                "copy_and_double",
                _copy_and_double,
                ["reviews"],
                ["value_copy", "value_double"],
            ),
            Step("add_one", _add_one, ["value_double"], ["value_double_plus1"]),
        ]
    )
    outputs = {name: workspace.file(name) for name in flow.producers}
    workspace.launch(
        "copy_double",
        flow,
        Catalog({"reviews": workspace.source("reviews"), **outputs}),
    )
    return {name: output.load() for name, output in outputs.items()}


def copy_double_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the three derived datasets, labelling each row with its dataset name."""
    outputs = derive_amounts(Workspace.scratch(spark, data_dir))
    return union_all(_with_labels(df, output_name=name) for name, df in outputs.items())


def _format_messages(rows: DataFrame) -> DataFrame:
    rating = coalesce(col("rating").cast("string"), lit("None"))
    return rows.select(concat(lit("value="), rating).alias("message"))


@entry_point
def announce_ratings(
    workspace: Workspace, send: Callable[[pa.RecordBatch], None] | None = None
) -> DataFrame:
    """Send one message per review to a sink from a step with no outputs, and return the delivery receipts."""
    receipts = workspace.file("message_receipts")
    flow = Flow(
        [
            Step("format_messages", _format_messages, ["reviews"], ["messages"]),
            Step(
                "send_messages",
                partial(deliver, receipts=receipts, send=send),
                ["messages"],
            ),
        ]
    )
    workspace.launch(
        "message_sink", flow, Catalog({"reviews": workspace.source("reviews")})
    )
    return receipts.load()


def message_sink_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how many times each message was delivered to the sink."""
    receipts_df = announce_ratings(Workspace.scratch(spark, data_dir))
    return receipts_df.groupBy("message").agg(count("*").alias("deliveries"))


@entry_point
def publish_companies(workspace: Workspace) -> DataFrame:
    """Publish the company exports unchanged, but only after the backup step has signalled completion."""
    flow = Flow(
        [
            Step(
                "back_up",
                workspace.file("companies_backup").save,
                ["companies"],
                ["backed_up"],
            ),
            Step("publish", pass_on, ["companies", "backed_up"], ["published"]),
        ]
    )
    datasets = {
        "companies": workspace.source("companies"),
        "backed_up": Signal(),
        "published": workspace.file("published_companies"),
    }
    return workspace.launch("gated_passthrough", flow, Catalog(datasets)).load(
        "published"
    )


def gated_passthrough_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the company exports that were published after the backup completed."""
    published_df = publish_companies(Workspace.scratch(spark, data_dir))
    return published_df.select(
        "export_seq", "company_id", "source_file", "company_name", "company_rating"
    )


def _summarise_good_reviews(
    rows: DataFrame, min_rating: int, period: Mapping[str, Any]
) -> DataFrame:
    start, end = (
        reviews.moment(str(period["first_day"] + timedelta(days)))
        for days in (0, period["days"])
    )
    in_period = (col("reviewed_at") >= start) & (col("reviewed_at") < end)
    filtered_df = rows.filter(in_period & col("rating").between(min_rating, 100))
    return filtered_df.groupBy(KEY).agg(
        count("*").alias("row_count"), avg("rating").alias("mean_rating")
    )


@entry_point
def count_good_reviews(
    workspace: Workspace, overrides: Mapping[str, Any] | None = None
) -> DataFrame:
    """Count each market's reviews rated ``min_rating`` to 100, in a ``period`` given by ``first_day`` and ``days``."""
    parameters = resolve_parameters(GOOD_REVIEW_PARAMETERS, overrides)
    inputs = ["reviews_by_market", "params:min_rating", "params:period"]
    flow = Flow(
        [Step("count_good_reviews", _summarise_good_reviews, inputs, ["good_reviews"])]
    )
    market_view = KeyedView(
        partial(reviews.by_market, workspace),
        workspace.declarations.keys("reviews_by_market"),
    )
    catalog = workspace.launch(
        "good_reviews", flow, Catalog({"reviews_by_market": market_view}), parameters
    )
    return catalog.load("good_reviews")


def parameterised_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise good reviews by market with the default parameters, a higher minimum rating, and a longer period."""
    workspace = Workspace.scratch(spark, data_dir)
    configs = {
        "defaults": {},
        "strict": {"min_rating": 80},
        "quarter": {"period": {"days": 91}},
    }
    return union_all(
        _with_labels(count_good_reviews(workspace, overrides), launch_name=name)
        for name, overrides in configs.items()
    )
